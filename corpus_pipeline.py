"""Prepare documents for training: filter, deduplicate, decontaminate and encode them.

Each stage takes the session, the documents left by the stage before it and the
folder of the tables, and returns the documents it keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import decontamination, ngram_join, pieces, substring_dedup, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, by a classifier fitted to the labels."""
    classifier = toxicity.fit(tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels"))
    return toxicity.score(docs, classifier, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked as near copies, keep the one with the smallest id."""
    others = ngram_join.near_copies(docs).where("doc_id != group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has; documents of which nothing is left go.

    What stays keeps its line breaks.  Documents without an id lose nothing.
    """
    cut = substring_dedup.remove_repeated_passages(docs, keep_layout=True).where("n_removed > 0")
    joined = docs.join(cut.select("doc_id", F.col("kept").alias("_kept")), "doc_id", "left").where("_kept is null or trim(_kept) != ''")
    text = F.coalesce("_kept", "text")
    return joined.withColumns({"text": text, "n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length(text))}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    leaks = decontamination.find_leaks(docs, tables.read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.where(F.size("hit") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids of each text's pieces, by the model in the folder TOKENIZER_DIR."""
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    return pieces.encode(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
