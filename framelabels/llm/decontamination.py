"""Training documents that repeat passages of benchmark items.

A positional inverted index keeps, for every word that occurs in the benchmark,
where the training documents have it.  A benchmark window is looked up by the
three rarest of its words that the documents use, whose position lists are shifted
by their places in the window and intersected.  Only where two agree is the text
compared: all words in order are an exact match, most of them close together a
near one.  Everything is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelabels import session
from framelabels.llm import tables

#: Consecutive words of a benchmark item that count as a leak.
WINDOW = 10

#: Words that a window is looked up by, and how many must agree.  The third allows for a changed one.
RARE, AGREEING = 3, 2

#: A near match has at least this share of a window's different words ...
NEAR_SHARE = 0.8
#: ... in the place of the window or at most this many words beside it.
NEAR_REACH = 2

#: Rows of a benchmark-sized table that are copied to every task; larger ones are joined by shuffling.
MAX_COPIED_ROWS = 200_000

#: Runs of letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _lower(word: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _copied_if_small(frame: DataFrame) -> DataFrame:
    return F.broadcast(frame) if frame.limit(MAX_COPIED_ROWS + 1).count() <= MAX_COPIED_ROWS else frame


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every ``size`` consecutive words of each item, or all words of a shorter one.

    ``items`` needs ``item_id`` and ``text``.  Returns distinct ``item``, ``words``.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), F.transform(_words(F.col("text")), _lower).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    cut = words.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
    return cut.select("item", F.slice("all", F.col("start"), size).alias("words")).distinct()


def positions(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index: a row ``doc``, ``n_words``, ``pos``, ``word`` for each use of one of the ``terms``.

    ``docs`` needs ``doc`` and ``text``.  Each document also has a row with a
    null ``word`` that carries its length.
    """
    words = docs.select("doc", _words(F.col("text")).alias("all")).select("doc", F.size("all").alias("n_words"), "all")
    # The empty string before the first word gives every document its own row.
    uses = words.select("doc", "n_words", F.posexplode(F.concat(F.array(F.lit("")), "all")).alias("at", "raw"))
    uses = uses.select("doc", "n_words", (F.col("at") - 1).alias("pos"), _lower(F.col("raw")).alias("raw"))
    terms = _copied_if_small(terms.select(F.col("word")))
    found = uses.join(terms, F.col("raw") == F.col("word"), "left")
    return found.where(F.col("word").isNotNull() | (F.col("pos") < 0)).drop("raw")


def _is_near(words: Column, start: Column, window: Column) -> Column:
    """Whether most different words of a window are among ``words`` around position ``start``."""
    first = F.greatest(start + 1 - NEAR_REACH, F.lit(1))
    around = F.slice(words, first, F.size(window) + 2 * NEAR_REACH)
    return F.size(F.array_intersect(window, around)) >= NEAR_SHARE * F.size(F.array_distinct(window))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each document repeats ``size`` consecutive words of an item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Words are compared with A-Z in lower case; nulls have none.  Returns, for
    every row of ``docs``, ``doc_id``, ``n_words``, ``hit`` (positions from 0 of
    words inside a repeated window), ``items`` (ids as strings, sorted) and
    ``near_items``: items with no repeated window, but one of which most words
    stand close together, as when single words were changed or put in.  Rows with
    a repeated or missing ``doc_id`` each get the result of their own text; items
    without an id are looked for, but not named.
    """
    # The text's hash tells apart rows that share an id or have none.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    wanted = session.materialize(windows(items, size), "benchmark-windows")
    terms = wanted.select(F.explode("words").alias("word")).distinct()
    index = session.materialize(positions(docs, terms), "positions")
    uses = index.where(F.col("word").isNotNull())

    counts = _copied_if_small(uses.groupBy("word").count())
    placed = wanted.select("item", "words", F.posexplode("words").alias("place", "word")).join(counts, "word")
    known = F.array_sort(F.collect_list(F.struct("count", "place", "word")))
    lookups = (
        placed.groupBy("item", "words")
        .agg(known.alias("known"))
        .where(F.size(F.array_distinct("known.word")) >= NEAR_SHARE * F.size(F.array_distinct("words")))
        .select(F.xxhash64("item", "words").alias("key"), "item", "words", F.slice("known", 1, RARE).alias("rare"))
    )
    lookups = session.materialize(lookups, "benchmark-lookups")

    # Where windows would start, by the uses of each of their rare words.
    keys = _copied_if_small(lookups.select("key", F.explode("rare").alias("rare")).select("key", "rare.word", "rare.place"))
    starts = uses.join(keys, "word").select("key", "doc", (F.col("pos") - F.col("place")).alias("start")).where("start >= 0")
    agreed = starts.groupBy("key", "doc", "start").agg(F.count("*").alias("agreeing"))
    named = agreed.join(_copied_if_small(lookups), "key").where(F.col("agreeing") >= F.least(F.lit(AGREEING), F.size("rare")))
    maybe = named.groupBy("doc").agg(F.collect_list(F.struct("item", "start", "words")).alias("maybe"))

    # As the output of explode, a text's words are made once, not anew for every comparison.
    words = F.explode(F.array(F.transform(_words(F.col("text")), _lower)))
    same = docs.join(maybe, "doc").select("doc", "maybe", words.alias("all"))
    same = same.select(
        "doc",
        F.filter("maybe", lambda m: F.slice("all", m["start"] + 1, F.size(m["words"])) == m["words"]).alias("found"),
        F.filter("maybe", lambda m: _is_near(F.col("all"), m["start"], m["words"])).alias("near"),
    )
    spans = F.transform("found", lambda m: F.sequence(m["start"], m["start"] + F.size(m["words"]) - 1))
    hits = same.select(
        "doc",
        F.array_sort(F.array_distinct(F.flatten(spans))).alias("hit"),
        F.array_sort(F.array_distinct(F.array_compact("found.item"))).alias("items"),
        F.array_sort(F.array_except(F.array_compact("near.item"), F.col("found.item"))).alias("near_items"),
    ).dropDuplicates(["doc"])
    lengths = index.where(F.col("word").isNull()).select("doc", "n_words")
    return lengths.join(hits, "doc", "left").select(
        "doc.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
        *[F.coalesce(ids, F.array().cast("array<string>")).alias(ids) for ids in ("items", "near_items")],
    )


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (digest of the comma-joined item ids), ``contaminated`` and ``n_near_items``
    (further items that it nearly repeats).
    """
    found = find_leaks(tables.read(spark, path, "documents"), tables.read(spark, path, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
