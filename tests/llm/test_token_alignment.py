import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from framelabels.llm import token_alignment as ta
from framelabels.llm.byte_tokens import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


def by_hand(texts):
    """Tokens of both libraries, every pair of them compared by their byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, ta.TOKENIZER_A))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, ta.TOKENIZER_B))
    letters = byte_letters()
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(bytes_a) != b"".join(bytes_b) or (text and b"".join(bytes_a) != f" {text}".encode()):
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([0, *map(len, x)]).tolist() for x in (bytes_a, bytes_b))
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ",".join(str(t) for t, e in zip(a, ends_a[1:]) if x < e <= y) + "|" + ",".join(str(t) for t, e in zip(b, ends_b[1:]) if x < e <= y)
            for x, y in zip(cuts, cuts[1:])
        ]
        counts.update((a[i], b[j]) for i, j in links)
        rows.append((len(a), len(b), len(groups), ";".join(groups), [(a[i], b[j]) for i, j in links]))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (n_a, n_b, n, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for n_a, n_b, n, g, links in rows
    ]


def test_alignment_equals_comparing_all_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ta, "LANE", 7)
    monkeypatch.setattr(ta, "STEP_CHARS", 2000)
    monkeypatch.setattr(ta, "BLOCK_CHARS", 9000)
    rng = random.Random(2)
    words = ["naïveté", "tokenizer", "  ", "\n", "東京都", "👍🏽", "<s>", "<|endoftext|>", "it's", "2024", "aaaa", "\t", "straße", "\x00"]
    texts = [None, "", " ", "\n", "▁", "a ▁ b", "same", "same", "x" * 500]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80)]
    rows = [(None if k == 6 else k // 2, t, k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, block int").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, *r[1:]) for r in ta.aligned_documents(spark, str(tmp_path)).collect()]
    want = [(i, *values) for (i, _, _), values in zip(rows, by_hand(texts))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert ta.aligned_documents(spark, str(tmp_path)).collect() == []
