import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from framelabels.llm import packing
from framelabels.llm.byte_tokens import ByteTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


@pytest.mark.parametrize("special", [False, True])
def test_ids_equal_the_tokenizers_library(special):
    exact = Tokenizer.from_file(FILE)
    exact.encode_special_tokens = not special
    ours = ByteTokenizer.load(FILE, special)
    texts = ["", " ", "a  b\n\n c", "it's 12 o'clock", "<|endoftext|>", "x <|endoftext|>y", "naïve 東京 ａ 👍🏽 \x00  ", "a" * 3000, " " * 1_100_000 + "a"]
    for text in texts:
        assert ours.encode(text) == exact.encode(text, add_special_tokens=False).ids
        if not special:
            assert b"".join(ours.spelled[i] for i in ours.encode(text)) == text.encode()


def packed(rows):
    """Check a packing's rules; return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.LENGTH
    return len(sequences)


def test_pieces_hold_all_tokens_and_fill_sequences(spark):
    exact = Tokenizer.from_file(FILE)
    texts = [None, "", "one two", "one two", "word " * 2046, "word " * 2047 + "x", "<|endoftext|>" * 5000, *(f"n{i} " * (i * 37 % 900) for i in range(300))]
    docs = spark.createDataFrame([(None if i == 2 else i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    cut = packing.token_pieces(docs, ByteTokenizer.load(FILE, True))
    got = sorted(zlib.crc32(r.ids) for r in packing.pack(cut).collect())
    want, total = [], 0
    for text in texts:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        first = len(ids) % 2048 if len(ids) > 2048 else len(ids)
        want += [zlib.crc32(p.tobytes()) for p in [ids[:first], *np.split(ids[first:], range(2048, len(ids) - first, 2048))] if len(p)]
    assert got == sorted(want)
    rows = packing.pack(cut.drop("ids")).collect()
    assert packed(rows) <= -(-total // 2048) + 2


def test_packing_is_close_to_the_lower_bound(spark):
    sizes = np.random.default_rng(3).geometric(1 / 600, 40_000).clip(1, 2048)
    rows = packing.pack(spark.createDataFrame([(int(s),) for s in sizes], "length long")).collect()
    assert sorted(r.length for r in rows) == sorted(sizes)
    assert packed(rows) <= 1.002 * sizes.sum() / 2048 + 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, ByteTokenizer.load(FILE))).collect() == []
