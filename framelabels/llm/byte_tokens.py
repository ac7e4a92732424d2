"""Token ids of a byte-level BPE tokenizer, read from its JSON file.

Most texts go through tiktoken, which gives the same ids as the tokenizers
library several times faster.  Very long runs of white space overflow its
stack, so texts that hold one go through the slower library.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

import tiktoken
import tokenizers

#: How the vocabulary's texts were split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that goes through the slower library, and the length from which texts are searched for it.
LONG_GAP, LONG_TEXT = re.compile(r"\s{100000}"), 100_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteTokenizer:
    """A tokenizer by the text of its file; ``parse_special`` reads names of special tokens in texts as such."""

    content: str
    parse_special: bool = False
    _fast: object = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str, parse_special: bool = False) -> ByteTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), parse_special)

    def __getstate__(self) -> dict:
        return {"content": self.content, "parse_special": self.parse_special}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _prepare(self) -> None:
        settings, letters = json.loads(self.content), byte_letters()
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in settings["model"]["vocab"].items()
            if token not in special
        }
        self._special = re.compile("|".join(map(re.escape, special))) if special and self.parse_special else None
        self._exact = tokenizers.Tokenizer.from_str(self.content)
        self._exact.encode_special_tokens = not self.parse_special
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._spelled[rank] = token

    @property
    def spelled(self) -> list[bytes]:
        """The bytes of each token, by id."""
        if self._fast is None:
            self._prepare()
        return self._spelled

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without tokens around it."""
        if self._fast is None:
            self._prepare()
        if (len(text) >= LONG_TEXT and LONG_GAP.search(text)) or (self._special and self._special.search(text)):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)
