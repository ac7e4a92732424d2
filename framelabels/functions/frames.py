"""Expressions over frame numbers and the deleted-frame text of a media item.

``engine_data.deleted_frames`` is free text: ``''`` for none, NULL, or a comma
list that may carry blanks, leading zeros, repeats, numbers past the last
frame or surrounding braces.  Two readings exist:

* ``corrected`` -- trim each token and read it as a decimal integer (leading
  zeros allowed); anything else is ignored.
* ``reference`` -- a token deletes frame ``f`` only if it is exactly the text
  of ``f``, so ``' 2'`` and ``'02'`` delete nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with optional leading zeros.
DIGITS = r"^[0-9]+$"
# A decimal integer written the canonical way: no blanks, signs or leading zeros.
CANONICAL_INT = r"^(0|[1-9][0-9]*)$"

MODES = ("corrected", "reference")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def deleted_tokens(text: Column) -> Column:
    """The raw comma tokens of a deleted-frame text (empty for NULL or '')."""
    return F.when((text.isNull()) | (text == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(text, ",")
    )


def token_frame(token: Column, mode: str = "corrected") -> Column:
    """The frame number a token deletes, or NULL if it deletes none."""
    check_mode(mode)
    if mode == "corrected":
        t = F.regexp_replace(token, r"^\s+|\s+$", "")
        return F.when(t.rlike(DIGITS), t.try_cast("int"))
    return F.when(token.rlike(CANONICAL_INT), token.try_cast("int"))
