"""Normalisation of class names typed by annotators."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Python workers may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(name: str | None) -> str | None:
    """NFKC, case folding, trimming and collapsing inner blank runs to one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@pandas_udf(StringType())
def _normalize(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def normalized_name(name: Column) -> Column:
    """Column form of :func:`normalize_name` (Arrow-batched)."""
    return _normalize(name)
