"""Unicode normalisation of labels and names.

Spark SQL has no Unicode normalisation function, so these two small
helpers run as Arrow-batched pandas UDFs; everything around them (case,
white space, character classes) uses Spark's own string functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _strip_marks(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return s.map(one)


@pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def fold_accents(col: Column) -> Column:
    """Compatibility-decompose (NFKD) and drop combining marks: ``SÚR`` -> ``SUR``."""
    return _strip_marks(col)


def normalize_name(col: Column) -> Column:
    """NFKC, lower case, and runs of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_nfkc(col)), r"\s+", " "))
