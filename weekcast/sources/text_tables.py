"""Delimited-text inputs and small inspection helpers.

Sales exports often arrive as CSV with a header line. They are read with
the same declared schemas as the Parquet tables, never by inferring types.
Columns are found by their names in the header, so their order is free,
and the demand column goes through a tolerant cast: text such as ``2.7``
becomes 2 (truncated) and anything that is not a number becomes NULL,
instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.sources.tables import SCHEMAS

# Integer columns that exports sometimes write as decimals or free text.
COUNT_COLUMNS = ("demand", "units_sold", "units_returned")


def cast_count(col: Column) -> Column:
    """Text to integer through a double, truncating; NULL when not a number."""
    return col.try_cast("double").try_cast("int")


#: Holds the text of records that do not fit the declared types; null for all others.
BAD_RECORD = "bad_record"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    # Stands for an unquoted empty field, so that a quoted one stays an empty text.
    "nullValue": "\x00null",
}


def read_csv_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All records of a CSV export of table ``name``, with the text of bad ones in ``bad_record``.

    Expects a header line, UTF-8 and any line ends; quoted fields may hold
    commas, quotes and line breaks. Columns may come in any order, but in the
    same one in all files under ``path``. Declared columns that the header
    lacks are NULL, and others are ignored. Integer count columns are read as
    text and cast with :func:`cast_count`. A record is bad if it has too many or
    too few fields or a value that its column's type does not allow; what fits
    is still there.
    """
    declared: T.StructType = SCHEMAS[name]
    counts = {f.name for f in declared.fields if f.name in COUNT_COLUMNS}
    types = {f.name: T.StringType() if f.name in counts else f.dataType for f in declared.fields}
    header = spark.read.options(**_DIALECT).csv(path).columns
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    raw = (
        spark.read.schema(schema.add(BAD_RECORD, T.StringType()))
        .options(**_DIALECT, mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_RECORD, enforceSchema=False)
        .csv(path)
    )

    def column(f: T.StructField) -> Column:
        if f.name not in header:
            return F.lit(None).cast(f.dataType).alias(f.name)
        return (cast_count(F.col(f.name)) if f.name in counts else F.col(f.name)).alias(f.name)

    return raw.select(*map(column, declared.fields), BAD_RECORD)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of a CSV export in the form of table ``name``; values that do not fit are NULL."""
    return read_csv_records(spark, path, name).drop(BAD_RECORD)


def read_segment(spark: SparkSession, root: str, segment: str, schema: T.StructType | None = None) -> DataFrame:
    """One segment of a table stored partitioned by ``segment``; only its folder is scanned."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root).where(F.col("segment") == F.lit(segment))


def preview_rows(df: DataFrame, key, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``key`` order, so a preview is the same on every run."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)
