"""CSV files without a declared schema: what type every column's values allow.

All values are read, never a sample, so a column whose last file holds one
``n/a`` among its amounts is text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NOT_FINITE = r"\A(?i:nan|[+-]?inf(inity)?)\z"
# The types that a column can have, most specific first; text fits all values.
TYPES = ("int", "bigint", "double", "date", "boolean", "string")


def _fits(value: Column) -> list[Column]:
    """Whether a text value is of each of ``TYPES``."""
    whole = value.rlike(_WHOLE_NUMBER)
    return [whole & value.try_cast("int").isNotNull(), whole & value.try_cast("bigint").isNotNull(),
            value.rlike(_DECIMAL_NUMBER) | value.rlike(_NOT_FINITE), value.rlike(_DATE) & value.try_cast("date").isNotNull(),
            F.lower(value).isin("true", "false"), F.lit(True)]


def read_text_columns(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV files that share one header, every column as text with its padding.

    One task reads each file whole while ``multi_line`` is on. Turn it off
    for large files whose values hold no line breaks, so that Spark splits them.
    """
    return (spark.read.option("header", "true").option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def column_types(text: DataFrame) -> DataFrame:
    """The first of ``TYPES`` that fits all filled values of each column, and how many values are filled.

    Nulls and empty values decide nothing; a column without others is text.
    One aggregate over all columns: each value sets a bit for every type it
    is of, and the bits that all values share remain.
    """
    totals = []
    for i, name in enumerate(text.columns):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        bits = sum((F.when(fit, F.lit(1 << k)).otherwise(F.lit(0)) for k, fit in enumerate(_fits(value))), F.lit(0))
        totals += [F.bit_and(F.when(value.isNotNull(), bits)).alias(f"bits{i}"), F.count(value).alias(f"filled{i}")]
    rows = []
    for i, name in enumerate(text.columns):
        kind = F.lit(TYPES[-1])
        for k in reversed(range(len(TYPES) - 1)):
            kind = F.when(F.col(f"bits{i}").bitwiseAND(F.lit(1 << k)) != 0, F.lit(TYPES[k])).otherwise(kind)
        rows.append(F.struct(F.lit(name).alias("column_name"), kind.alias("type"), F.col(f"filled{i}").alias("filled_values")))
    return text.agg(*totals).select(F.inline(F.array(*rows)))


def read_inferred_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV files read with the types that their values allow; empty values are null except in text columns."""
    text = read_text_columns(spark, path, multi_line)
    types = {r["column_name"]: r["type"] for r in column_types(text).collect()}
    return text.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in text.columns])
