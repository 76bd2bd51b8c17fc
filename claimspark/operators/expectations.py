"""Named expectations: rows that fail any are dropped, and counted while the rest is written."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DropCounts:
    """Rows checked, rows dropped, and rows that failed each expectation; a row may fail several."""

    checked: int
    dropped: int
    failed: dict[str, int]

    @property
    def kept(self) -> int:
        return self.checked - self.dropped


def not_null(*columns: str) -> dict[str, Column]:
    """An expectation ``valid_<column>`` for each column: its value isn't null."""
    return {f"valid_{c}": F.col(c).isNotNull() for c in columns}


def write_expected(df: DataFrame, expectations: Mapping[str, Column | str],
                   write: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DropCounts]:
    """Pass the rows that meet all expectations to ``write``; returns its result and the counts.

    An expectation is a condition, as a column or as SQL, under a name of the
    caller's choice. A condition that is null counts as failed. ``write``
    must write its input once; the counts are observed on the way, so the
    rows aren't computed a second time.
    """
    fails = [~F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False)) for c in expectations.values()]
    tested = df.withColumn("_fails", F.array(*fails) if fails else F.array().cast("array<boolean>"))
    any_fails = F.array_contains("_fails", True)
    seen = Observation()
    observed = tested.observe(seen, F.count(F.lit(1)).alias("checked"), F.count_if(any_fails).alias("dropped"),
                              *[F.count_if(F.col("_fails")[i]).alias(f"failed_{i}") for i in range(len(fails))])
    kept = write(observed.filter(~any_fails).drop("_fails"))
    counts = seen.get
    failed = {name: int(counts.get(f"failed_{i}", 0)) for i, name in enumerate(expectations)}
    return kept, DropCounts(int(counts.get("checked", 0)), int(counts.get("dropped", 0)), failed)


def counts_by_expectation(spark: SparkSession, counts: Mapping[str, DropCounts]) -> DataFrame:
    """One row for each entity and expectation, also where nothing failed."""
    rows = [(entity, name, c.checked, failed, c.dropped, c.kept) for entity, c in counts.items() for name, failed in c.failed.items()]
    return spark.createDataFrame(rows, "entity string, expectation string, checked_rows bigint, failed_rows bigint, "
                                       "dropped_rows bigint, kept_rows bigint")

