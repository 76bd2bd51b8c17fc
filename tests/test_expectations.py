"""Named expectations drop and count rows; published tables are found by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimspark.operators.expectations import not_null, write_expected


def test_failing_rows_are_dropped_and_counted_by_name(spark):
    rows = spark.createDataFrame([("a", 5.0), ("b", None), (None, -1.0), ("c", 0.0)], "id string, amount double")
    written = []
    conditions = {**not_null("id"), "positive": "amount > 0", "short": F.length("id") < 5}
    kept, counts = write_expected(rows, conditions, lambda df: written.append(df) or df.checkpoint())
    assert [tuple(r) for r in kept.collect()] == [("a", 5.0)] and len(written) == 1
    # A condition on a null value doesn't hold.
    assert (counts.checked, counts.dropped, counts.kept) == (4, 3, 1)
    assert counts.failed == {"valid_id": 1, "positive": 3, "short": 1}


def test_nothing_is_dropped_from_an_empty_table_or_without_conditions(spark):
    rows = spark.createDataFrame([("a",)], "id string")
    _, counts = write_expected(rows.filter("id = 'b'"), not_null("id"), lambda df: df.checkpoint())
    assert (counts.checked, counts.dropped, counts.failed) == (0, 0, {"valid_id": 0})
    kept, counts = write_expected(rows, {}, lambda df: df.checkpoint())
    assert kept.count() == counts.kept == 1
