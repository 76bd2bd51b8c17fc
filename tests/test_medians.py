"""Exact lower medians and running totals against brute force, with a hot group, ties, nulls and weights."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimspark.operators.cleaning import silver_claims
from claimspark.operators.common import keep_first, lower_median, running_total


def _brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    for v in vals:
        if 2 * sum(1 for x in vals if x <= v) >= len(vals):
            return v


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    # One hot group with a third of the rows, several small groups, a null group and null values.
    for i in range(900):
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        v = rng.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0, float(rng.randint(0, 40))])
        rows.append((g, v))
    rows += [("single", 7.0), ("only_null", None), ("pair", 1.0), ("pair", 2.0)]
    return rows


@pytest.mark.parametrize("parts", [1, 4, 11])
def test_grouped_lower_median_matches_brute_force(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r["g"]: r["median"] for r in lower_median(df, "v", ["g"]).collect()}
    groups = {g for g, _ in rows if g is not None}
    want = {g: _brute_lower_median([v for k, v in rows if k == g]) for g in groups}
    want = {g: m for g, m in want.items() if m is not None}
    assert got == want


def test_overall_lower_median_and_weights(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    assert lower_median(df, "v").first()["median"] == _brute_lower_median([v for _, v in rows])
    weighted = spark.createDataFrame([(1.0, 3), (2.0, 1), (5.0, 3)], "v double, w long")
    assert lower_median(weighted, "v", weight="w").first()["median"] == 2.0


def test_running_total_spans_ranges(spark):
    rows = [("k", float(i), i % 4) for i in range(200)] + [("j", float(i), 1) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o double, n long").repartition(7)
    out = {(r["g"], r["o"]): (r["_cum"], r["_tot"]) for r in running_total(df, "n", "o", ["g"]).collect()}
    for g in ("k", "j"):
        mine = sorted((o, n) for k, o, n in rows if k == g)
        total = sum(n for _, n in mine)
        acc = 0
        for o, n in mine:
            acc += n
            assert out[(g, o)] == (acc, total)


def test_first_rows_carry_no_column_twice(spark):
    rows = [("a", None, 2, "x"), ("a", 3.0, 1, None), ("a", 3.0, 1, "w"), ("b", None, None, "z"), (None, 1.0, 5, "n")]
    df = spark.createDataFrame(rows, "key string, amount double, number int, other string")
    best = keep_first(df, ["key"], ["amount", "number"])
    assert {tuple(r) for r in best.collect()} == {("a", 3.0, 1, None), ("b", None, None, "z"), (None, 1.0, 5, "n")}
    carried = keep_first(df, ["key"], ["amount", "number"])._jdf.queryExecution().analyzed().toString()
    aggregate = next(line for line in carried.splitlines() if "Aggregate [" in line)
    assert "other#" in aggregate and "amount, amount#" not in aggregate


@pytest.mark.parametrize("exact", [True, False])
def test_claims_of_a_common_code_are_not_gathered(spark, exact):
    rows = [(f"c{i}", "p", "d", "A00", "HOT" if i % 3 else f"X{i % 7}", None if i % 5 == 0 else str(i), "2024-01-02", "0", "f.csv") for i in range(210)]
    rows += [("none", "p", "d", "A00", None, None, "2024-01-02", "0", "f.csv")]
    names = ["claim_id", "patient_id", "provider_id", "diagnosis_code", "procedure_code", "billed_amount", "date", "denial_flag", "source_file"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).withColumn("landed_at", F.lit("2024-02-01").cast("timestamp"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the planner knew no sizes
    try:
        cleaned = silver_claims(raw, exact=exact)
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        found = {r["claim_id"]: r["billed_amount"] for r in cleaned.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    hot = _brute_lower_median([float(r[5]) for r in rows if r[4] == "HOT" and r[5]])
    assert len(found) == len(rows) and all(found[r[0]] == hot for r in rows if r[4] == "HOT" and r[5] is None)


def test_medians_of_far_apart_values(spark):
    values = [-1e300, -70.0, -69.99, -0.001, 0.0, 0.0, 1e-9, 5.0, 5.01, 5.02, 1e12, float("inf")]
    rows = [(n, v) for n in range(1, len(values) + 1) for v in values[-n:]]
    found = {r["n"]: r["median"] for r in lower_median(spark.createDataFrame(rows, "n int, v double"), "v", ["n"]).collect()}
    assert found == {n: _brute_lower_median(values[-n:]) for n in range(1, len(values) + 1)}
