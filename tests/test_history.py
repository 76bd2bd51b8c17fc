"""A claim's history and its submissions, against values worked out by hand or day by day."""

from __future__ import annotations

import datetime as dt

import pytest

from claimspark.operators.history import earlier_days, resubmission_outcomes
from claimspark.plans.layers import gold_base


def test_history_leaves_out_the_same_day_and_undated_claims(spark):
    day = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5)]
    rows = [("a", "P1", "X", "T1", 10.0, day[1], 1), ("b", "P1", "X", "T2", 30.0, day[1], None), ("c", "P1", "Y", "T1", 99.0, day[2], 0),
            ("d", "P1", "X", "T1", None, day[3], None), ("e", "P2", "X", "T1", 5.0, day[3], 1), ("f", "P1", "X", "T1", 7.0, day[0], 1)]
    base = spark.createDataFrame(rows, "claim_id string, provider_id string, procedure_code string, patient_id string, "
                                       "billed_amount double, date date, denial_flag int")
    got = {r[0]: tuple(r)[1:] for r in earlier_days(base).collect()}
    assert got == {"a": (0, None, None, 0), "b": (0, None, None, 0), "c": (2, 0.5, None, 1), "d": (3, 0.3333, 20.0, 2),
                   "e": (0, None, 20.0, 2), "f": (None, None, None, None)}


def test_history_equals_a_plain_pass_over_the_days(spark, odd_dir):
    base = gold_base(spark, odd_dir).select("claim_id", "provider_id", "procedure_code", "patient_id", "billed_amount", "date", "denial_flag")
    base = base.checkpoint()
    rows = [r for r in base.collect()]
    dated = sorted((r for r in rows if r["date"]), key=lambda r: r["date"])
    providers, procedures, patients, want, i = {}, {}, {}, {}, 0
    while i < len(dated):
        today = [r for r in dated[i:i + 5000] if r["date"] == dated[i]["date"]]
        for r in today:
            n, flags = providers.get(r["provider_id"], (0, []))
            score = sum(flags) / n if flags else None
            billed = procedures.get(r["procedure_code"], [])
            want[r["claim_id"]] = (n, score, sum(billed) / len(billed) if billed else None, patients.get(r["patient_id"], 0))
        for r in today:
            n, flags = providers.get(r["provider_id"], (0, []))
            providers[r["provider_id"]] = (n + 1, flags + [r["denial_flag"]] * (r["denial_flag"] is not None))
            procedures.setdefault(r["procedure_code"], []).extend([r["billed_amount"]] * (r["billed_amount"] is not None))
            patients[r["patient_id"]] = patients.get(r["patient_id"], 0) + 1
        i += len(today)
    got = {r[0]: tuple(r)[1:] for r in earlier_days(base).collect()}
    assert len(got) == len(rows)
    for r in rows:
        expected = want.get(r["claim_id"], (None,) * 4)
        assert got[r["claim_id"]] == tuple(pytest.approx(v, abs=6e-5 if k == 1 else 1e-6) if v is not None else None
                                           for k, v in enumerate(expected))


def test_first_and_last_submission(spark):
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        # Sent three times; the second has two rows, and only the ends count.
        (" A", "p", "v", "k1", "px1", "$5", "2025-01-01", t[0]), ("A", "p", "v", "k1", "px1", "7", "2025-01-01", t[1]),
        ("A ", "p", "v", "k1", "px1", "8", "2025-01-01", t[1]), ("A", "p", "v", "k1", "unknown", "9.5", "n/a", t[2]),
        # Of two rows at the same time, the one with a patient stands for the submission, since nulls come last.
        ("B", None, " ", None, None, None, None, t[0]), ("B", " ", " ", None, None, None, None, t[0]), ("B", "p", "v", "--", "x", "0", "2025-02-30", t[2]),
        # Sent once, though with two rows; other case is another claim; no id is no claim.
        ("C", "p", "v", "k", "x", "1", "2025-01-01", t[0]), ("C", "p", "v", "k", "x", "2", "2025-01-01", t[0]),
        ("a", "p", "v", "k", "x", "1", "2025-01-01", t[0]), (None, "p", "v", "k", "x", "1", "2025-01-01", t[0]),
        (None, "p", "v", "k", "x", "1", "2025-01-01", t[1]),
    ]
    raw = spark.createDataFrame(rows, "claim_id string, patient_id string, provider_id string, diagnosis_code string, "
                                      "procedure_code string, billed_amount string, date string, landed_at timestamp")
    got = {r["claim_id"]: r for r in resubmission_outcomes(raw).collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a["submissions"], a["first_landed_at"], a["last_landed_at"]) == (3, t[0], t[2])
    assert (a["first_amount"], a["last_amount"]) == (None, 9.5)
    assert a["first_failures"] == ["billed_amount must be greater than 0"]
    assert a["last_failures"] == ["procedure_code is missing or UNKNOWN", "date is missing"]
    assert b["submissions"] == 2 and b["last_failures"] == [
        "diagnosis_code is missing", "billed_amount must be greater than 0", "date is missing"]
    assert b["first_failures"] == ["patient_id is missing", "provider_id is missing", "diagnosis_code is missing",
                                   "procedure_code is missing or UNKNOWN", "billed_amount must be greater than 0", "date is missing"]
