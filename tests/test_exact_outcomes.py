"""Results that must not depend on a plan, and values that must survive files, tokens and odd requests."""

from __future__ import annotations

import base64
import csv

import pytest
from pyspark.sql import functions as F

from claimspark.functions.tokens import token_identity
from claimspark.operators.requests import request_errors
from claimspark.plans import claims, privacy
from tests.compare import rows_of


def test_disclosures_are_the_same_when_every_join_shuffles(spark, sf01):
    expected = rows_of(privacy.disclosure_log(spark, sf01))
    for size in ("2k", "16k"):
        changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                   "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
                   "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
        before = {k: spark.conf.get(k, None) for k in changed}
        try:
            for k, v in changed.items():
                spark.conf.set(k, v)
            assert rows_of(privacy.disclosure_log(spark, sf01)) == expected
        finally:
            for k, v in before.items():
                spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize(("payload", "status"), [
    ('{"email":"a@example.org"}', "authenticated"),
    (' {"sub":"7"} ', "authenticated"),
    ('{"email":"a@example.org"} junk', "invalid_token"),
    ('{"email":"a@example.org"},{"sub":"7"}', "invalid_token"),
    ("{'email':'a@example.org'}", "invalid_token"),
    ("{}", "invalid_token"),
    ("[1]", "invalid_token"),
])
def test_tokens_hold_exactly_one_json_object(spark, payload, status):
    # Tokens are made up for the test.
    token = "Bearer h." + base64.urlsafe_b64encode(payload.encode()).decode().rstrip("=") + ".s"
    row = spark.createDataFrame([(token,)], "auth string").select(token_identity("auth").alias("t")).first()
    assert row["t"]["auth_status"] == status


def test_requests_without_ids_are_errors(spark):
    rows = [(1, [], None), (2, None, "name\nx\n"), (3, None, "claim_id\n"), (4, ["CLM1"], None), (5, None, "claim_id\nCLM1\n")]
    got = request_errors(spark.createDataFrame(rows, "request_id long, claim_ids array<string>, upload_csv string"))
    assert {r["request_id"] for r in got.collect()} == {1, 2, 3}


def test_quarantined_dimensions_share_one_run_time(spark, odd_dir):
    assert claims.quarantine_dimensions(spark, odd_dir).select("quarantine_timestamp").distinct().count() == 1


def test_stage_counts_add_up(spark, sf001):
    counts = claims.stage_counts(spark, sf001)
    assert counts.filter("rows_read <> quarantined + duplicates_dropped + kept or duplicates_dropped < 0").count() == 0
    assert counts.agg(F.sum("rows_read")).first()[0] > 0
