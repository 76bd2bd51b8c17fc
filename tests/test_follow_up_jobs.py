"""Worklists, review trails and disclosure accounts, against values worked out by hand or plainly."""

from __future__ import annotations

import base64
import datetime as dt
import json
from collections import defaultdict

import pytest

from claimspark.operators.privacy import disclosure_accounting
from claimspark.operators.requests import claim_review_trail
from claimspark.plans import triage

T = [dt.datetime(2025, 3, day) for day in range(1, 8)]


def test_worklist_of_all_claims_is_whole_and_in_order(spark, odd_dir):
    lists = defaultdict(list)
    for r in triage.remediation_worklist(spark, odd_dir).collect():
        lists[r["provider_id"]].append(r)
    for rows in lists.values():
        rows.sort(key=lambda r: r["priority"])
        assert [r["priority"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r["amount_at_risk"], r["claim_id"]))
    flagged = triage.claim_triage(spark, odd_dir).filter("status in ('rule_fail', 'high')").count()
    assert sum(map(len, lists.values())) == flagged > 0


def _token(email: str | None) -> str:
    """A made-up, unsigned bearer token."""
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "none"}, {"email": email, "sub": "u"})]
    return f"Bearer {parts[0]}.{parts[1]}.x"


def test_reviewers_of_a_claim(spark):
    rows = [(1, T[0], T[1], _token("A@x.org"), ["c1", "c1", "c2", "unknown"], None), (2, T[2], T[3], _token("A@x.org"), ["c1"], None),
            (3, T[1], T[2], _token("a@x.org"), ["c1"], None), (4, T[4], T[5], None, ["c1"], None),
            (5, T[4], None, _token("A@x.org"), ["c1"], None), (6, T[4], T[5], _token("A@x.org"), ["c1"], "failed")]
    requests = spark.createDataFrame(
        [(i, at, done, "10.0.0.9", None, auth, ids, None, error) for i, at, done, auth, ids, error in rows],
        "request_id bigint, received_at timestamp, completed_at timestamp, peer_addr string, forwarded_for string, "
        "authorization string, claim_ids array<string>, upload_csv string, error_detail string")
    gold = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", "p3")], "claim_id string, patient_id string")
    got = sorted(tuple(r) for r in claim_review_trail(requests, gold).collect())
    assert got == [("c1", False, "10.0.0.9", "p1", 1, T[4], T[4]), ("c1", True, "A@x.org", "p1", 2, T[0], T[2]),
                   ("c1", True, "a@x.org", "p1", 1, T[1], T[1]), ("c2", True, "A@x.org", "p2", 1, T[0], T[0])]


def test_trail_adds_up_to_the_successful_requests(spark, odd_dir):
    shown = triage.resolve_requested_claims(spark, odd_dir).filter("found").join(
        spark.read.parquet(f"{odd_dir}/api_requests.parquet").filter("completed_at is not null and error_detail is null"), "request_id", "left_semi")
    trail = triage.claim_review_trail(spark, odd_dir)
    assert trail.agg({"requests": "sum"}).first()[0] == shown.count() > 0


def test_a_patient_learns_who_saw_what(spark):
    log = spark.createDataFrame(
        [("view", "Nurse", "ann", "p", None, "allowed", T[2]), ("view", "Clerk", "ann", "p", None, "allowed", T[0]),
         ("view", "Nurse", "ann", "p", None, "blocked", T[5]), ("view", "Patient", "pat", "p", None, "allowed", T[1]),
         ("view", "Guest", "gus", "p", None, "allowed", T[1]), ("share", "Nurse", "ann", "p", "lab", "allowed", T[3]),
         ("share", "Nurse", "ann", "p", "lab", "consent", T[4]), ("notice_ack", "Nurse", "ann", "p", None, "allowed", T[4])],
        "action string, role string, user_name string, patient_id string, recipient string, status string, time timestamp")
    permissions = spark.createDataFrame([("Nurse", ["phone", "dob"]), ("Clerk", ["name", "phone", "other"]), ("Patient", ["name"]), ("Guest", ["other"])],
                                        "role string, allowed_fields array<string>")
    got = sorted((tuple(r) for r in disclosure_accounting(log, permissions).collect()), key=str)
    assert got == [("p", "share", "lab", 1, T[3], T[3], None), ("p", "view", "ann", 2, T[0], T[2], ["dob", "name", "phone"])]
