"""Column functions and request parsing on small hand-built rows, odd rows included."""

from __future__ import annotations

import base64
import json

from claimspark.functions import (
    client_ip,
    cost_ratio,
    normalize_code,
    parse_amount,
    parse_iso_date,
    risk_percent,
    severity_score,
    source_title,
    title_case,
    token_identity,
)
from claimspark.operators import requests


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_code(spark):
    got = _one(spark, normalize_code("v"), [" k52-9", "K52.9", "--", None, "px-1042", "ß9"])
    assert got == ["K529", "K529", "", None, "PX1042", "9"]


def test_title_case(spark):
    got = _one(spark, title_case("v"), ["dr. lolo loor", " MEDIUM", "x-ray  tech", "", None])
    assert got == ["Dr. Lolo Loor", "Medium", "X-ray  Tech", "", None]


def test_parse_amount(spark):
    got = _one(spark, parse_amount("v"), [" 12.50 ", "$12", "n/a", "", "-3", "0", "1e3", None, "1.2.3"])
    assert got == [12.5, None, None, None, -3.0, 0.0, 1000.0, None, None]


def test_parse_iso_date(spark):
    got = _one(spark, parse_iso_date("v"), ["2024-02-29", "2024-02-30", "03/01/2024", "n/a", None, " 2024-01-01"])
    assert [str(x) if x else None for x in got] == ["2024-02-29", None, None, None, None, None]


def test_cost_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1.005, 0.0), (10.0, -1.0), (None, 5.0), (7091.5, 0.0)], "b double, a double")
    got = [r[0] for r in df.select(cost_ratio("b", "a")).collect()]
    assert got == [1.01, None, None, 7091.5]


def test_severity_score(spark):
    assert _one(spark, severity_score("v"), ["High", "Medium", "Low", "high", "Critical", None]) == [3, 2, 1, 0, 0, 0]


def test_risk_percent(spark):
    assert _one(spark, risk_percent("v"), [0.12345, 0.125, None, 1.0], "v double") == [12, 13, 0, 100]


def test_source_title(spark):
    got = _one(spark, source_title("v"), ["/p/claim_rules_v0007.txt", "file:/a/b/high_cost-review_x2y.txt",
                                          "ALL_CAPS.txt"])
    assert got == ["Claim Rules V0007", "High Cost-Review X2Y", "All Caps"]


def test_client_ip(spark):
    df = spark.createDataFrame([(" 198.51.100.2, 10.0.0.1", "10.1.1.1"), ("", "10.1.1.1"), (None, None),
                                (None, "10.2.2.2")], "f string, p string")
    got = [r[0] for r in df.select(client_ip("f", "p")).collect()]
    assert got == ["198.51.100.2", "10.1.1.1", "unknown", "10.2.2.2"]


def _b64(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj).encode()
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def test_token_identity(spark):
    # Made-up tokens for the test; no real credentials.
    head = _b64({"alg": "none"})
    good = f"Bearer {head}.{_b64({'email': 'a@example.org', 'sub': 42, 'name': 'Ann Example'})}.sig"
    cases = [
        (good, ("authenticated", "a@example.org", "42", "Ann Example")),
        (None, ("missing", None, None, None)),
        ("", ("missing", None, None, None)),
        ("Bearer ", ("invalid_token", None, None, None)),
        (f"Bearer {head}.{_b64({})}.sig", ("invalid_token", None, None, None)),
        (f"Bearer {head}.{_b64(b'not json')}.sig", ("invalid_token", None, None, None)),
        (f"Bearer {head}.{_b64({'email': 'b@example.org'})}", ("invalid_token", None, None, None)),
        (f"{head}.{_b64({'name': 'No Prefix'})}.sig", ("authenticated", None, None, "No Prefix")),
        (f"bearer {head}.{_b64({'name': 'x'})}.sig", ("authenticated", None, None, "x")),
        (f"Bearer {head}.{_b64(b'\xff\xfe')}.sig", ("invalid_token", None, None, None)),
        (f"Bearer {head}.{_b64([1, 2])}.sig", ("invalid_token", None, None, None)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "authorization string")
    got = [tuple(r[0]) for r in df.select(token_identity("authorization")).collect()]
    assert got == [want for _, want in cases]


def test_requested_ids_from_lists_and_uploads(spark):
    rows = [
        (1, ["A1", " a2 ", "A1", ""], None),
        (2, None, "  Claim_ID ,x\r\nC1,1\r\n\r\n C2 ,2\n,3\nC1\n  "),
        (3, None, "id,other\nC9,1"),
        (4, None, "x, claim_id\n1\n2,D7\n"),
        (5, None, None),
        (6, [], None),
    ]
    df = spark.createDataFrame(rows, "request_id long, claim_ids array<string>, upload_csv string")
    got = [(r["request_id"], r["position"], r["claim_id"]) for r in
           requests.requested_claim_ids(df).orderBy("request_id", "position").collect()]
    assert got == [(1, 1, "A1"), (1, 2, " a2 "), (1, 3, "A1"), (1, 4, ""),
                   (2, 1, "C1"), (2, 2, "C2"), (2, 3, "C1"), (4, 1, "D7")]
    errors = {r["request_id"]: r["error"] for r in requests.request_errors(df).collect()}
    assert errors == {3: "CSV has no claim_id column", 5: "CSV has no claim_id column", 6: "Request has no claim IDs"}


def test_only_whole_iso_dates_are_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-29", "2024-02-9 ", " 2024-02-9", "2024-02-29 ", "2024-02-1T", "12024-1-01", "2024/02/29", "2024-13-01", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t")).collect()
    assert [str(r[0]) for r in found] == ["2024-02-29"] + ["None"] * (len(texts) - 1)
