"""Logged screening requests: requested IDs, their resolution, answers and security audit events."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.columns import client_ip
from claimspark.functions.tokens import token_identity
from claimspark.operators.triage import NOT_FOUND, RESULT_COLUMNS

_NOT_FOUND_NOTE = "Claim %s was not found in the system; check the claim ID and submit the request again."


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def upload_id_column(upload: Column) -> Column:
    """1-based position of the first header field named 'claim_id' (trimmed, any case); 0 if none."""
    lines = F.split(strip_ws(upload), r"\r?\n", -1)
    header = F.split(F.element_at(lines, 1), ",", -1)
    return F.array_position(F.transform(header, lambda h: F.lower(strip_ws(h))), F.lit("claim_id"))


def upload_ids(upload: Column) -> Column:
    """Claim IDs of an uploaded CSV text, in file order, trimmed, blanks dropped, repeats kept.

    Lines split on LF with an optional CR; the ID is the comma-separated
    field under the 'claim_id' header (a missing field counts as blank).
    An upload with no such header gives an empty list.
    """
    lines = F.split(strip_ws(upload), r"\r?\n", -1)
    pos = upload_id_column(upload)
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    values = F.transform(body, lambda line: strip_ws(F.coalesce(F.get(F.split(line, ",", -1), pos - 1), F.lit(""))))
    return F.when(pos > 0, F.filter(values, lambda v: v != F.lit(""))).otherwise(F.array().cast("array<string>"))


def requested_list(requests: DataFrame) -> Column:
    """The IDs a request asked for: its list as received, else those of its upload, else []."""
    return F.coalesce(F.col("claim_ids"), F.when(F.col("upload_csv").isNotNull(), upload_ids(F.col("upload_csv"))),
                      F.array().cast("array<string>"))


def requested_claim_ids(requests: DataFrame) -> DataFrame:
    """One row per request and requested value: (request_id, position, claim_id)."""
    return requests.select("request_id", F.posexplode(requested_list(requests)).alias("_p", "claim_id")) \
        .select("request_id", (F.col("_p") + 1).cast("int").alias("position"), "claim_id")


def request_errors(requests: DataFrame) -> DataFrame:
    """Requests without IDs, with the error: an empty list, or a file with no 'claim_id' column or no IDs."""
    uploads = requests.filter(F.col("claim_ids").isNull() | (F.size("claim_ids") == 0))
    missing_col = F.col("upload_csv").isNull() | (upload_id_column(F.col("upload_csv")) == 0)
    return uploads.select(
        "request_id",
        F.when(F.size("claim_ids") == 0, F.lit("Request has no claim IDs"))
         .when(missing_col, F.lit("CSV has no claim_id column"))
         .when(F.size(upload_ids(F.col("upload_csv"))) == 0, F.lit("CSV has no claim IDs")).alias("error"),
    ).filter(F.col("error").isNotNull())


def resolve_requested(ids: DataFrame, gold: DataFrame) -> DataFrame:
    """Each request's distinct IDs matched exactly to gold claims; unknown IDs are marked."""
    distinct = ids.select("request_id", "claim_id").distinct()
    hits = gold.select("claim_id", "provider_id", "billed_amount", F.lit(True).alias("_hit"))
    joined = distinct.join(hits, on="claim_id", how="left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select("request_id", "claim_id", found.alias("found"), "provider_id", "billed_amount",
                         F.when(~found, F.lit(NOT_FOUND)).alias("failure"))


def answer_requests(ids: DataFrame, gold_ids: DataFrame, results: DataFrame) -> DataFrame:
    """Triage rows per request and distinct ID; IDs absent from gold get a not-found result.

    One left join of the distinct requested IDs with the triage results;
    a claim's row does not depend on the other IDs of its request.
    """
    distinct = ids.select("request_id", "claim_id").distinct()
    joined = distinct.join(results.withColumn("_hit", F.lit(True)), on="claim_id", how="left")
    hit = F.col("_hit").isNotNull()
    nf = F.array(F.lit(NOT_FOUND))
    cols = {
        "status": F.when(hit, F.col("status")).otherwise(F.lit("rule_fail")),
        "risk_level": F.when(hit, F.col("risk_level")).otherwise(F.lit("rule_fail")),
        "rule_failures": F.when(hit, F.col("rule_failures")).otherwise(nf),
        "risk_reasons": F.when(hit, F.col("risk_reasons")).otherwise(nf),
        "ai_recommendation": F.when(hit, F.col("ai_recommendation"))
                              .otherwise(F.format_string(_NOT_FOUND_NOTE, F.col("claim_id"))),
    }
    return joined.withColumns(cols).select("request_id", *RESULT_COLUMNS)


def request_identities(requests: DataFrame) -> DataFrame:
    """Client address and the identity the bearer token claims, per request."""
    ident = token_identity(F.col("authorization"))
    return requests.select("request_id", client_ip("forwarded_for", "peer_addr").alias("client_ip"),
                           ident.alias("_id")).select("request_id", "client_ip", "_id.*")


def audit_requests(requests: DataFrame) -> DataFrame:
    """One SECURITY_AUDIT_REQUEST event per received request."""
    ids = requested_list(requests)
    ident = token_identity(F.col("authorization"))
    return requests.select(
        "request_id", F.lit("SECURITY_AUDIT_REQUEST").alias("event"), F.col("received_at").alias("ts"),
        client_ip("forwarded_for", "peer_addr").alias("client_ip"), ident.alias("_id"),
        F.size(ids).cast("int").alias("claim_count"), ids.alias("claim_ids"),
    ).select("request_id", "event", "ts", "client_ip", "_id.*", "claim_count", "claim_ids",
             F.when(F.col("claim_count") > 1, F.lit("multiple")).otherwise(F.lit("single")).alias("request_type"))


def audit_responses(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """One SECURITY_AUDIT_RESPONSE event per finished request, with outcome counts or the error."""
    done = requests.filter(F.col("completed_at").isNotNull())
    ident = token_identity(F.col("authorization"))
    counts = summary.select("request_id", "rule_failed", "high", "medium", "low")
    joined = done.join(counts, on="request_id", how="left")
    ok = F.col("error_detail").isNull()
    metrics = F.struct(
        F.coalesce("rule_failed", F.lit(0)).cast("bigint").alias("rule_fail_count"),
        F.coalesce("high", F.lit(0)).cast("bigint").alias("high_risk_count"),
        F.coalesce("medium", F.lit(0)).cast("bigint").alias("medium_risk_count"),
        F.coalesce("low", F.lit(0)).cast("bigint").alias("low_risk_count"),
    )
    latency = F.expr("(unix_micros(completed_at) - unix_micros(received_at)) div 1000")
    return joined.select(
        "request_id", F.lit("SECURITY_AUDIT_RESPONSE").alias("event"),
        client_ip("forwarded_for", "peer_addr").alias("client_ip"), ident.alias("_id"),
        F.size(requested_list(joined)).cast("int").alias("claim_count"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        latency.cast("bigint").alias("latency_ms"),
        F.when(~ok, F.col("error_detail")).alias("error_detail"),
        F.when(ok, metrics).alias("metrics"),
    ).select("request_id", "event", "client_ip", "_id.*", "claim_count", "status", "latency_ms", "error_detail",
             "metrics")


def claim_review_trail(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Who screened each claim through requests that succeeded, when and how often.

    A reviewer is the e-mail address that the request's token claims, else
    the client's address. Unknown claims are left out, and an ID that a
    request repeats counts once.
    """
    shown = requests.filter(F.col("completed_at").isNotNull() & F.col("error_detail").isNull())
    who = request_identities(shown).select(
        "request_id", F.col("user_email").isNotNull().alias("identified"), F.coalesce("user_email", "client_ip").alias("reviewer"))
    asked = requested_claim_ids(shown).select("request_id", "claim_id").distinct()
    rows = asked.join(who, "request_id").join(shown.select("request_id", "received_at"), "request_id") \
                .join(gold.select("claim_id", "patient_id"), "claim_id")
    return rows.groupBy("claim_id", "identified", "reviewer", "patient_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    ).select("claim_id", "identified", "reviewer", "patient_id", "requests", "first_at", "last_at")


def append_audit(events: DataFrame, source_dir: str, kind: str) -> DataFrame:
    """Append this run's events to the audit table and return them read back.

    Each run is its own ``run_id`` partition, so the events of one run are
    found by partition pruning and earlier runs are never rewritten.
    """
    from claimspark.plans.layers import table_location

    spark = events.sparkSession
    path = table_location(spark, source_dir, f"security_audit_{kind}")
    run = uuid.uuid4().hex
    events.withColumn("run_id", F.lit(run)).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).filter(F.col("run_id") == run).drop("run_id")
