"""Privacy rules applied to tables: role masking, own-record access, consent gating,
the disclosure log and partial masking of identifiers.

These transform data according to a permission table; they are not an
access-control system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.asof import latest_before
from claimspark.operators.common import broadcast_if_small

RESTRICTED = "[RESTRICTED — Minimum Necessary Standard]"
# Patient record fields a role may be allowed to see.
MASKABLE_FIELDS = ("name", "dob", "phone", "diagnosis", "medication", "insurance", "last_visit")
RECORD_FIELDS = MASKABLE_FIELDS + ("doctor",)
PERMISSION_ROWS_BOUND = 100_000


def mask_by_role(accesses: DataFrame, records: DataFrame, permissions: DataFrame) -> DataFrame:
    """Record views with every field the viewer's role may not see replaced by the marker.

    Unknown patients give no row; a role absent from the permissions (exact
    match) sees nothing. The permission table is broadcast after a size check.
    """
    views = accesses.filter(F.col("action") == "view").select("access_id", "user_name", "role", "patient_id")
    perms = broadcast_if_small(permissions.select("role", "allowed_fields"), PERMISSION_ROWS_BOUND)
    rows = views.join(records.select("patient_id", *MASKABLE_FIELDS), on="patient_id", how="inner") \
                .join(perms, on="role", how="left")
    allowed = F.coalesce(F.col("allowed_fields"), F.array().cast("array<string>"))
    masked = [F.when(F.array_contains(allowed, f), F.col(f)).otherwise(F.lit(RESTRICTED)).alias(f)
              for f in MASKABLE_FIELDS]
    return rows.select("access_id", "user_name", "role", "patient_id", *masked)


def own_records(accesses: DataFrame, records: DataFrame) -> DataFrame:
    """Patient-account views of the account's own record, all fields unmasked."""
    own = accesses.filter((F.col("role") == "Patient") & (F.col("action") == "view")
                          & (F.col("user_patient_id") == F.col("patient_id")))
    return own.select("access_id", "patient_id").join(records.select("patient_id", *RECORD_FIELDS),
                                                      on="patient_id", how="inner") \
              .select("access_id", "patient_id", *RECORD_FIELDS)


def consent_decisions(accesses: DataFrame, consents: DataFrame) -> DataFrame:
    """Accesses with the deciding consent of (patient, recipient) at or before the access time.

    The latest decision wins; a refusal wins a tie in time.
    """
    return latest_before(
        accesses, consents, keys=["patient_id", "recipient"], left_time="accessed_at", right_time="decided_at",
        right_order=[(F.col("decision") == "refused").cast("int"), F.col("consent_id")],
        payload=["consent_id", "decision"], left_id="access_id", out="_consent")


def share_status(decision: F.Column) -> F.Column:
    return (F.when(decision == "granted", F.lit("allowed")).when(decision == "refused", F.lit("blocked"))
             .otherwise(F.lit("pending")))


def consent_gate(accesses: DataFrame, consents: DataFrame) -> DataFrame:
    """Each third-party share: allowed with consent, blocked on refusal, pending otherwise."""
    shares = accesses.filter(F.col("action") == "share").select("access_id", "patient_id", "recipient",
                                                                 "accessed_at")
    decided = consent_decisions(shares, consents)
    return decided.select("access_id", "patient_id", "recipient",
                          share_status(F.col("_consent.decision")).alias("status"),
                          F.col("_consent.consent_id").alias("consent_id"))


def disclosure_log(accesses: DataFrame, records: DataFrame, permissions: DataFrame,
                   consents: DataFrame, *keep: str) -> DataFrame:
    """Every access with its outcome: 'allowed', 'blocked' or 'consent' (awaiting a decision or review).

    Views of patients without a record are left out. Amendment requests are
    logged for review and never applied. ``keep`` adds the access's
    ``recipient`` or ``user_patient_id``.
    """
    known = records.select("patient_id", F.lit(True).alias("_known"))
    roles = broadcast_if_small(permissions.select("role", F.lit(True).alias("_role_ok")), PERMISSION_ROWS_BOUND)
    rows = (accesses.select("access_id", "accessed_at", "user_name", "role", "patient_id", "user_patient_id",
                            "action", "recipient")
            .join(known, on="patient_id", how="left")
            .filter(~((F.col("action") == "view") & F.col("_known").isNull()))
            .join(roles, on="role", how="left"))
    shares = consent_gate(accesses, consents).select("access_id", F.col("status").alias("_share"))
    decided = rows.join(shares, on="access_id", how="left")
    view_blocked = F.col("_role_ok").isNull() | (
        (F.col("role") == "Patient") & ~F.col("user_patient_id").eqNullSafe(F.col("patient_id")))
    status = (F.when(F.col("action") == "view", F.when(view_blocked, F.lit("blocked")).otherwise(F.lit("allowed")))
               .when(F.col("action") == "share",
                     F.when(F.col("_share") == "pending", F.lit("consent")).otherwise(F.col("_share")))
               .when(F.col("action") == "amend_request", F.lit("consent"))
               .when(F.col("action") == "notice_ack", F.lit("allowed")))
    return decided.select("access_id", F.col("accessed_at").alias("time"), "user_name", "role", "patient_id",
                          "action", status.alias("status"), *keep)


def disclosure_accounting(log: DataFrame, permissions: DataFrame) -> DataFrame:
    """Who saw or received each patient's data, when, how often and which fields.

    ``log`` holds the outcome of every access, with its recipient. Views by
    patient accounts, and by roles that may see no field, disclose nothing.
    A party's fields are those that its roles allowed in any of its views;
    shares list none.
    """
    perms = broadcast_if_small(permissions.select("role", "allowed_fields"), PERMISSION_ROWS_BOUND)
    seen = F.array_intersect(F.array(*[F.lit(f) for f in MASKABLE_FIELDS]), F.col("allowed_fields"))
    is_view = F.col("action") == "view"
    took_place = (F.col("status") == "allowed") & (
        (F.col("action") == "share") | (is_view & (F.col("role") != "Patient") & (F.size("seen") > 0)))
    rows = log.join(perms, on="role", how="left").withColumn("seen", F.coalesce(seen, F.array().cast("array<string>")))
    # One flag for each field, so that a group never gathers more than seven values.
    flags = [F.bool_or(is_view & F.array_contains("seen", f)).alias(f"saw_{f}") for f in MASKABLE_FIELDS]
    groups = rows.filter(took_place).groupBy(
        "patient_id", F.col("action").alias("kind"), F.when(is_view, F.col("user_name")).otherwise(F.col("recipient")).alias("party")
    ).agg(F.count(F.lit(1)).alias("disclosures"), F.min("time").alias("first_at"), F.max("time").alias("last_at"), *flags)
    fields = F.array_compact(F.array(*[F.when(F.col(f"saw_{f}"), F.lit(f)) for f in sorted(MASKABLE_FIELDS)]))
    return groups.select("patient_id", "kind", "party", "disclosures", "first_at", "last_at",
                         F.when(F.col("kind") == "view", fields).alias("fields"))


def mask_partial(records: DataFrame) -> DataFrame:
    """Names reduced to initials ('John Doe' -> 'J*** D**') and phones to their last four digits."""
    def initials(c: str) -> F.Column:
        return F.regexp_replace(F.col(c), "(?<=[^ ])[^ ]", "*")
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    return records.select("patient_id", initials("name").alias("name"),
                          F.concat(F.lit("XXX-XXX-"), F.right(digits, F.lit(4))).alias("phone"),
                          initials("doctor").alias("doctor"))
