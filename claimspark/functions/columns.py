"""Scalar column expressions used across the claim jobs.

All are compositions of ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_id(c: ColumnOrName) -> Column:
    """An identifier with outer spaces removed and its case kept."""
    return F.trim(_col(c))


def normalize_code(c: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, upper-cased: ' k52-9' and 'K52.9' give 'K529'.

    Non-ASCII characters are removed before upper-casing, so no letter can
    turn into ASCII through case mapping. Pure punctuation gives ''.
    """
    # Most codes have a dot at most, whose removal takes no pattern.
    code = F.replace(_col(c), F.lit("."), F.lit(""))
    return F.upper(F.when(code.rlike("[^A-Za-z0-9]"), F.regexp_replace(code, "[^A-Za-z0-9]", "")).otherwise(code))


def title_case(c: ColumnOrName) -> Column:
    """Trim spaces, then capitalise each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def parse_amount(c: ColumnOrName) -> Column:
    """Money text to double. Surrounding spaces are allowed; '$12', 'n/a' and '' give null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd' text to a date; other layouts and impossible dates give null."""
    s = _col(c)
    # A cast also takes shorter months and days, spaces around and times after the date; no such text has this form.
    whole = (F.octet_length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-") & F.substring(s, 10, 1).between("0", "9")
    return F.when(whole, s.try_cast("date"))


def cost_ratio(billed: ColumnOrName, average: ColumnOrName) -> Column:
    """billed / (average + 1), rounded half-up to 2 places; null when the divisor is 0."""
    return F.round(F.try_divide(_col(billed), _col(average) + F.lit(1.0)), 2)


def high_cost_flag(billed: ColumnOrName, average: ColumnOrName) -> Column:
    """1 when billed is strictly above the average cost, else 0 (nulls give 0)."""
    return F.when(_col(billed) > _col(average), F.lit(1)).otherwise(F.lit(0))


# Severity levels and their scores, as the gold feature table defines them.
SEVERITY_SCORES = {"High": 3, "Medium": 2, "Low": 1}


def severity_score(c: ColumnOrName) -> Column:
    """'High' 3, 'Medium' 2, 'Low' 1 and anything else 0, matched exactly."""
    col = _col(c)
    expr = F.lit(0)
    for level, score in reversed(list(SEVERITY_SCORES.items())):
        expr = F.when(col == F.lit(level), F.lit(score)).otherwise(expr)
    return expr


def risk_label(prob: ColumnOrName, threshold: float = 0.5) -> Column:
    """'HIGH' at or above the threshold, 'LOW' below, null for a null probability."""
    p = _col(prob)
    return F.when(p >= F.lit(threshold), F.lit("HIGH")).when(p < F.lit(threshold), F.lit("LOW"))


def risk_percent(score: ColumnOrName) -> Column:
    """A score as a whole percent, rounded half-up; null gives 0."""
    return F.floor(F.coalesce(_col(score), F.lit(0.0)) * 100 + 0.5).cast("int")


def source_title(file_name: ColumnOrName) -> Column:
    """A policy file's title: base name without '.txt', '_' as space, title-cased.

    Every letter that starts the name or follows a non-letter is upper-cased,
    every other letter lower-cased: 'claim_rules_v0007.txt' gives
    'Claim Rules V0007'. The name is split after each non-letter so that
    ``initcap`` capitalises exactly those letters.
    """
    base = F.regexp_extract(_col(file_name), r"([^/]*)$", 1)
    stem = F.regexp_replace(base, r"\.txt$", "")
    spaced = F.regexp_replace(stem, "_", " ")
    pieces = F.split(spaced, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def client_ip(forwarded_for: ColumnOrName, peer: ColumnOrName) -> Column:
    """First X-Forwarded-For entry, trimmed, when the header is set; else the peer; else 'unknown'."""
    fwd = _col(forwarded_for)
    first = F.trim(F.substring_index(fwd, ",", 1))
    return F.when(fwd.isNotNull() & (fwd != F.lit("")), first).otherwise(
        F.coalesce(_col(peer), F.lit("unknown"))
    )
