"""Column expressions. Each returns a ``Column`` built from Spark's native functions."""

from claimspark.functions.columns import (
    client_ip,
    cost_ratio,
    high_cost_flag,
    normalize_code,
    parse_amount,
    parse_iso_date,
    risk_label,
    risk_percent,
    severity_score,
    source_title,
    title_case,
    trim_id,
)
from claimspark.functions.tokens import token_identity
