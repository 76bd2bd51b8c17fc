"""Reading the identity a bearer token claims, without verifying its signature.

A token is ``<header>.<payload>.<signature>`` in unpadded base64url. The
payload is decoded and parsed as JSON; its ``email``, ``sub`` and ``name``
become the identity. This only reports what the caller claims: no signature
is checked, so the identity is not proof of who sent the request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAYLOAD_SCHEMA = "email string, sub string, name string"


def token_identity(authorization: Column | str) -> Column:
    """Struct ``(auth_status, user_email, user_id, user_name)`` from an Authorization header.

    ``auth_status`` is 'missing' for a null or empty header; 'authenticated'
    when, after one leading 'Bearer ', the value has exactly three
    dot-separated parts whose middle decodes to UTF-8 JSON that is a
    non-empty object; else 'invalid_token' with null identity fields.
    """
    auth = F.col(authorization) if isinstance(authorization, str) else authorization
    token = F.when(auth.startswith("Bearer "), F.substring(auth, 8, 1 << 30)).otherwise(auth)
    parts = F.split(token, r"\.", -1)
    payload = F.element_at(parts, 2)
    b64 = F.translate(payload, "-_", "+/")
    well_formed = (F.size(parts) == 3) & payload.rlike(r"^[A-Za-z0-9_-]*$") & (F.length(payload) % 4 != 1)
    raw = F.when(well_formed, F.try_to_binary(b64, F.lit("base64")))
    text = raw.cast("string")
    # Inside brackets, text that goes on after its first value is either no JSON or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_json_object = alone & F.coalesce(F.size(F.json_object_keys(text)) > 0, F.lit(False))
    ok = raw.isNotNull() & F.is_valid_utf8(text) & is_json_object
    fields = F.from_json(text, _PAYLOAD_SCHEMA)
    status = (
        F.when(auth.isNull() | (auth == F.lit("")), F.lit("missing"))
        .when(ok, F.lit("authenticated"))
        .otherwise(F.lit("invalid_token"))
    )
    authed = status == F.lit("authenticated")
    return F.struct(
        status.alias("auth_status"),
        F.when(authed, fields["email"]).alias("user_email"),
        F.when(authed, fields["sub"]).alias("user_id"),
        F.when(authed, fields["name"]).alias("user_name"),
    )
