"""DuckDB SQL stating what the privacy jobs return, over the raw tables as views."""

_MARK = "'[RESTRICTED — Minimum Necessary Standard]'"
_FIELDS = ("name", "dob", "phone", "diagnosis", "medication", "insurance", "last_visit")

MASKED_RECORD_VIEWS_SQL = "SELECT a.access_id, a.user_name, a.role, a.patient_id, " + ", ".join(
    f"CASE WHEN list_contains(coalesce(r.allowed_fields, []), '{f}') THEN p.{f} ELSE {_MARK} END AS {f}"
    for f in _FIELDS) + """
FROM record_accesses a JOIN patient_records p ON a.patient_id = p.patient_id
LEFT JOIN role_permissions r ON a.role = r.role
WHERE a.action = 'view'"""

OWN_RECORD_VIEWS_SQL = """
SELECT a.access_id, p.patient_id, p.name, p.dob, p.phone, p.diagnosis, p.medication, p.insurance, p.last_visit,
       p.doctor
FROM record_accesses a JOIN patient_records p ON a.patient_id = p.patient_id
WHERE a.role = 'Patient' AND a.action = 'view' AND a.user_patient_id = a.patient_id"""

_DECIDING = """
deciding AS (
  SELECT access_id, consent_id, decision FROM (
    SELECT a.access_id, c.consent_id, c.decision,
           row_number() OVER (PARTITION BY a.access_id
                              ORDER BY c.decided_at DESC, (c.decision = 'refused') DESC, c.consent_id DESC) AS rn
    FROM record_accesses a JOIN share_consents c
      ON a.patient_id = c.patient_id AND a.recipient = c.recipient AND c.decided_at <= a.accessed_at)
  WHERE rn = 1
)"""

CONSENT_GATE_SQL = f"""WITH {_DECIDING}
SELECT a.access_id, a.patient_id, a.recipient,
       CASE d.decision WHEN 'granted' THEN 'allowed' WHEN 'refused' THEN 'blocked' ELSE 'pending' END AS status,
       d.consent_id
FROM record_accesses a LEFT JOIN deciding d ON a.access_id = d.access_id
WHERE a.action = 'share'"""

DISCLOSURE_LOG_SQL = f"""WITH {_DECIDING}
SELECT a.access_id, a.accessed_at AS time, a.user_name, a.role, a.patient_id, a.action,
  CASE a.action
    WHEN 'view' THEN CASE WHEN r.role IS NULL
                           OR (a.role = 'Patient' AND a.user_patient_id IS DISTINCT FROM a.patient_id)
                          THEN 'blocked' ELSE 'allowed' END
    WHEN 'share' THEN CASE d.decision WHEN 'granted' THEN 'allowed' WHEN 'refused' THEN 'blocked'
                          ELSE 'consent' END
    WHEN 'amend_request' THEN 'consent'
    WHEN 'notice_ack' THEN 'allowed'
  END AS status
FROM record_accesses a
LEFT JOIN role_permissions r ON a.role = r.role
LEFT JOIN deciding d ON a.access_id = d.access_id
WHERE NOT (a.action = 'view' AND NOT EXISTS (SELECT 1 FROM patient_records p WHERE p.patient_id = a.patient_id))"""

_INITIALS = ("array_to_string(list_transform(string_split({c}, ' '), "
             "lambda w: CASE WHEN length(w) = 0 THEN '' ELSE w[1] || repeat('*', length(w) - 1) END), ' ')")

PARTIAL_MASKING_SQL = f"""
SELECT patient_id, {_INITIALS.format(c='name')} AS name,
       'XXX-XXX-' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) AS phone,
       {_INITIALS.format(c='doctor')} AS doctor
FROM patient_records"""

DISCLOSURE_ACCOUNTING_SQL = f"""WITH log AS ({DISCLOSURE_LOG_SQL}),
shown AS (
  SELECT l.*, a.recipient, list_sort(list_intersect(p.allowed_fields, {list(_FIELDS)})) AS seen
  FROM log l JOIN record_accesses a ON l.access_id = a.access_id LEFT JOIN role_permissions p ON l.role = p.role
  WHERE l.status = 'allowed'
)
SELECT patient_id, action AS kind, CASE action WHEN 'view' THEN user_name ELSE recipient END AS party,
       count(*) AS disclosures, min(time) AS first_at, max(time) AS last_at,
       CASE action WHEN 'view' THEN list_sort(list_distinct(flatten(list(seen)))) END AS fields
FROM shown WHERE action = 'share' OR (action = 'view' AND role <> 'Patient' AND len(seen) > 0)
GROUP BY patient_id, action, party"""
