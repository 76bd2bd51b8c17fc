"""Retrieval and privacy jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from claimspark.plans import privacy, privacy_sql, retrieval, retrieval_sql
from tests.compare import assert_same, duck

CASES = [
    ("load_policy_documents", retrieval.load_policy_documents, retrieval_sql.LOAD_POLICY_DOCUMENTS_SQL),
    ("chunk_policy_words", retrieval.chunk_policy_words, retrieval_sql.CHUNK_POLICY_WORDS_SQL),
    ("chunk_policy_chars", retrieval.chunk_policy_chars, retrieval_sql.CHUNK_POLICY_CHARS_SQL),
    ("nearest_vectors", retrieval.nearest_vectors, retrieval_sql.NEAREST_VECTORS_SQL),
    ("masked_record_views", privacy.masked_record_views, privacy_sql.MASKED_RECORD_VIEWS_SQL),
    ("own_record_views", privacy.own_record_views, privacy_sql.OWN_RECORD_VIEWS_SQL),
    ("consent_gate", privacy.consent_gate, privacy_sql.CONSENT_GATE_SQL),
    ("disclosure_log", privacy.disclosure_log, privacy_sql.DISCLOSURE_LOG_SQL),
    ("disclosure_accounting", privacy.disclosure_accounting, privacy_sql.DISCLOSURE_ACCOUNTING_SQL),
    ("partial_masking", privacy.partial_masking, privacy_sql.PARTIAL_MASKING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
