"""Candidate versions beside the champion: tuning, triage by name and drift by month."""

from __future__ import annotations

import pytest

from claimspark.operators import registry
from claimspark.plans import claims, models, triage
from tests.compare import rows_of


def test_tuning_saves_the_best_as_a_candidate(spark, sf001):
    models.served_model(spark, sf001)
    root = models.registry_dir(spark, sf001)
    champion, before = registry.champion_version(spark, root), registry.versions(spark, root)
    rows = {(r["trees"], r["depth"]): r for r in models.tune_denial_model(spark, sf001, [(1, 1), (5, 3)]).collect()}
    assert set(rows) == {(1, 1), (5, 3)}
    best = max(rows.values(), key=lambda r: r["mean_roc_auc"])
    assert best["best"] and best["mean_roc_auc"] > 0.55 and best["holdout_roc_auc"] > 0.5
    assert [r["candidate_version"] for r in rows.values() if not r["best"]] == [None]
    assert registry.champion_version(spark, root) == champion
    assert [str(v) for v in registry.versions(spark, root) if v not in before] == [best["candidate_version"]]

    champions = triage.claim_triage_by_version(spark, sf001, str(champion))
    usual = triage.claim_triage(spark, sf001)
    assert rows_of(champions.drop("model_version")) == rows_of(usual)
    candidates = triage.claim_triage_by_version(spark, sf001, best["candidate_version"])
    assert rows_of(candidates.select("claim_id", "rule_failures")) == rows_of(usual.select("claim_id", "rule_failures"))
    with pytest.raises(ValueError, match="no model version"):
        triage.claim_triage_by_version(spark, sf001, "999")


def test_a_candidate_never_becomes_the_default_champion(spark, sf001, tmp_path):
    model, _ = models.served_model(spark, sf001)
    root = str(tmp_path / "registry")
    assert registry.register(spark, root, model, "m", "{}", champion=False) == 2
    assert registry.champion_version(spark, root) is None
    assert registry.register(spark, root, model, "m", "{}") == 3 == registry.champion_version(spark, root)


def test_monthly_share_equals_a_plain_count(spark, odd_dir):
    got = {r["month"]: r for r in models.high_risk_share_by_month(spark, odd_dir).collect()}
    labels = {r["claim_id"]: r["risk_label"] for r in models.score_claims(spark, odd_dir).collect()}
    dates = {r["claim_id"]: r["date"] for r in claims.gold_claim_base(spark, odd_dir).collect()}
    tested = [labels[r["claim_id"]] for r in models.holdout_split(spark, odd_dir).collect() if r["split"] == "test"]
    scored = [x for x in tested if x]
    assert set(got) == {d.replace(day=1) for d in dates.values() if d}
    for month, r in got.items():
        found = [labels[c] for c, d in dates.items() if d and d.replace(day=1) == month and labels[c]]
        assert (r["scored"], r["high"]) == (len(found), found.count("HIGH"))
        assert r["high_share"] == (found.count("HIGH") / len(found) if found else None)
        assert r["holdout_share"] == pytest.approx(scored.count("HIGH") / len(scored))
