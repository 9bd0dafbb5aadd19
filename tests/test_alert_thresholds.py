"""Alerts at each threshold against a plain count over the scored test rows."""

import pytest

from tessera.plans import fraud


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_alerts_match_a_plain_count(spark, request, which):
    tables = request.getfixturevalue(which)
    scored = fraud.gaussian_nb_fraud(spark, tables).collect()
    raw = {r.id: r.amount for r in spark.read.parquet(f"{tables}/card_transactions.parquet").select("id", "amount").collect()}
    amount = {i: x if x is not None and x == x else 0.0 for i, x in raw.items()}
    got = {r.threshold: r for r in fraud.fraud_alert_thresholds(spark, tables).collect()}
    assert sorted(got) == [0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]
    for threshold, r in got.items():
        alerts = [x for x in scored if x.p_fraud > threshold]
        caught = [x for x in alerts if x["class"] == 1]
        missed = [x for x in scored if x["class"] == 1 and x.p_fraud <= threshold]
        assert (r.alerts, r.caught, r.false_alarms, r.missed) == (len(alerts), len(caught), len(alerts) - len(caught), len(missed))
        assert r.caught_amount == pytest.approx(sum(amount[x.id] for x in caught))
        assert r.missed_amount == pytest.approx(sum(amount[x.id] for x in missed))
        assert r.precision == (pytest.approx(len(caught) / len(alerts)) if alerts else None)
        assert r.recall == (pytest.approx(len(caught) / (len(caught) + len(missed))) if caught or missed else None)
