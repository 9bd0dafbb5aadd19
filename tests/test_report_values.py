"""Values of model reports, correlations, date bridges and sample summaries, computed plainly from the jobs before them."""

import numpy as np
import pandas as pd
import pytest

from tessera.plans import films, fraud, reports
from tessera.sources.feeds import read_feed


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    """True classes of the test rows, and what neighbours (by k) and naive Bayes make of them."""
    rows = fraud.standardize_features(spark, sf0001).toPandas().merge(
        fraud.stratified_train_test_split(spark, sf0001).select("id", "split").toPandas(), on="id").sort_values("id")
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    x, y, z = train[fraud.Z].to_numpy(), train["class"].to_numpy(), test[fraud.Z].to_numpy()
    order = np.argsort(((z[:, None] - x) ** 2).sum(-1), axis=1, kind="stable")
    found = {k: (y[order[:, :k]].mean(1) > 0.5).astype(int) for k in range(1, 10)}
    smoothing = 1e-9 * x.var(0).max()
    scores = [np.log((y == c).mean()) - 0.5 * (np.log(2 * np.pi * (v := x[y == c].var(0) + smoothing)) + (z - x[y == c].mean(0)) ** 2 / v).sum(1) for c in (0, 1)]
    return test["class"].to_numpy(), found, (scores[1] > scores[0]).astype(int)


def counts(true, predicted):
    return {(t, p): int(((true == t) & (predicted == p)).sum()) for t in (0, 1) for p in (0, 1)}


def test_confusion_and_scores(spark, sf0001, predictions):
    true, by_k, bayes = predictions
    want = {"knn": counts(true, by_k[3]), "naive_bayes": counts(true, bayes)}
    got = {(r.model, r.true_class, r.predicted_class): r.rows for r in fraud.model_confusion_matrix(spark, sf0001).collect()}
    assert got == {(model, *cell): n for model, cells in want.items() for cell, n in cells.items()}
    scores = {r.model: r for r in fraud.classification_scorecard(spark, sf0001).collect()}
    assert set(scores) == {"logistic", "knn", "naive_bayes", "tree"}
    for model, n in want.items():
        r = scores[model]
        assert r.test_rows == len(true) and r.accuracy == pytest.approx((n[0, 0] + n[1, 1]) / len(true))
        assert (r.precision, r.npv) == pytest.approx((n[1, 1] / (n[1, 1] + n[0, 1]), n[0, 0] / (n[0, 0] + n[1, 0])))
        assert (r.recall, r.specificity) == pytest.approx((n[1, 1] / (n[1, 1] + n[1, 0]), n[0, 0] / (n[0, 0] + n[0, 1])))


def test_accuracy_for_each_number_of_neighbours(spark, sf0001, predictions):
    true, by_k, _ = predictions
    got = {r.k: r.accuracy for r in fraud.knn_k_sweep(spark, sf0001).collect()}
    assert got == pytest.approx({k: (predicted == true).mean() for k, predicted in by_k.items()})


def test_most_correlated_columns(spark, sf0001):
    rows = read_feed(spark, sf0001, "card_transactions").toPandas().drop_duplicates("id").drop(columns="id")
    matrix = rows.corr()
    first = matrix["class"].sort_values(ascending=False).index[:11].tolist()
    got = {(r.col_a, r.col_b): (r.rank_a, r["corr"]) for r in fraud.top_correlated_features(spark, sf0001).collect()}
    assert set(got) == {(a, b) for a in first for b in first}
    for (a, b), (rank, corr) in got.items():
        assert rank == first.index(a) + 1 and corr == pytest.approx(matrix.loc[a, b])


def test_planning_dates(spark, odd_dir):
    raw = read_feed(spark, odd_dir, "planning_applications").toPandas()
    rows = raw[raw.exported_at == raw.groupby("application_number").exported_at.transform("max")]

    def parsed(column):
        text = rows[column].where(rows[column].astype("string").str.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}").fillna(False).astype(bool))
        return pd.to_datetime(text, format="%Y-%m-%d", errors="coerce")

    dates = pd.DataFrame({c: parsed(c) for c in ("application_date", "approval_date", "last_action_date")}).assign(number=rows.application_number)
    dates = dates[dates.application_date >= "2022-01-01"]
    want = []
    for r in dates.itertuples(index=False):
        cells = []
        for d in r[:3]:
            inside = pd.notna(d) and 2019 <= d.year <= 2024
            cells += [str(d.date()) if pd.notna(d) else None, (d - pd.Timestamp(2019, 1, 1)).days + 1 if inside else None, d.strftime("%Y-%m") if inside else None]
        want.append((r.number, *cells))
    bridge = reports.build_planning_date_bridge(spark, odd_dir)
    got = [(r[1], *[str(v) if i % 3 == 0 and v else v for i, v in enumerate(r[2:])]) for r in bridge.collect()]
    assert want and sorted(map(repr, got)) == sorted(map(repr, want))


def test_sampling_distribution(spark, sf0001):
    means = films.replicate_sample_means(spark, sf0001).toPandas().groupby("sample_size").sample_mean
    scores = read_feed(spark, sf0001, "game_films").toPandas().rotten_tomatoes.dropna()
    got = films.sampling_distribution_summary(spark, sf0001).toPandas().set_index("sample_size").sort_index()
    for column, value in (("mean_of_means", means.mean()), ("sd_of_means", means.std()), ("population_mean", scores.mean()), ("population_sd", scores.std())):
        assert np.allclose(got[column].astype(float), value, atol=0.0051)


def test_films_without_a_readable_date_have_no_cohort(spark, sf0001, tmp_path):
    rows = read_feed(spark, sf0001, "game_films").limit(3)
    rows.selectExpr("* except (rel_date)", "'soon' as rel_date").write.parquet(str(tmp_path / "game_films.parquet"))
    assert films.release_cohort_revenue(spark, str(tmp_path)).collect() == []
    assert films.cohort_revenue_box_stats(spark, str(tmp_path)).collect() == []
