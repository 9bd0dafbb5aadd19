"""Jobs whose results are open or approximate, checked against their stated laws on the tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import films, fraud, monitoring
from tessera.plans import warehouse_sql as wsql
from tests.helpers import duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_owners_within_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["neighborhood"]: (r["rows"], r["approx_owners"])
           for r in monitoring.approx_distinct_owners_by_neighborhood(spark, tables).collect()}
    exact = duck(tables, f"""
        SELECT neighborhood, count(*) AS rows, count(DISTINCT upper(trim(property_owner_name))) AS owners
        FROM ({wsql.STAGED_PERMITS_SQL}) GROUP BY neighborhood""")
    assert len(got) == len(exact)
    for r in exact.itertuples():
        key = None if r.neighborhood is None or (isinstance(r.neighborhood, float)) else r.neighborhood
        rows, approx = got[key]
        assert rows == r.rows
        allowed = 2 if r.owners < 40 else 0.05 * r.owners
        assert abs(approx - r.owners) <= allowed


def test_approx_turnaround_ranks(spark, sf001):
    got = {r["neighborhood"]: r for r in monitoring.approx_turnaround_quantiles(spark, sf001).collect()}
    days = duck(sf001, f"""
        WITH {wsql.WAREHOUSE_CTES_SQL},
        d AS (SELECT permit_number, min(issue_permit_date - processed_date) AS d FROM sp GROUP BY permit_number)
        SELECT f.neighborhood, d.d FROM fact f JOIN d ON d.permit_number = f.permit_number WHERE d.d IS NOT NULL""")
    for hood, grp in days.groupby(days.neighborhood.fillna("<null>")):
        vals = sorted(grp.d.tolist())
        n = len(vals)
        row = got[None if hood == "<null>" else hood]
        assert row["issued"] == n
        for p, v in ((0.5, row["approx_median"]), (0.9, row["approx_p90"])):
            assert v in vals
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_film_samples(spark, sf001):
    pop = spark.read.parquet(f"{sf001}/game_films.parquet").where("rotten_tomatoes IS NOT NULL").count()
    a = films.sample_without_replacement(spark, sf001).collect()
    b = films.sample_without_replacement(spark, sf001).collect()
    assert len(a) == 12 and len({tuple(r) for r in a}) == 12 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    w = films.sample_with_replacement(spark, sf001).collect()
    assert sum(r["multiplicity"] for r in w) == 20
    pik = films.inclusion_probabilities(spark, sf001).collect()
    assert len(pik) == pop and math.isclose(sum(r["pik"] for r in pik), 20, rel_tol=1e-9)
    assert all(0 <= r["pik"] <= 1 for r in pik)
    sys_rows = films.systematic_pps_sample(spark, sf001).collect()
    assert len(sys_rows) == 20 and math.isclose(sum(r["score_share"] for r in sys_rows
                                                    if r["rotten_tomatoes"] == sys_rows[0]["rotten_tomatoes"]) /
                                                sum(1 for r in sys_rows if r["rotten_tomatoes"] == sys_rows[0]["rotten_tomatoes"]),
                                                sys_rows[0]["score_share"])
    means = films.replicate_sample_means(spark, sf001).collect()
    assert len(means) == 60
    lo, hi = spark.read.parquet(f"{sf001}/game_films.parquet").agg(F.min("rotten_tomatoes"), F.max("rotten_tomatoes")).first()
    assert all(lo <= r["sample_mean"] <= hi for r in means)


def test_elbow_and_clusters(spark, sf0001):
    curve = {r["k"]: r["inertia"] for r in fraud.kmeans_elbow_curve(spark, sf0001, max_k=4, restarts=3).collect()}
    n = fraud.FraudStudy(spark, sf0001).standardized.count()
    assert math.isclose(curve[1], 5 * n, rel_tol=1e-9)
    assert all(curve[k] <= curve[k - 1] for k in range(2, 5))
    clusters = fraud.transaction_kmeans_clusters(spark, sf0001).toPandas()
    study = fraud.FraudStudy(spark, sf0001)
    rows = study.modelling_rows.toPandas().set_index("id").loc[clusters.id]
    z = (rows[fraud.FEATURES] - rows[fraud.FEATURES].mean()) / rows[fraud.FEATURES].std(ddof=0)
    labels = clusters.cluster.to_numpy()
    centres = np.array([z.to_numpy()[labels == j].mean(axis=0) for j in (0, 1)])
    assert centres[0][0] <= centres[1][0]
    nearest = ((z.to_numpy()[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).mean() > 0.999
