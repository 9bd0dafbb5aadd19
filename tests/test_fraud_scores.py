"""The stored model scores a stream as it scores the test rows, through stops, replays and gaps."""

from pyspark.sql import functions as F

from tessera.plans import fraud
from tessera.sources.feeds import read_feed
from tessera.streaming import fraud_scores


def test_scores_survive_restarts_and_replays(spark, sf0001, tmp_path):
    rows = read_feed(spark, sf0001, "card_transactions")
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    study = fraud.FraudStudy(spark, sf0001)
    fraud_scores.store_model(spark, work, study.scaler, study.nb_model)
    assert fraud_scores.load_model(spark, work) == (study.scaler, study.nb_model)
    # Each step lands some rows; later ones send all earlier rows again, with the classes swapped.
    for step, part in enumerate((rows.where("id % 3 = 0"), rows.where("id % 3 < 2").withColumn("class", 1 - F.col("class")), rows)):
        part.write.parquet(str(landing / f"card_transactions-{step}.parquet"))
        fraud_scores.run_scoring(spark, str(landing), work, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{work}/scores").collect()
    scores = {r.id: (r.p_fraud, r.predicted) for r in got}
    assert len(got) == len(scores) == rows.select("id").distinct().count()
    want = {r.id: (r.p_fraud, r.predicted) for r in fraud.gaussian_nb_fraud(spark, sf0001).collect()}
    assert want and want.items() <= scores.items()
    gaps = {r.id for r in rows.where(" or ".join(f"{c} is null" for c in fraud.FEATURES)).collect()}
    assert {i for i, s in scores.items() if s == (None, None)} == gaps
