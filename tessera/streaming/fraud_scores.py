"""Scores card transactions as they arrive, by a model that is fitted once and stored.

The stream's state holds the ids that were scored, dealt over the shuffle
partitions, so a transaction that is sent again is left out. Score files count
once their batch is complete, and a restart goes on after the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import models
from tessera.plans.fraud import FEATURES, Z, FraudStudy, nb_outcome
from tessera.session import new_run_dir
from tessera.sources.feeds import read_feed_stream
from tessera.sources.published import new_folder, publish, published_table

MODEL = "class int, prior double, feature string, shift double, spread double, mean double, variance double"
SCORES = "id bigint, p_fraud double, predicted int"


def store_model(spark: SparkSession, folder: str, scaler: dict, model: dict) -> None:
    """Keep the scaling of the features and a naive Bayes model, in place of any earlier ones."""
    rows = [(int(label), m["prior"], feature, *scaler[feature], m["mean"][i], m["var"][i]) for label, m in model.items() for i, feature in enumerate(FEATURES)]
    path = new_folder(folder, "model")
    spark.createDataFrame(rows, MODEL).write.parquet(path)
    publish(spark, folder, {"model": path})


def load_model(spark: SparkSession, folder: str) -> tuple[dict, dict] | None:
    """The stored (scaling, model), if there is one."""
    table = published_table(spark, folder, "model")
    if table is None:
        return None
    rows = sorted(table.collect(), key=lambda r: FEATURES.index(r["feature"]))
    scaler = {r["feature"]: (r["shift"], r["spread"]) for r in rows}
    return scaler, {label: {"prior": next(r["prior"] for r in rows if r["class"] == label),
                            "mean": [r["mean"] for r in rows if r["class"] == label],
                            "var": [r["variance"] for r in rows if r["class"] == label]} for label in {r["class"] for r in rows}}


def score(transactions: DataFrame, scaler: dict, model: dict) -> DataFrame:
    """``id, p_fraud, predicted`` of each transaction; both are NULL if one of the features is."""
    scaled = models.scale(transactions, scaler, keep=["id"])
    predicted, p_fraud = nb_outcome(scaled, model)
    whole = F.lit(True)
    for z in Z:
        whole = whole & F.col(z).isNotNull()
    return scaled.select("id", F.when(whole, p_fraud).alias("p_fraud"), F.when(whole, predicted).cast("int").alias("predicted"))


def run_scoring(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start scoring the transactions that land in ``source_dir``, or go on where the last run in ``work_dir`` stopped.

    ``work_dir`` has the stored model. For more ids than executors can hold in
    memory, let ``spark.sql.streaming.stateStore.providerClass`` name the RocksDB store.
    """
    stored = load_model(spark, work_dir)
    if stored is None:
        raise ValueError(f"there is no stored model in {work_dir}")
    stream = score(read_feed_stream(spark, source_dir, "card_transactions", max_files), *stored).dropDuplicates(["id"])
    writer = stream.writeStream.format("parquet").option("path", f"{work_dir}/scores").option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def fraud_score_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score all transactions as a stream, and return one row for each id.

    The model is fitted to the training rows unless ``work_dir`` has one.
    """
    work_dir = work_dir or new_run_dir(spark, "fraud-scores")
    if load_model(spark, work_dir) is None:
        study = FraudStudy(spark, tables_dir)
        store_model(spark, work_dir, study.scaler, study.nb_model)
    run_scoring(spark, tables_dir, work_dir).awaitTermination()
    return spark.read.schema(SCORES).parquet(f"{work_dir}/scores")
