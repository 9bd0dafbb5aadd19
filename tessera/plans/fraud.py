"""Card-fraud study: profile the transactions, standardise five features,
split 70/30 by class, fit four classifiers, score them, and cluster.

``FraudStudy`` holds one run; each stage is computed once and the shared
modelling table is written under the run folder before the models read it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import models, stats
from tessera.operators.neighbours import nearest_rows
from tessera.operators.trees import DecisionTree
from tessera.session import new_run_dir, write_and_reload
from tessera.sources.feeds import read_feed

SEED = 92
# The five model features, in model order.
FEATURES = ["v4", "v11", "v2", "v19", "v27"]
Z = [f"z_{c}" for c in FEATURES]
V_COLUMNS = [f"v{i}" for i in range(1, 29)]
ALL_COLUMNS = ["id", *V_COLUMNS, "amount", "class"]
KMEANS_SAMPLE = 50_000


def nb_outcome(rows: DataFrame, model: dict) -> tuple[Column, Column]:
    """(class, probability of fraud) by naive Bayes from the standardised features."""
    scores = models.gaussian_nb_scores(rows, model, Z)
    s0, s1 = (scores.get(c, F.lit(float("-inf"))) for c in (0, 1))
    return F.when(s1 > s0, F.lit(1)).otherwise(F.lit(0)), F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))


class FraudStudy:
    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = SEED, run_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.seed = seed
        self._run_dir = run_dir

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "fraud")
        return self._run_dir

    @cached_property
    def raw(self) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, "card_transactions")

    @cached_property
    def transactions(self) -> DataFrame:
        """Rows sharing an id are copies; each id counts once."""
        return self.raw.dropDuplicates(["id"])

    @cached_property
    def modelling_rows(self) -> DataFrame:
        """Transactions with all five features. Rows sharing an id are copies, so the
        filter runs before the dedupe and reaches the Parquet scan."""
        cond = F.lit(True)
        for c in FEATURES:
            cond = cond & F.col(c).isNotNull()
        return self.raw.where(cond).select("id", "class", *FEATURES).dropDuplicates(["id"])

    @cached_property
    def scaler(self) -> dict:
        return models.fit_scaler(self.modelling_rows, FEATURES)

    @cached_property
    def standardized(self) -> DataFrame:
        return models.scale(self.modelling_rows, self.scaler, keep=["id", "class"])

    @cached_property
    def split(self) -> DataFrame:
        return models.stratified_split(self.modelling_rows.select("id", "class"), "class", "id",
                                       0.3, self.seed)

    @cached_property
    def model_table(self) -> DataFrame:
        """Standardised features with the split, written once for all models."""
        table = self.standardized.join(self.split.select("id", "split"), "id")
        return write_and_reload(table, f"{self.run_dir}/model_table")

    @property
    def train(self) -> DataFrame:
        return self.model_table.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.model_table.where(F.col("split") == "test")

    @cached_property
    def neighbors(self) -> DataFrame:
        return nearest_rows(self.train, self.test, Z, 9, work_dir=f"{self.run_dir}/knn")

    def knn_predictions(self, k: int = 3) -> DataFrame:
        votes = models.knn_vote(self.neighbors, k)
        return self.test.select("id", "class").join(votes, "id").select(
            "id", "class", F.col("predicted").cast("int")
        )

    @cached_property
    def nb_model(self) -> dict:
        return models.fit_gaussian_nb(self.train, Z, "class")

    def nb_predictions(self) -> DataFrame:
        predicted, p_fraud = nb_outcome(self.test, self.nb_model)
        return self.test.select("id", "class", predicted.alias("predicted"), p_fraud.alias("p_fraud"))

    @cached_property
    def logistic(self) -> tuple[float, list[float]]:
        """L2-penalised logistic regression, C = 1, unpenalised intercept (MLlib, exact objective)."""
        from pyspark.ml.classification import LogisticRegression
        from pyspark.ml.feature import VectorAssembler

        train = VectorAssembler(inputCols=Z, outputCol="features").transform(self.train)
        n = train.count()
        lr = LogisticRegression(
            featuresCol="features", labelCol="class", regParam=1.0 / n, elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
        )
        m = lr.fit(train.withColumn("class", F.col("class").cast("double")))
        return float(m.intercept), [float(x) for x in m.coefficients]

    def logistic_coefficients(self) -> DataFrame:
        b, w = self.logistic
        rows = [("intercept", b)] + [(z, c) for z, c in zip(Z, w)]
        return self.spark.createDataFrame(rows, "term string, coefficient double")

    def logistic_predictions(self) -> DataFrame:
        b, w = self.logistic
        margin = F.lit(b)
        for z, c in zip(Z, w):
            margin = margin + F.lit(c) * F.col(z)
        return self.test.select("id", "class", F.when(margin >= 0, 1).otherwise(0).alias("predicted"))

    @cached_property
    def tree_model(self) -> DecisionTree:
        return DecisionTree(self.train, Z, "class", work_dir=f"{self.run_dir}/tree")

    def tree_predictions(self, rows: DataFrame | None = None) -> DataFrame:
        rows = self.test if rows is None else rows
        return self.tree_model.predict(rows.select("id", "class", *Z)).select("id", "class", "predicted")

    def predictions(self) -> dict[str, DataFrame]:
        return {
            "logistic": self.logistic_predictions(),
            "knn": self.knn_predictions(),
            "naive_bayes": self.nb_predictions().select("id", "class", "predicted"),
            "tree": self.tree_predictions(),
        }


def confusion(preds: dict[str, DataFrame]) -> DataFrame:
    """Counts by model, true class and predicted class, empty cells as 0."""
    spark = next(iter(preds.values())).sparkSession
    parts = [p.select(F.lit(m).alias("model"), F.col("class").alias("true_class"),
                      F.col("predicted").alias("predicted_class")) for m, p in preds.items()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    counts = allp.groupBy("model", "true_class", "predicted_class").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame(
        [(m, t, p) for m in preds for t in (0, 1) for p in (0, 1)],
        "model string, true_class int, predicted_class int",
    )
    return grid.join(counts, ["model", "true_class", "predicted_class"], "left").select(
        "model", "true_class", "predicted_class", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def scorecard(preds: dict[str, DataFrame]) -> DataFrame:
    """Accuracy, precision, NPV, recall and specificity per model (positive is class 1)."""
    parts = [p.select(F.lit(m).alias("model"), "class", "predicted") for m, p in preds.items()]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    y, p = F.col("class"), F.col("predicted")
    agg = allp.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        "model", F.col("test_rows").cast("bigint"),
        F.try_divide(tp + tn, F.col("test_rows").cast("double")).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tn, tn + fn).alias("npv"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(tn, tn + fp).alias("specificity"),
    )


# ------------------------------------------------------------------- jobs

def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and share per class."""
    per = FraudStudy(spark, tables_dir).transactions.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions")
    )
    # One row per class value: the total window sees the classes only.
    return per.withColumn("share", F.col("transactions") / F.sum("transactions").over(Window.partitionBy()))


def transaction_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe(FraudStudy(spark, tables_dir).transactions, ALL_COLUMNS)


def transaction_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.null_counts(FraudStudy(spark, tables_dir).raw, ALL_COLUMNS)


def class_feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.grouped_moments(FraudStudy(spark, tables_dir).transactions, ["id", *V_COLUMNS, "amount"], "class")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(FraudStudy(spark, tables_dir).transactions, [*V_COLUMNS, "amount", "class"])


def top_correlated_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    matrix = feature_correlation_matrix(spark, tables_dir)
    return stats.top_correlated(matrix, "class", k)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FraudStudy(spark, tables_dir).standardized


def stratified_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FraudStudy(spark, tables_dir).split


def knn_fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FraudStudy(spark, tables_dir).knn_predictions(3)


def knn_k_sweep(spark: SparkSession, tables_dir: str, ks=range(1, 10)) -> DataFrame:
    """Test accuracy for each k from one nearest-neighbour search at the largest k."""
    study = FraudStudy(spark, tables_dir)
    nb = study.neighbors
    truth = study.test.select("id", "class")
    parts = []
    for k in ks:
        pred = models.knn_vote(nb, k).join(truth, "id")
        parts.append(pred.agg(F.avg((F.col("predicted") == F.col("class")).cast("double")).alias("accuracy"))
                     .select(F.lit(k).cast("int").alias("k"), "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_regression_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    study = FraudStudy(spark, tables_dir)
    write_and_reload(study.logistic_predictions(), f"{study.run_dir}/logistic_predictions")
    return study.logistic_coefficients()


def gaussian_nb_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FraudStudy(spark, tables_dir).nb_predictions()


def decision_tree_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FraudStudy(spark, tables_dir).tree_predictions()


def model_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    study = FraudStudy(spark, tables_dir)
    return confusion({"knn": study.knn_predictions(), "naive_bayes": study.nb_predictions()})


def classification_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(FraudStudy(spark, tables_dir).predictions())


def transaction_kmeans_clusters(spark: SparkSession, tables_dir: str, sample_size: int = KMEANS_SAMPLE,
                                seed: int = SEED) -> DataFrame:
    """Two clusters over a seeded sample, best of ten starts; cluster 0 has the smaller z_v4 centre."""
    study = FraudStudy(spark, tables_dir, seed)
    rows = study.modelling_rows
    sample = models.smallest_by_hash(rows, {0: sample_size}, f"sample{seed}", "id").where("_pick").drop("_pick")
    sample = write_and_reload(sample, f"{study.run_dir}/kmeans_sample")
    scaled = write_and_reload(models.scale(sample, models.fit_scaler(sample, FEATURES), keep=["id", "class"]), f"{study.run_dir}/kmeans_scaled")
    cost, centres = models.kmeans_best(scaled, Z, "id", 2, restarts=10, seed=str(seed))
    order = sorted(range(len(centres)), key=lambda j: centres[j][0])
    centres = [centres[j] for j in order]
    return scaled.select("id", "class", models.assign_clusters(scaled, Z, centres).cast("int").alias("cluster"))


def kmeans_elbow_curve(spark: SparkSession, tables_dir: str, max_k: int = 8, restarts: int = 10,
                       seed: int = SEED) -> DataFrame:
    """Lowest within-cluster sum of squares for k = 1..max_k over all standardised rows.

    k = 1 is exact (n times the summed population variances); larger k run
    their seeded random starts together, and the curve never rises.
    """
    study = FraudStudy(spark, tables_dir, seed)
    # Each pass compares every row with hundreds of centres, so that even a small table is work for all cores.
    data = study.standardized.repartition(spark.sparkContext.defaultParallelism).cache()
    var_row = data.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(z).alias(z) for z in Z]).first()
    out = {1: float(var_row["n"]) * sum(float(var_row[z] or 0.0) for z in Z)}
    if max_k >= 2:
        out.update(models.kmeans_curve(data, Z, "id", range(2, max_k + 1), restarts, str(seed)))
    data.unpersist()
    return spark.createDataFrame(sorted(out.items()), "k int, inertia double")


def fraud_model_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run from raw transactions to the scorecard, writing every stage's table."""
    study = FraudStudy(spark, tables_dir, run_dir=out_dir)
    write_and_reload(stats.describe(study.transactions, ALL_COLUMNS), f"{study.run_dir}/feature_profile")
    write_and_reload(stats.null_counts(study.raw, ALL_COLUMNS), f"{study.run_dir}/null_counts")
    preds = {m: write_and_reload(p, f"{study.run_dir}/predictions_{m}") for m, p in study.predictions().items()}
    return write_and_reload(scorecard(preds), f"{study.run_dir}/scorecard")


ALERT_THRESHOLDS = (0.01, 0.05, *(i / 10 for i in range(1, 10)), 0.95, 0.99)


def fraud_alert_thresholds(spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = ALERT_THRESHOLDS) -> DataFrame:
    """Fraud caught, money saved and false alarms if transactions above a probability of fraud are stopped.

    The test rows are first summed by how many thresholds they exceed. A
    missing amount counts as 0.
    """
    study = FraudStudy(spark, tables_dir)
    amounts = study.raw.select("id", F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)).alias("amount")).dropDuplicates(["id"])
    limits = F.array(*map(F.lit, sorted(thresholds)))
    exceeded = F.size(F.filter(limits, lambda limit: F.col("p_fraud") > limit))
    levels = study.nb_predictions().join(amounts, "id").groupBy(exceeded.alias("exceeded"), (F.col("class") == 1).alias("fraud")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    def total(of: str, rows: Column, name: str) -> Column:
        return F.sum(F.when(rows, F.col(of)).otherwise(0)).alias(name)

    alert, fraud = F.col("exceeded") > F.col("place"), F.col("fraud")
    return levels.select("*", F.posexplode(limits).alias("place", "threshold")).groupBy("threshold").agg(
        total("n", alert, "alerts"), total("n", alert & fraud, "caught"), total("n", alert & ~fraud, "false_alarms"), total("n", ~alert & fraud, "missed"),
        total("amount", alert & fraud, "caught_amount"), total("amount", ~alert & fraud, "missed_amount"),
    ).withColumns({"precision": F.try_divide("caught", "alerts"), "recall": F.try_divide("caught", F.col("caught") + F.col("missed"))})
