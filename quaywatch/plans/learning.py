"""Learning tasks: departure delay forecast, late-departure probability, station delay profiles.

Models are Spark ML pipelines trained and applied on the cluster; the
driver only holds model parameters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.operators.calls import train_calls
from quaywatch.operators.features import departure_features
from quaywatch.plans.entries import read_entries
from quaywatch.session import materialize

LATE_S = 300
# Validation AUC gain the all-feature model needs over the early-delay model.
MARGIN = 0.01


def _feature_stages():
    index = StringIndexer(inputCols=["station_id", "vehicle_type"], outputCols=["station_ix", "type_ix"],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["station_ix", "type_ix"], outputCols=["station_oh", "type_oh"],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["early_delay", "hour", "station_oh", "type_oh"], outputCol="features")
    return [index, onehot, assemble]


def _features(spark: SparkSession, folder: str) -> DataFrame:
    # Model fitting passes over the data many times; the features are computed once.
    return materialize(departure_features(read_entries(spark, folder)))


def departure_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each held-out departure's final delay from the board 30 minutes ahead.

    Gradient-boosted trees with absolute-error loss, trained on even
    scheduled hours and applied to odd ones.
    """
    data = _features(spark, folder)
    train = data.where("is_train")
    test = data.where(~F.col("is_train"))
    gbt = GBTRegressor(featuresCol="features", labelCol="final_delay", lossType="absolute",
                       maxIter=60, maxDepth=4, stepSize=0.3, seed=7)
    model = Pipeline(stages=_feature_stages() + [gbt]).fit(train)
    return model.transform(test).select("station_id", "vehicle", "sched_time",
                                        F.col("prediction").alias("predicted_delay"))


def late_departure_classifier(spark: SparkSession, folder: str, late_s: int = LATE_S) -> DataFrame:
    """Probability that each held-out departure ends at least ``late_s`` seconds late.

    Two logistic models compete: one on the early delay alone (a calibrated,
    monotone reading of what the board showed) and one on all features.  The
    training calls are split by scheduled hour once more; the model with the
    better area under the ROC curve on the inner validation hours is refitted
    on all training calls and applied to the held-out calls.
    """
    data = _features(spark, folder).withColumn("late", (F.col("final_delay") >= late_s).cast("double"))
    train = data.where("is_train")
    test = data.where(~F.col("is_train"))
    inner = F.pmod(F.floor(F.unix_seconds("sched_time") / F.lit(7200)), F.lit(2)) == 0
    fit_part, check_part = train.where(inner), train.where(~inner)
    candidates = {
        "early": [VectorAssembler(inputCols=["early_delay"], outputCol="features")],
        "all": _feature_stages(),
    }
    evaluator = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")

    def pipeline(stages):
        return Pipeline(stages=stages + [LogisticRegression(featuresCol="features", labelCol="late",
                                                            regParam=0.001)])

    chosen = "early"
    if check_part.where("late = 1").limit(1).count() and check_part.where("late = 0").limit(1).count() \
            and fit_part.select("late").distinct().count() == 2:
        scores = {name: evaluator.evaluate(pipeline(st).fit(fit_part).transform(check_part))
                  for name, st in candidates.items()}
        # The richer model must win clearly: small validation gains do not carry over reliably.
        if scores["all"] > scores["early"] + MARGIN:
            chosen = "all"
    model = pipeline(candidates[chosen]).fit(train)
    return model.transform(test).select("station_id", "vehicle", "sched_time",
                                        vector_to_array("probability")[1].alias("probability"))


def station_delay_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Stations grouped by their mean final delay per scheduled hour of day (k-means on 24-hour profiles).

    Hours without calls take the station's overall mean, so a station is
    compared by shape rather than by which hours it happens to serve.
    """
    calls = materialize(train_calls(read_entries(spark, folder))
                        .where(F.col("final_delay").isNotNull()).select("station_id", "sched_time", "final_delay"))
    hod = F.pmod(F.floor(F.unix_seconds("sched_time") / 3600), 24)
    per_hour = (calls.withColumn("hod", hod).groupBy("station_id")
                .pivot("hod", list(range(24))).agg(F.avg("final_delay")))
    overall = calls.groupBy("station_id").agg(F.avg("final_delay").alias("mean_delay"),
                                              F.count(F.lit(1)).alias("calls"))
    prof = per_hour.join(overall, "station_id")
    hours = [str(h) for h in range(24)]
    filled = prof.select("station_id", "mean_delay", "calls",
                         *[F.coalesce(F.col(h), F.col("mean_delay")).alias(f"h{h}") for h in hours])
    assemble = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    n = filled.count()
    km = KMeans(k=max(1, min(k, n)), seed=11, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assemble, scale, km]).fit(filled)
    return model.transform(filled).select("station_id", "cluster", "calls", "mean_delay",
                                          F.array(*[F.col(f"h{h}") for h in hours]).alias("hourly_profile"))
