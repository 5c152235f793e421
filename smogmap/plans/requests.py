"""Batches of prediction requests answered from stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.operators import features as feat
from smogmap.operators import models
from smogmap.operators.common import join_checked
from smogmap.plans import jobs
from smogmap.session import dataset_dir, written
from smogmap.sources.tables import Tables


def with_fits(requests: DataFrame) -> DataFrame:
    """One row per request and target, with the fit that answers it.

    Requests that ask the same model for the same scenario with the same
    inputs share a fit; the sequence model reads no inputs.
    """
    inputs = F.when(F.col("model") != "lstm", models.input_names(F.col("input_keys"))).otherwise(
        F.array().cast("array<string>"))
    return requests.filter(F.col("model").isin(list(models.SUPPORTED_MODELS))).select(
        "request_id", "sim_id", "model", "input_keys", F.explode(F.array_distinct("output_keys")).alias("key"),
        F.to_json(F.struct("sim_id", "model", inputs.alias("inputs"))).alias("fit"),
    ).withColumn("target", feat.target_column(F.col("key")))


def answer_requests(requests: DataFrame, features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per request, requested target and predicted hour.

    Each distinct fit is trained once, on its own copy of the scenario's rows,
    and its predictions go to every request that shares it.
    """
    asked = written(with_fits(requests))
    fits = asked.groupBy("fit").agg(
        F.min("sim_id").alias("of"), F.min("model").alias("model"), F.min("input_keys").alias("input_keys"),
        F.collect_set("key").alias("output_keys"))
    fits = written(join_checked(fits, scenarios.select(F.col("sim_id").alias("of"), "end_date"), "of"))
    rows = join_checked(features.withColumnRenamed("sim_id", "of"), fits.select("of", F.col("fit").alias("sim_id")), "of")
    rows = written(rows.drop("of"))
    wanted = fits.withColumnRenamed("fit", "sim_id")
    cut = feat.train_test_cut(rows, wanted)
    sequence = models.sequence_forecast(models.sequence_fits(rows, wanted)).withColumn("simulated", F.lit(None).cast("double"))
    found = models.linear_prediction(rows, cut, wanted).unionByName(models.mlp_prediction(rows, cut, wanted)).unionByName(sequence)
    return found.withColumnRenamed("sim_id", "fit").join(asked, ["fit", "target"]).select(
        "request_id", "sim_id", "model", F.col("key").alias("target"), "ts", "observed", "predicted", "simulated")


def rejected_requests(requests: DataFrame, features: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests without an answer, with the reason: 'model', 'features' or 'rows'."""
    none = join_checked(requests, answers.select("request_id").distinct(), "request_id", "left_anti")
    known = features.select("sim_id").distinct().withColumn("known", F.lit(True))
    reason = F.when(~F.col("model").isin(list(models.SUPPORTED_MODELS)), "model").when(F.col("known").isNull(), "features")
    return join_checked(none, known, "sim_id", "left").select(
        "request_id", "sim_id", "model", "requested_at", reason.otherwise("rows").alias("reason"))


def answer_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all prediction requests; those without an answer are written to the rejected list."""
    t = Tables(spark, tables_dir)
    features = jobs.feature_table(spark, tables_dir)
    answers = written(answer_requests(t.prediction_requests, features, t.scenarios))
    rejected_requests(t.prediction_requests, features, answers).write.mode("overwrite").parquet(
        dataset_dir(spark, tables_dir, "rejected_requests"))
    return answers


def rejected_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected list of the last answered batch, for whoever sent the requests."""
    answer_prediction_requests(spark, tables_dir)
    return spark.read.parquet(dataset_dir(spark, tables_dir, "rejected_requests"))
