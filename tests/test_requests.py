"""Prediction requests: shared fits, targets as written, and reasons for rejection."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.operators import features as feat
from smogmap.operators import models
from smogmap.plans import jobs
from smogmap.plans.requests import answer_requests, rejected_requests, with_fits
from smogmap.schemas import PREDICTION_REQUESTS
from smogmap.sources.tables import Tables


def test_requests_share_fits_and_match_the_single_models(spark, sf0001):
    t = Tables(spark, sf0001)
    features = jobs.feature_table(spark, sf0001).cache()
    sim = features.select("sim_id").first().sim_id
    at = dt.datetime(2025, 12, 1)
    # Made-up requests: two of equal content, one per other model, and three without an answer.
    requests = spark.createDataFrame([
        (1, sim, "lin-reg", ["no2", "pm2.5", "no2"], ["temp", "WIND_SPEED"], at), (2, sim, "lin-reg", ["no2"], ["TEMP", "wind_speed"], at),
        (3, sim, "lin-reg", ["no2"], ["temp"], at), (4, sim, "lstm", ["pm10"], ["anything"], at), (5, sim, "mlp", ["pm25"], ["hum"], at),
        (6, sim, "LSTM", ["no2"], ["temp"], at), (7, "unknown", "mlp", ["no2"], ["temp"], at), (8, sim, "mlp", [], ["temp"], at),
    ], PREDICTION_REQUESTS)
    assert with_fits(requests).filter("model = 'lin-reg'").select("fit").distinct().count() == 2
    answers = answer_requests(requests, features, t.scenarios).cache()
    found = {tuple(r) for r in answers.select("request_id", "target").distinct().collect()}
    assert found == {(1, "no2"), (1, "pm2.5"), (2, "no2"), (3, "no2"), (4, "pm10"), (5, "pm25")}
    assert answers.groupBy("request_id", "target", "ts").count().filter("count > 1").count() == 0

    scenario = t.scenarios.filter(F.col("sim_id") == sim).withColumn("model", F.lit("lin-reg")).withColumn(
        "output_keys", F.array(F.lit("no2"))).withColumn("input_keys", F.array(F.lit("temp"), F.lit("wind_speed")))
    alone = models.linear_prediction(features, feat.train_test_cut(features, scenario), scenario).orderBy("ts").toPandas()
    for request in (1, 2):
        got = answers.filter(f"request_id = {request} and target = 'no2'").orderBy("ts").toPandas()
        assert np.allclose(got.predicted, alone.predicted) and (got.ts == alone.ts).all() and len(got) > 0
    assert answers.filter("model = 'lstm' and simulated is not null").count() == 0

    rejected = {r.request_id: r.reason for r in rejected_requests(requests, features, answers).collect()}
    assert rejected == {6: "model", 7: "features", 8: "rows"}


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_least_squares_equals_lstsq_at_any_spread(scale):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 4)) * [1, 1 / scale, 50, 3]
    y = x @ [2.0, 2.0 * scale, 0.1, -1.0]
    c = np.cov(x.T, bias=True)
    cy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    assert np.allclose(models.least_squares(c, cy), np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0], rtol=1e-6)


def test_unknown_input_keys_are_an_error(spark):
    keys = spark.createDataFrame([(["PM2.5", "Wind_Dir"],)], "keys array<string>")
    assert keys.select(models.input_names(F.col("keys"))).first()[0] == ["pm25", "wind_dir"]
    with pytest.raises(Exception, match="unknown input key: rain"):
        keys.select(models.input_names(F.array(F.lit("rain")))).collect()
