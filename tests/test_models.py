"""Least squares from aggregated statistics, the neural fits and the report."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogmap.operators import features as feat
from smogmap.operators import models
from smogmap.schemas import SCENARIOS

T = dt.datetime


def _features(spark, n=200, seed=0, collinear=False):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.normal(size=3)
        temp = float(a * 3 + 10)
        hum = float(b * 10 + 50)
        vehicles = float(rng.integers(0, 100))
        nox = float(2 * temp) if collinear else float(c * 5 + 30)
        no2 = 2 * temp + 3 * hum + 0.5 * vehicles - 0.25 * nox + 1
        rows.append(("s1", 670, T(2025, 9, 1) + dt.timedelta(hours=i), vehicles, no2, 1.0, 1.0, 1.0, temp, hum,
                     1.0, 1.0, 1000.0, 1.0, 1.0, nox, 2.0, False, False, False))
    cols = ("sim_id string, box_id long, ts timestamp_ntz, vehicles double, no2 double, pm25 double, pm10 double, "
            "o3 double, temp double, hum double, wx_temp double, wx_humidity double, pressure_nn double, "
            "wind_speed double, wind_dir double, nox double, pmx double, filled_no2 boolean, filled_pm10 boolean, "
            "filled_pm25 boolean")
    return spark.createDataFrame(rows, cols)


def _scenario(spark, model="lin-reg", inputs=("temp", "HUM")):
    return spark.createDataFrame([("s1", 670, 10, 3600, "0:00", "23:00", dt.date(2025, 9, 1), dt.date(2025, 9, 8),
                                   {"a": 1.0}, None, None, T(2025, 9, 9), model, ["no2"], list(inputs))], SCENARIOS)


def _cut(spark):
    return spark.createDataFrame([("s1", T(2025, 9, 7), 0, 0)], "sim_id string, cut timestamp_ntz, n_train long, n_test long")


def test_linear_recovers_planted_coefficients(spark):
    f = _features(spark)
    rows = models.model_rows(f, _cut(spark), _scenario(spark), "lin-reg")
    coef = models.linear_coefficients(rows).first()
    assert coef.beta == pytest.approx([2, 3, 0.5, -0.25], abs=1e-8)
    assert coef.intercept == pytest.approx(1.0, abs=1e-6)
    pred = models.linear_prediction(f, _cut(spark), _scenario(spark)).toPandas()
    assert np.allclose(pred.observed, pred.predicted, atol=1e-6)
    assert (pred.ts >= T(2025, 9, 7)).all()


def test_linear_collinear_is_minimum_norm(spark):
    f = _features(spark, collinear=True)
    rows = models.model_rows(f, _cut(spark), _scenario(spark), "lin-reg")
    coef = models.linear_coefficients(rows).first()
    pdf = rows.filter("is_train").toPandas()
    x = np.stack(pdf.x.to_numpy())
    y = pdf.y.to_numpy()
    xc = x - x.mean(0)
    ref = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(coef.beta, ref, atol=1e-6)


def test_mlp_beats_mean_predictor(spark):
    f = _features(spark, n=300, seed=2)
    cut = spark.createDataFrame([("s1", T(2025, 9, 11), 0, 0)], "sim_id string, cut timestamp_ntz, n_train long, n_test long")
    pred = models.mlp_prediction(f, cut, _scenario(spark, "mlp")).toPandas()
    assert len(pred) > 0 and np.isfinite(pred.predicted).all()
    train_mean = f.filter(F.col("ts") < T(2025, 9, 11)).agg(F.avg("no2")).first()[0]
    assert np.abs(pred.observed - pred.predicted).mean() < np.abs(pred.observed - train_mean).mean()


def test_sequence_forecast_finite_and_reports_errors(spark):
    f = _features(spark, n=120, seed=4)
    fits = models.sequence_fits(f, _scenario(spark, "lstm"))
    fc = models.sequence_forecast(fits).toPandas()
    n_train = int(np.rint(0.8 * 120))
    assert len(fc) == (120 - n_train) - 2
    assert np.isfinite(fc.predicted).all()
    errs = {r.part: r.rmse for r in models.sequence_errors(fits).collect()}
    assert set(errs) == {"train", "test"}


def test_report_rejects_unknown_models(spark):
    f = _features(spark)
    scen = _scenario(spark, "cnn")
    empty = spark.createDataFrame([], "sim_id string, target string, ts timestamp_ntz, observed double, predicted double, simulated double")
    seq = spark.createDataFrame([], "sim_id string, target string, ts timestamp_ntz, observed double, predicted double")
    r = models.prediction_report(scen, f, empty, empty, seq).first()
    assert (r.status, r.n_test, r.mae, r.max_key) == ("rejected", None, None, None)


def test_report_mae_skips_filled_targets(spark):
    f = _features(spark).withColumn("filled_no2", F.col("ts") == T(2025, 9, 7))
    scen = _scenario(spark)
    lin = spark.createDataFrame(
        [("s1", "no2", T(2025, 9, 7), 10.0, 0.0, 1.0), ("s1", "no2", T(2025, 9, 7, 1), 4.0, 2.0, 9.0)],
        "sim_id string, target string, ts timestamp_ntz, observed double, predicted double, simulated double")
    empty = lin.limit(0)
    seq = spark.createDataFrame([], "sim_id string, target string, ts timestamp_ntz, observed double, predicted double")
    r = models.prediction_report(scen, f, lin, empty, seq).first()
    assert (r.status, r.n_test, r.mae, r.max_key) == ("ok", 1, 2.0, "observed")


def test_fill_gaps_interpolates_and_carries_last(spark):
    rows = [("s", T(2025, 9, 1, h), v) for h, v in zip([6, 7, 8, 10, 11], [None, 1.0, None, 4.0, None])]
    df = spark.createDataFrame(rows, "sim_id string, ts timestamp_ntz, v double")
    got = [r.v for r in feat.fill_gaps(df, ["sim_id"], ["v"]).orderBy("ts").collect()]
    assert got == [None, 1.0, 2.0, 4.0, 4.0]


def test_oversample_blocks(spark):
    minutes = spark.createDataFrame([("s", 1, m, 0.0, 1.0, 1.0) for m in range(120)],
                                    "sim_id string, box_id long, minute long, co double, nox double, pmx double")
    obs = spark.createDataFrame([("s", 1, T(2025, 9, 1, h)) for h in range(4)], "sim_id string, box_id long, ts timestamp_ntz")
    got = [(r.block, r.nox) for r in feat.oversample_hourly(minutes, obs).orderBy("block").collect()]
    assert got == [(0, pytest.approx(48.0)), (1, pytest.approx(48.0)), (2, pytest.approx(60.0)), (3, pytest.approx(60.0))]
