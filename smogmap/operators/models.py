"""Per-scenario prediction models and the prediction report.

Least squares is fitted from sufficient statistics (means and covariances)
that Spark aggregates per scenario and target, so the training rows are never
gathered; only the small p-by-p solve runs in Python, one row per model.
The two neural models train one small network per scenario and target inside
``applyInPandas``: a series is hourly rows of one box, bounded by the hours
of its observed period.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogmap.operators.features import scenario_targets, target_column, target_value

KNOWN_FEATURES = ["temp", "hum", "no2", "pm25", "pm10", "o3", "wx_temp", "wx_humidity",
                  "pressure_nn", "wind_speed", "wind_dir", "vehicles", "nox", "pmx"]
SUPPORTED_MODELS = ("lin-reg", "mlp", "lstm")
SINGULAR_RCOND = 1e-12


def input_names(keys: F.Column) -> F.Column:
    """Feature-table columns of requested input keys, whatever their case; 'pm2.5' is pm25.

    A key that names no feature is an error, so that no model is fitted on
    less than was asked for.
    """
    def name(key):
        column = target_column(F.lower(key))
        return F.when(column.isin(KNOWN_FEATURES), column).otherwise(
            F.raise_error(F.concat(F.lit("unknown input key: "), F.coalesce(key, F.lit("null")))))

    return F.transform(keys, name)


def _feature_value(name: F.Column) -> F.Column:
    expr = None
    for c in KNOWN_FEATURES:
        expr = F.when(name == c, F.col(c)) if expr is None else expr.when(name == c, F.col(c))
    return expr


def model_rows(features: DataFrame, cut: DataFrame, scenarios: DataFrame, model: str) -> DataFrame:
    """Rows of each (scenario, target) of one model: x (features), y, simulated, is_train.

    Features are the request's input keys (case-insensitive, 'pm2.5' is
    pm25), then vehicles, then nox for target no2 and pmx for other targets.
    """
    t = scenario_targets(scenarios, [model]).join(
        scenarios.select("sim_id", "input_keys"), "sim_id", "inner"
    )
    names = input_names(F.col("input_keys"))
    emis = F.when(F.col("target") == "no2", F.lit("nox")).otherwise(F.lit("pmx"))
    t = t.select("sim_id", "target", F.concat(names, F.array(F.lit("vehicles"), emis)).alias("_names"))
    f = features.join(cut.select("sim_id", "cut"), "sim_id", "inner").join(t, "sim_id", "inner")
    emis_col = F.when(F.col("target") == "no2", F.col("nox")).otherwise(F.col("pmx"))
    return f.select(
        "sim_id", "target", "ts",
        F.transform("_names", _feature_value).alias("x"),
        target_value(F.col("target")).alias("y"),
        emis_col.alias("simulated"),
        (F.col("ts") < F.col("cut")).alias("is_train"),
    )


def least_squares(c: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Minimum-norm coefficients from the features' covariances and those with the target.

    Collinearity is judged on scaled features, so a feature of small spread
    counts like any other.
    """
    spread = np.sqrt(np.diag(c))
    spread[spread == 0] = 1.0
    size, directions = np.linalg.eigh(c / np.outer(spread, spread))
    free = size <= SINGULAR_RCOND * max(size.max(initial=0), 1.0)
    known = directions[:, ~free]
    beta = known @ ((known.T @ (cy / spread)) / size[~free]) / spread
    if free.any():
        # Moves along these directions change no fitted value; the shortest solution has no part in them.
        idle = directions[:, free] / spread[:, None]
        idle = np.linalg.qr(idle / np.linalg.norm(idle, axis=0))[0]
        beta -= idle @ (idle.T @ beta)
    return beta


def _solve(stats: pd.DataFrame, p_max: int) -> pd.DataFrame:
    out = []
    for _, r in stats.iterrows():
        p = int(r["p"])
        c = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                v = r[f"c_{i}_{j}"]
                c[i, j] = c[j, i] = 0.0 if v is None or np.isnan(v) else v
        cy = np.array([0.0 if np.isnan(r[f"cy_{i}"]) else r[f"cy_{i}"] for i in range(p)])
        means = np.array([r[f"m_{i}"] for i in range(p)])
        beta = least_squares(c, cy)
        out.append((r["sim_id"], r["target"], float(r["my"] - beta @ means), [float(b) for b in beta]))
    return pd.DataFrame(out, columns=["sim_id", "target", "intercept", "beta"])


def linear_coefficients(rows: DataFrame) -> DataFrame:
    """Least-squares intercept and coefficients per (sim_id, target) from training rows.

    Covariances of centred features give the minimum-norm solution when
    features are collinear; the intercept restores the means.
    """
    train = rows.filter("is_train")
    p_max = train.agg(F.max(F.size("x"))).collect()[0][0] or 0
    xs = [F.try_element_at("x", F.lit(i + 1)) for i in range(p_max)]
    aggs = [F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("p"), F.avg("y").alias("my")]
    aggs += [F.avg(xs[i]).alias(f"m_{i}") for i in range(p_max)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}") for i in range(p_max) for j in range(i, p_max)]
    aggs += [F.covar_pop(xs[i], F.col("y")).alias(f"cy_{i}") for i in range(p_max)]
    stats = train.groupBy("sim_id", "target").agg(*aggs)
    schema = T.StructType([
        T.StructField("sim_id", T.StringType()), T.StructField("target", T.StringType()),
        T.StructField("intercept", T.DoubleType()), T.StructField("beta", T.ArrayType(T.DoubleType())),
    ])
    return stats.mapInPandas(lambda it: (_solve(b, p_max) for b in it), schema)


def linear_prediction(features: DataFrame, cut: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Test-row predictions of the least-squares model for 'lin-reg' scenarios."""
    rows = model_rows(features, cut, scenarios, "lin-reg")
    coef = linear_coefficients(rows)
    test = rows.filter(~F.col("is_train")).join(coef, ["sim_id", "target"], "inner")
    pred = F.col("intercept") + F.aggregate(
        F.zip_with("beta", "x", lambda b, v: b * v), F.lit(0.0), lambda a, v: a + v
    )
    return test.select("sim_id", "target", "ts", F.col("y").alias("observed"), pred.alias("predicted"), "simulated")


def _seed(*parts) -> int:
    return zlib.crc32("|".join(str(p) for p in parts).encode())


PRED_SCHEMA = T.StructType([
    T.StructField("sim_id", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("observed", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("simulated", T.DoubleType()),
])


def _train_mlp(x, y, seed, hidden=10, lr=0.01, alpha=0.01, max_iter=1000, tol=1e-4, patience=10):
    rng = np.random.default_rng(seed)
    n, p = x.shape
    bound1 = np.sqrt(6.0 / (p + hidden))
    bound2 = np.sqrt(6.0 / (hidden + 1))
    params = [rng.uniform(-bound1, bound1, (p, hidden)), rng.uniform(-bound1, bound1, hidden),
              rng.uniform(-bound2, bound2, (hidden, 1)), rng.uniform(-bound2, bound2, 1)]
    m = [np.zeros_like(a) for a in params]
    v = [np.zeros_like(a) for a in params]
    b1, b2, eps = 0.9, 0.999, 1e-8
    batch = min(200, n)
    best, stall, step = np.inf, 0, 0
    for _ in range(max_iter):
        order = rng.permutation(n)
        total = 0.0
        for s in range(0, n, batch):
            idx = order[s:s + batch]
            xb, yb = x[idx], y[idx]
            w1, c1, w2, c2 = params
            h = np.maximum(xb @ w1 + c1, 0.0)
            out = (h @ w2 + c2).ravel()
            err = out - yb
            k = len(idx)
            total += 0.5 * (err @ err) + 0.5 * alpha * ((w1 * w1).sum() + (w2 * w2).sum()) * k / n
            d_out = (err / k)[:, None]
            g_w2 = h.T @ d_out + alpha * w2 / k
            g_c2 = d_out.sum(0)
            d_h = (d_out @ w2.T) * (h > 0)
            g_w1 = xb.T @ d_h + alpha * w1 / k
            g_c1 = d_h.sum(0)
            step += 1
            for i, g in enumerate([g_w1, g_c1, g_w2, g_c2]):
                m[i] = b1 * m[i] + (1 - b1) * g
                v[i] = b2 * v[i] + (1 - b2) * g * g
                mh = m[i] / (1 - b1 ** step)
                vh = v[i] / (1 - b2 ** step)
                params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
        loss = total / n
        if loss > best - tol:
            stall += 1
            if stall >= patience:
                break
        else:
            stall = 0
        best = min(best, loss)
    w1, c1, w2, c2 = params
    return lambda q: (np.maximum(q @ w1 + c1, 0.0) @ w2 + c2).ravel()


def _mlp_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    train = pdf["is_train"].to_numpy(bool)
    if not train.any() or train.all():
        return pd.DataFrame(columns=[f.name for f in PRED_SCHEMA.fields])
    x = np.stack(pdf["x"].map(np.asarray).to_numpy()).astype(float)
    y = pdf["y"].to_numpy(float)
    mu = x[train].mean(0)
    sd = x[train].std(0)
    sd[sd == 0] = 1.0
    xs = (x - mu) / sd
    model = _train_mlp(xs[train], y[train], _seed(pdf["sim_id"].iat[0], pdf["target"].iat[0]))
    pred = model(xs[~train])
    test = pdf[~train]
    return pd.DataFrame({
        "sim_id": test["sim_id"].to_numpy(), "target": test["target"].to_numpy(), "ts": test["ts"].to_numpy(),
        "observed": test["y"].to_numpy(float), "predicted": pred, "simulated": test["simulated"].to_numpy(float),
    })


def mlp_prediction(features: DataFrame, cut: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Test-row predictions of a 10-unit ReLU network per 'mlp' scenario and target.

    Features are standardized with the training rows' mean and population
    deviation; Adam, learning rate 0.01, L2 penalty 0.01, up to 1000 epochs
    with early stopping, seeded from the scenario and target.
    """
    rows = model_rows(features, cut, scenarios, "mlp")
    return rows.groupBy("sim_id", "target").applyInPandas(_mlp_group, PRED_SCHEMA)


SEQ_SCHEMA = T.StructType([
    T.StructField("sim_id", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("part", T.StringType()),
    T.StructField("observed", T.DoubleType()), T.StructField("predicted", T.DoubleType()),
])


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def _train_recurrent(x, y, seed, units=4, epochs=100, lr=0.001, batch=8):
    """One-step recurrent cell (zero initial state) and a linear output, trained with Adam.

    With a single time step and zero initial state the cell reduces to
    h = o * tanh(i * g) with input, candidate and output gates.
    """
    rng = np.random.default_rng(seed)
    lim = np.sqrt(6.0 / (1 + 3 * units))
    params = [rng.uniform(-lim, lim, (1, 3 * units)), np.zeros(3 * units),
              rng.uniform(-np.sqrt(6.0 / (units + 1)), np.sqrt(6.0 / (units + 1)), (units, 1)), np.zeros(1)]
    params[1][:units] = 0.0
    m = [np.zeros_like(a) for a in params]
    v = [np.zeros_like(a) for a in params]
    b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
    n = len(x)

    def forward(xb, w, b, wo, bo):
        z = xb[:, None] @ w + b
        i = _sigmoid(z[:, :units])
        g = np.tanh(z[:, units:2 * units])
        o = _sigmoid(z[:, 2 * units:])
        c = i * g
        tc = np.tanh(c)
        h = o * tc
        return (h @ wo + bo).ravel(), (i, g, o, tc, h)

    for _ in range(epochs):
        order = rng.permutation(n)
        for s in range(0, n, batch):
            idx = order[s:s + batch]
            xb, yb = x[idx], y[idx]
            out, (i, g, o, tc, h) = forward(xb, *params)
            k = len(idx)
            d_out = (2.0 * (out - yb) / k)[:, None]
            g_wo = h.T @ d_out
            g_bo = d_out.sum(0)
            d_h = d_out @ params[2].T
            d_o = d_h * tc * o * (1 - o)
            d_c = d_h * o * (1 - tc * tc)
            d_i = d_c * g * i * (1 - i)
            d_g = d_c * i * (1 - g * g)
            d_z = np.concatenate([d_i, d_g, d_o], axis=1)
            g_w = xb[:, None].T @ d_z
            g_b = d_z.sum(0)
            step += 1
            for j, gr in enumerate([g_w, g_b, g_wo, g_bo]):
                m[j] = b1 * m[j] + (1 - b1) * gr
                v[j] = b2 * v[j] + (1 - b2) * gr * gr
                params[j] = params[j] - lr * (m[j] / (1 - b1 ** step)) / (np.sqrt(v[j] / (1 - b2 ** step)) + eps)
    return lambda q: forward(q, *params)[0]


def _sequence_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts").reset_index(drop=True)
    vals = pdf["value"].to_numpy(float)
    n = len(vals)
    ntr = int(np.rint(0.8 * n))
    lo, hi = (vals[:ntr].min(), vals[:ntr].max()) if ntr > 0 else (0.0, 0.0)
    span = hi - lo
    scaled = (vals - lo) / span if span != 0 else np.zeros(n)

    def pairs(start, stop):
        m = stop - start
        idx = np.arange(start, start + max(m - 2, 0))
        return idx, idx + 1

    tr_x, tr_y = pairs(0, ntr)
    te_x, te_y = pairs(ntr, n)
    if len(tr_x) == 0:
        return pd.DataFrame(columns=[f.name for f in SEQ_SCHEMA.fields])
    model = _train_recurrent(scaled[tr_x], scaled[tr_y], _seed(pdf["sim_id"].iat[0], pdf["target"].iat[0]))
    frames = []
    for part, xi, yi in (("train", tr_x, tr_y), ("test", te_x, te_y)):
        if len(xi) == 0:
            continue
        p = model(scaled[xi])
        pred = p * span + lo if span != 0 else np.full(len(xi), lo)
        frames.append(pd.DataFrame({
            "sim_id": pdf["sim_id"].iat[0], "target": pdf["target"].iat[0], "ts": pdf["ts"].to_numpy()[yi],
            "part": part, "observed": vals[yi], "predicted": pred,
        }))
    return pd.concat(frames) if frames else pd.DataFrame(columns=[f.name for f in SEQ_SCHEMA.fields])


def sequence_fits(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One-step forecasts on training and test pairs of every 'lstm' scenario and target."""
    t = scenario_targets(scenarios, ["lstm"])
    rows = features.join(t, "sim_id", "inner").select(
        "sim_id", "target", "ts", target_value(F.col("target")).alias("value")
    )
    return rows.groupBy("sim_id", "target").applyInPandas(_sequence_group, SEQ_SCHEMA)


def sequence_forecast(fits: DataFrame) -> DataFrame:
    """Test-pair forecasts in original units, labelled with the forecast hour."""
    return fits.filter(F.col("part") == "test").select("sim_id", "target", "ts", "observed", "predicted")


def sequence_errors(fits: DataFrame) -> DataFrame:
    """Root mean squared error on training and test pairs, in original units."""
    return fits.groupBy("sim_id", "target", "part").agg(
        F.sqrt(F.avg(F.pow(F.col("observed") - F.col("predicted"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("pairs"),
    )


def prediction_report(scenarios: DataFrame, features: DataFrame, linear: DataFrame, mlp: DataFrame,
                      sequence: DataFrame) -> DataFrame:
    """Per scenario and target: model, status, test rows, MAE on observed targets, dominant value.

    Unsupported model names are rejected with null measures.  MAE skips
    test rows whose target was filled by interpolation.  max_key names the
    largest of observed, predicted and simulated in the first test row (the
    earlier name on ties); the sequence model has no simulated value.
    """
    targets = scenarios.select("sim_id", "model", F.explode("output_keys").alias("_t")).select(
        "sim_id", "model", F.when(F.col("_t") == "pm2.5", F.lit("pm25")).otherwise(F.col("_t")).alias("target")
    ).distinct()
    seq = sequence.withColumn("simulated", F.lit(None).cast("double"))
    preds = linear.unionByName(mlp).unionByName(seq)
    flags = features.select("sim_id", "ts", "filled_no2", "filled_pm10", "filled_pm25")
    p = preds.join(flags, ["sim_id", "ts"], "left")
    filled = (
        F.when(F.col("target") == "no2", F.col("filled_no2"))
        .when(F.col("target") == "pm10", F.col("filled_pm10"))
        .when(F.col("target") == "pm25", F.col("filled_pm25"))
        .otherwise(F.lit(False))
    )
    p = p.withColumn("_obs", ~F.coalesce(filled, F.lit(False)))
    first = F.min_by(F.struct("observed", "predicted", "simulated"), F.col("ts"))
    agg = p.groupBy("sim_id", "target").agg(
        F.sum(F.col("_obs").cast("long")).alias("n_test"),
        F.avg(F.when(F.col("_obs"), F.abs(F.col("observed") - F.col("predicted")))).alias("mae"),
        first.alias("_first"),
    )
    o, pr, s = (F.col("_first.observed"), F.col("_first.predicted"), F.col("_first.simulated"))
    key = (
        F.when((o >= pr) & (o >= s), F.lit("observed"))
        .when(pr >= s, F.lit("predicted"))
        .otherwise(F.lit("simulated"))
    )
    r = targets.join(agg, ["sim_id", "target"], "left")
    ok = F.col("model").isin(list(SUPPORTED_MODELS))
    return r.select(
        "sim_id", "target", "model",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.coalesce("n_test", F.lit(0))).cast("long").alias("n_test"),
        F.when(ok, F.col("mae")).alias("mae"),
        F.when(ok & (F.col("model") != "lstm") & F.col("_first").isNotNull(), key).alias("max_key"),
    )
