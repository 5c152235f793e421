"""Hourly observation and feature tables that feed the prediction models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogmap.functions.clock import at_seconds, hour_seconds, hour_text_seconds, in_daily_window, ntz_seconds, seconds_of_day
from smogmap.operators.air import aligned_readings
from smogmap.operators.common import join_checked, spread, value_list
from smogmap.operators.traffic import traffic_counts
from smogmap.session import written
from smogmap.sources.air_feed import METRICS, points, sensor_features
from smogmap.sources.passages import classify, to_stored

OBS_WEATHER = ["wx_temp", "wx_humidity", "pressure_nn", "wind_speed", "wind_dir"]
OBS_COLUMNS = ["vehicles", *METRICS, *OBS_WEATHER]
FEATURE_COLUMNS = ["vehicles", *METRICS, *OBS_WEATHER, "nox", "pmx"]
FILLED_TARGETS = ["no2", "pm10", "pm25"]
TABLE_COLUMNS = ["box_id", "ts", *FEATURE_COLUMNS, *(f"filled_{t}" for t in FILLED_TARGETS)]


def hourly_observations(boxes: DataFrame, raw_passages: DataFrame, stored: DataFrame, readings: DataFrame,
                        weather: DataFrame, start_date=None, end_date=None, start_hour: str = "0:00",
                        end_hour: str = "23:00") -> DataFrame:
    """Per box with an air sensor and whole hour: traffic count, air readings and weather.

    Traffic covers every hour of every stored date (0 without passages); air
    comes from the paired sensor's complete hours and weather from the box's
    station, clocks as given.  The three sources are stacked and collapsed by
    one aggregation on (box_id, ts), in tasks of a fixed size, rather than two
    full outer joins.
    """
    s0, s1 = hour_seconds(start_hour), hour_seconds(end_hour)
    b = boxes.filter(F.col("air_sensor_id").isNotNull()).select("box_id", "air_sensor_id", "station_id")

    whole_day = s0 == 0 and s1 >= 23 * 3600  # every whole hour passes

    def keep(df):
        if start_date is not None:
            df = df.filter(F.to_date("ts") >= F.lit(str(start_date)).cast("date"))
        if end_date is not None:
            df = df.filter(F.to_date("ts") <= F.lit(str(end_date)).cast("date"))
        if whole_day:
            return df
        return df.filter(in_daily_window(seconds_of_day(F.col("ts")), s0, s1))

    raw = raw_passages
    if start_date is not None:
        raw = raw.filter(F.col("date") >= F.lit(str(start_date)))
    if end_date is not None:
        raw = raw.filter(F.col("date") <= F.lit(str(end_date)))
    # Dates are reduced to different ones before they are parsed.
    days = value_list(raw.select("date").distinct().select(F.col("date").try_cast("date").alias("d")), "d")
    box_days = b.withColumn("_days", days).select("box_id", F.explode("_days").alias("_d"))
    zero = box_days.select(
        "box_id", "_d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    ).select(
        "box_id", (F.col("_d").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("_h"))).alias("ts"),
        F.lit(0).cast("long").alias("vehicles"),
    )
    counts = traffic_counts(stored, "1 hour", start_date, end_date, window=None if whole_day else (s0, s1))
    # Written, or later filters on the hour would parse every passage's time again.
    counts = written(join_checked(counts, b.select("box_id"), "box_id", "left_semi"))
    traffic = keep(zero).unionByName(counts.select("box_id", "ts", "vehicles"))

    air = aligned_readings(readings)
    air = keep(join_checked(air, b.select("box_id", F.col("air_sensor_id").alias("sensor_id")), "sensor_id", "inner"))
    wx = keep(join_checked(weather, b.select("box_id", "station_id"), "station_id", "inner"))

    def pad(df, have):
        return df.select("box_id", "ts", *[
            (F.col(c) if c in have else F.lit(None).cast("long" if c == "vehicles" else "double")).alias(c)
            for c in OBS_COLUMNS
        ])

    stacked = reduce(DataFrame.unionByName, [
        pad(traffic, {"vehicles"}), pad(air, set(METRICS)), pad(wx, set(OBS_WEATHER)),
    ])
    aggs = [F.sum("vehicles").alias("vehicles")] + [F.max(c).alias(c) for c in OBS_COLUMNS[1:]]
    return spread(stacked, 24 * box_days.count(), "box_id", "ts").groupBy("box_id", "ts").agg(*aggs)


def scenario_days(scenarios: DataFrame) -> DataFrame:
    """One row per scenario and day of its observed period (both ends included), with its hour window."""
    day = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    return scenarios.select(
        "sim_id", "box_id", F.explode(day).alias("day"),
        hour_text_seconds(F.col("start_hour")).alias("_s0"), hour_text_seconds(F.col("end_hour")).alias("_s1"),
    )


def in_hours(rows: DataFrame) -> DataFrame:
    """Rows within their scenario's hour window."""
    return rows.filter(in_daily_window(seconds_of_day(F.col("ts")), F.col("_s0"), F.col("_s1"))).drop("_s0", "_s1")


def scenario_observations(observations: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each scenario's observation rows: its box, dates (both included) and hour window.

    Joined by box and day, so a scenario meets only the hours of its own days.
    """
    o = observations.withColumn("day", F.to_date("ts"))
    return in_hours(o.join(scenario_days(scenarios), ["box_id", "day"])).drop("day")


def observations_as_known(boxes: DataFrame, passages: DataFrame, air_feed: DataFrame, weather: DataFrame,
                          scenarios: DataFrame) -> DataFrame:
    """Each scenario's observation rows from what had been fetched when it was requested.

    Every scenario sees the newest batch of each day and the newest document
    of each month up to its own requested_at.  Batches and documents are
    first reduced to hourly values; scenarios then pick theirs by key.
    """
    b = boxes.filter(F.col("air_sensor_id").isNotNull()).select(
        "box_id", F.col("air_sensor_id").alias("sensor_id"), "station_id")
    asked = scenarios.select("sim_id", "requested_at")
    days = written(scenario_days(scenarios).join(b, "box_id"))

    wanted = join_checked(passages.withColumn("day", F.col("date").try_cast("date")), days.select("day").distinct(), "day",
                          "left_semi")
    batches = wanted.select("day", "fetched_at").distinct()
    seen = days.join(asked, "sim_id").join(batches, "day").filter(F.col("fetched_at") <= F.col("requested_at"))
    seen = seen.groupBy("sim_id", "box_id", "day").agg(F.max("fetched_at").alias("fetched_at"))
    hours = to_stored(classify(wanted)).groupBy(
        "box_id", F.col("measure_date").alias("day"), "fetched_at", F.floor(F.col("tod_s") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("vehicles"))
    counted = join_checked(hours, seen, ["box_id", "day", "fetched_at"]).select("sim_id", "day", "hour", "vehicles")
    zeros = seen.select("sim_id", "day", F.explode(F.sequence(*(F.lit(h).cast("long") for h in (0, 23)))).alias("hour"),
                        F.lit(0).cast("long").alias("vehicles"))
    traffic = counted.unionByName(zeros).select("sim_id", at_seconds(F.col("day"), F.col("hour") * 3600).alias("ts"), "vehicles")

    documents = sensor_features(air_feed)
    views = asked.join(days.select("sim_id", "sensor_id").distinct(), "sim_id")
    newest = (join_checked(documents.select("sensor_id", "doc_month", "fetched_at", "doc_id"), views, "sensor_id")
              .filter(F.col("fetched_at") <= F.col("requested_at"))
              .groupBy("sim_id", "sensor_id", "doc_month").agg(F.max(F.struct("fetched_at", "doc_id")).alias("_doc"))
              .select("sim_id", "sensor_id", F.col("_doc.doc_id").alias("doc_id")))
    readings = points(documents).filter(F.col("ts").isNotNull()).groupBy("sensor_id", "doc_id", "ts").pivot(
        "metric", METRICS).agg(F.max("value")).withColumn("day", F.to_date("ts"))
    air = (readings.join(newest.join(days.select("sim_id", "day"), "sim_id"), ["sensor_id", "doc_id", "day"])
           .groupBy("sim_id", "ts").agg(*[F.max(m).alias(m) for m in METRICS]).na.drop(subset=METRICS))

    wx = join_checked(weather.withColumn("day", F.to_date("ts")), days.select("sim_id", "station_id", "day"), ["station_id", "day"])

    def pad(df):
        return df.select("sim_id", "ts", *[
            (F.col(c) if c in df.columns else F.lit(None)).cast("long" if c == "vehicles" else "double").alias(c)
            for c in OBS_COLUMNS])

    rows = pad(traffic).unionByName(pad(air)).unionByName(pad(wx)).groupBy("sim_id", "ts").agg(
        F.sum("vehicles").alias("vehicles"), *[F.max(c).alias(c) for c in OBS_COLUMNS[1:]])
    return in_hours(rows.withColumn("day", F.to_date("ts")).join(
        days.select("sim_id", "box_id", "day", "_s0", "_s1"), ["sim_id", "day"])).drop("day")


def oversample_hourly(minutes: DataFrame, scenario_obs: DataFrame) -> DataFrame:
    """Stretch each scenario's minute series over its observed hours.

    With S minutes and H hours, K = ceil(60H / S) copies are laid end to end,
    copy k scaled by 0.8 + 0.4 k S / (60 H); position k*S + i carries the
    i-th minute's value, and block floor(position / 60) sums its positions.
    """
    h = scenario_obs.groupBy("sim_id").agg(F.count(F.lit(1)).alias("_H"))
    w = Window.partitionBy("sim_id").orderBy("minute")
    m = minutes.select(
        "sim_id", "nox", "pmx",
        (F.row_number().over(w) - 1).cast("long").alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("sim_id")).cast("long").alias("_S"),
    ).join(h, "sim_id", "inner").filter((F.col("_S") > 0) & (F.col("_H") > 0))
    k_count = F.floor((F.col("_H") * 60 + F.col("_S") - 1) / F.col("_S")).cast("long")
    copies = m.select(
        "sim_id", "nox", "pmx", "_i", "_S", "_H",
        F.explode(F.sequence(F.lit(0).cast("long"), k_count - 1)).alias("_k"),
    )
    factor = F.lit(0.8) + F.lit(0.4) * F.col("_k") * F.col("_S") / (F.col("_H") * 60.0)
    pos = F.col("_k") * F.col("_S") + F.col("_i")
    return copies.groupBy("sim_id", F.floor(pos / 60).cast("long").alias("block")).agg(
        F.sum(F.col("nox") * factor).alias("nox"), F.sum(F.col("pmx") * factor).alias("pmx")
    )


def forward_fill(df: DataFrame, part: list[str], columns: list[str], order: str = "ts") -> DataFrame:
    """Carry the last non-null value forward in ``order`` within each partition."""
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {c: F.last(c, True).over(w).alias(c) for c in columns}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def fill_gaps(df: DataFrame, part: list[str], columns: list[str]) -> DataFrame:
    """Fill nulls in ts order per partition: linear in elapsed time between values,
    the last value after the final one, nothing before the first.

    The previous and next known value (and its time) come from running
    frames in ascending and descending order, so the cost is two sorts per
    partition, never a frame reaching to the end of the partition.
    """
    secs = ntz_seconds(F.col("ts"))
    up = Window.partitionBy(*part).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*part).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    helpers = []
    for c in columns:
        known_t = F.when(F.col(c).isNotNull(), secs)
        helpers += [
            F.last(c, True).over(up).alias(f"_pv_{c}"), F.last(known_t, True).over(up).alias(f"_pt_{c}"),
            F.last(c, True).over(down).alias(f"_nv_{c}"), F.last(known_t, True).over(down).alias(f"_nt_{c}"),
        ]
    out = df.select("*", secs.alias("_t"), *helpers)
    filled = []
    for c in columns:
        pv, pt, nv, nt = (F.col(f"_{p}_{c}") for p in ("pv", "pt", "nv", "nt"))
        span = nt - pt
        lin = pv + (nv - pv) * (F.col("_t") - pt) / F.when(span != 0, span)
        value = F.when(F.col(c).isNotNull(), F.col(c)).when(pv.isNotNull() & nv.isNotNull(), lin).when(pv.isNotNull(), pv)
        filled.append(value.cast("double").alias(c))
    keep = [c for c in df.columns if c not in columns]
    return out.select(*keep, *filled)


def feature_table(scenario_obs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Hourly model input per scenario: observations plus oversampled emissions, gaps filled.

    Block j goes to the j-th observation row in time order whatever its
    clock time.  Numeric columns are interpolated in elapsed time, rows still
    holding a null are dropped, and filled_<target> marks filled targets.
    """
    w = Window.partitionBy("sim_id").orderBy("ts")
    o = scenario_obs.withColumn("block", (F.row_number().over(w) - 1).cast("long"))
    o = o.join(blocks, ["sim_id", "block"], "left").drop("block")
    o = o.withColumn("vehicles", F.col("vehicles").cast("double"))
    for t in FILLED_TARGETS:
        o = o.withColumn(f"filled_{t}", F.col(t).isNull())
    o = fill_gaps(o, ["sim_id"], FEATURE_COLUMNS)
    o = o.na.drop(subset=FEATURE_COLUMNS)
    return o.select("sim_id", "box_id", "ts", *FEATURE_COLUMNS, *[f"filled_{t}" for t in FILLED_TARGETS])


def train_test_cut(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cut per scenario: midnight of the feature row nearest end_date 00:00 (later row on ties)."""
    f = features.join(scenarios.select("sim_id", "end_date"), "sim_id", "inner")
    delta = ntz_seconds(F.col("ts")) - ntz_seconds(F.col("end_date").cast("timestamp_ntz"))
    near = f.groupBy("sim_id").agg(F.min_by("ts", F.struct(F.abs(delta), -delta)).alias("_near"))
    cut = near.select("sim_id", F.to_date("_near").cast("timestamp_ntz").alias("cut"))
    counted = features.join(cut, "sim_id", "inner").groupBy("sim_id", "cut").agg(
        F.sum((F.col("ts") < F.col("cut")).cast("long")).alias("n_train"),
        F.sum((F.col("ts") >= F.col("cut")).cast("long")).alias("n_test"),
    )
    return counted.select("sim_id", "cut", "n_train", "n_test")


MODEL_FEATURES = ["vehicles", *METRICS, *OBS_WEATHER, "nox", "pmx"]


def standardize_features(features: DataFrame, cut: DataFrame, columns=MODEL_FEATURES) -> DataFrame:
    """z-scores of each feature with its scenario's training mean and population deviation."""
    f = features.join(cut.select("sim_id", "cut"), "sim_id", "inner")
    train = f.filter(F.col("ts") < F.col("cut"))
    stats = train.groupBy("sim_id").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns]
    )
    z = f.join(stats, "sim_id", "inner")
    cols = []
    for c in columns:
        div = F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        cols.append(F.struct(F.lit(c).alias("feature"), ((F.col(c) - F.col(f"_m_{c}")) / div).alias("z")))
    return z.select("sim_id", "ts", F.inline(F.array(*cols)))


def target_column(name: F.Column) -> F.Column:
    """The feature-table column name of a requested target ('pm2.5' means pm25)."""
    return F.when(name == "pm2.5", F.lit("pm25")).otherwise(name)


def target_value(name: F.Column) -> F.Column:
    """The value of the target named by a column, read from the feature columns."""
    expr = None
    for m in ["no2", "pm25", "pm10", "o3", "temp", "hum"]:
        expr = (F.when(name == m, F.col(m)) if expr is None else expr.when(name == m, F.col(m)))
    return expr


def scenario_targets(scenarios: DataFrame, models=None) -> DataFrame:
    """(sim_id, target, model) for each requested target of each scenario."""
    s = scenarios
    if models is not None:
        s = s.filter(F.col("model").isin(list(models)))
    return s.select("sim_id", "model", F.explode("output_keys").alias("_t")).select(
        "sim_id", target_column(F.col("_t")).alias("target"), "model"
    ).distinct()


def minmax_scale(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each target scaled to the range of its first round(0.8 n) rows (halves to even)."""
    t = scenario_targets(scenarios)
    f = features.join(t, "sim_id", "inner").select("sim_id", "target", "ts", target_value(F.col("target")).alias("value"))
    w = Window.partitionBy("sim_id", "target").orderBy("ts")
    wa = Window.partitionBy("sim_id", "target")
    f = f.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(wa))
    f = f.withColumn("_ntr", F.rint(F.col("_n") * 0.8))
    f = f.withColumn("_lo", F.min(F.when(F.col("_rn") <= F.col("_ntr"), F.col("value"))).over(wa))
    f = f.withColumn("_hi", F.max(F.when(F.col("_rn") <= F.col("_ntr"), F.col("value"))).over(wa))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return f.select("sim_id", "target", "ts", "value", scaled.alias("scaled"))
