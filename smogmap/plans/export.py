"""Simulator input files written with Spark's XML source, one folder per scenario.

These are row exports (edge weights, typed trips, detector definitions);
columns starting with '_' become XML attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogmap.plans.prepare import PreparedScenarios

DETECTOR_PERIOD_S = 600.0


def _write_xml(df: DataFrame, path: str, root: str, row: str, partition: bool = True) -> None:
    w = df.write.mode("overwrite").format("xml").option("rootTag", root).option("rowTag", row)
    if partition:
        w = w.partitionBy("sim_id")
    w.save(path)


def write_detectors(detectors: DataFrame, path: str) -> None:
    """Induction-loop definitions: id, lane, position, aggregation period and output file."""
    rows = detectors.select(
        F.col("detector_id").alias("_id"), F.col("lane_id").alias("_lane"), F.col("pos").alias("_pos"),
        F.lit(DETECTOR_PERIOD_S).alias("_freq"), F.lit("detectors.out.xml").alias("_file"),
    )
    _write_xml(rows, path, "additional", "e1Detector", partition=False)


def export_scenario_files(prepared: PreparedScenarios, path: str) -> DataFrame:
    """Write edge weights, typed trips and detectors per scenario; return rows written per file."""
    weights = prepared.weights.select(
        "sim_id", F.col("kind").alias("_kind"), F.col("edge_id").alias("_id"), F.col("weight").alias("_value")
    )
    trips = prepared.typed_trips.select(
        "sim_id", F.col("vehicle_id").alias("_id"), F.col("depart").alias("_depart"),
        F.col("from_edge").alias("_from"), F.col("to_edge").alias("_to"), F.col("eclass").alias("_type"),
    )
    dets = prepared.detectors.select(
        "sim_id", F.col("detector_id").alias("_id"), F.col("lane_id").alias("_lane"), F.col("pos").alias("_pos"),
        F.lit(DETECTOR_PERIOD_S).alias("_freq"), F.lit("detectors.out.xml").alias("_file"),
    )
    parts = []
    for df, folder, root, row in ((weights, "edge_weights", "edgedata", "edge"), (trips, "trips", "routes", "trip"),
                                  (dets, "detectors", "additional", "e1Detector")):
        df = df.persist()
        _write_xml(df, f"{path}/{folder}", root, row)
        parts.append(df.groupBy("sim_id").count().withColumn("file", F.lit(folder)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.col("sim_id").cast("string"), "file", F.col("count").alias("rows"))
