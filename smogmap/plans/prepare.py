"""Scenario preparation: every step a simulation request needs before the simulator runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogmap.operators import network as net
from smogmap.operators import scenario as sc
from smogmap.operators import traffic as tr
from smogmap.sources import passages as pas
from smogmap.sources.tables import Tables


@dataclass
class PreparedScenarios:
    demand: DataFrame
    keys: DataFrame
    problems: DataFrame
    weights: DataFrame
    detectors: DataFrame
    trips: DataFrame
    typed_trips: DataFrame


def prepare_scenarios(t: Tables, seed: int) -> PreparedScenarios:
    """Resolve demand and key, validate zones, weight edges, place detectors and
    generate typed trips for every scenario.

    ``typed_trips`` carries each trip with its scenario key, emission class
    and whether the scenario's zone weights passed validation.
    """
    stored = pas.stored_passages(t.passages)
    demand = tr.estimate_demand(t.scenarios, stored)
    keys = sc.scenario_keys(t.scenarios, demand)
    problems = net.validate_zones(t.scenarios, t.boxes, t.zones)
    weights = net.edge_weights(t.scenarios, t.boxes, t.zones)
    detectors = net.place_detectors(t.boxes, t.lanes).join(
        t.scenarios.select("sim_id", "box_id"), "box_id", "inner"
    )
    trips = sc.generate_trips(t.scenarios, demand, weights, seed)
    classes = sc.assign_emission_class(trips.select("sim_id", "vehicle_id"), t.scenarios, seed)
    invalid = problems.select("sim_id").distinct().withColumn("_bad", F.lit(True))
    typed = (
        trips.join(classes, ["sim_id", "vehicle_id"], "left")
        .join(keys.select("sim_id", "key"), "sim_id", "left")
        .join(invalid, "sim_id", "left")
        .select(
            "sim_id", "key", "vehicle_id", "depart", "from_edge", "to_edge", "eclass",
            F.col("_bad").isNull().alias("zones_valid"),
        )
    )
    return PreparedScenarios(demand, keys, problems, weights, detectors, trips, typed)
