"""Declared read schemas of the input tables.

Every reader passes one of these to ``spark.read.schema`` so that no scan
infers types and a changed file fails loudly instead of drifting.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


PASSAGES = _s(
    ("date", StringType()),
    ("time", StringType()),
    ("boxID", LongType()),
    ("entryVelocity", DoubleType()),
    ("averageVelocity", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

AIR_FEED = _s(
    ("doc_id", LongType()),
    ("measure_date", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

WX_TEMPERATURE = _s(
    ("STATIONS_ID", LongType()),
    ("MESS_DATUM", StringType()),
    ("QN_9", IntegerType()),
    ("TT_TU", DoubleType()),
    ("RF_TU", DoubleType()),
    ("eor", StringType()),
)

WX_PRESSURE = _s(
    ("STATIONS_ID", LongType()),
    ("MESS_DATUM", StringType()),
    ("QN_8", IntegerType()),
    ("P", DoubleType()),
    ("P0", DoubleType()),
    ("eor", StringType()),
)

WX_WIND = _s(
    ("STATIONS_ID", LongType()),
    ("MESS_DATUM", StringType()),
    ("QN_3", IntegerType()),
    ("F", DoubleType()),
    ("D", DoubleType()),
    ("eor", StringType()),
)

BOXES = _s(
    ("box_id", LongType()),
    ("district_id", LongType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("air_sensor_id", LongType()),
    ("station_id", LongType()),
    ("edges", ArrayType(StringType())),
    ("active", BooleanType()),
)

SCENARIOS = _s(
    ("sim_id", StringType()),
    ("box_id", LongType()),
    ("vehicle_number", LongType()),
    ("timesteps", IntegerType()),
    ("start_hour", StringType()),
    ("end_hour", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("vehicle_distribution", MapType(StringType(), DoubleType())),
    ("src_weights", MapType(StringType(), DoubleType())),
    ("dst_weights", MapType(StringType(), DoubleType())),
    ("requested_at", TimestampNTZType()),
    ("model", StringType()),
    ("output_keys", ArrayType(StringType())),
    ("input_keys", ArrayType(StringType())),
)

PREDICTION_REQUESTS = _s(
    ("request_id", LongType()),
    ("sim_id", StringType()),
    ("model", StringType()),
    ("output_keys", ArrayType(StringType())),
    ("input_keys", ArrayType(StringType())),
    ("requested_at", TimestampNTZType()),
)

VEHICLE_SAMPLE = _s(
    ("id", StringType()),
    ("eclass", StringType()),
    ("CO2", DoubleType()),
    ("CO", DoubleType()),
    ("HC", DoubleType()),
    ("NOx", DoubleType()),
    ("PMx", DoubleType()),
    ("fuel", DoubleType()),
    ("speed", DoubleType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
)

EMISSION_STEPS = _s(
    ("sim_id", StringType()),
    ("time", DoubleType()),
    ("vehicle", ArrayType(VEHICLE_SAMPLE)),
)

ROUTES = _s(
    ("sim_id", StringType()),
    ("vehicle_id", StringType()),
    ("depart", DoubleType()),
    ("type", StringType()),
    ("edges", StringType()),
)

DETECTOR_LOG = _s(
    ("sim_id", StringType()),
    ("detector_id", StringType()),
    ("time", DoubleType()),
    ("vehicle_id", StringType()),
)

ZONES = _s(
    ("zone_id", StringType()),
    ("district_id", LongType()),
    ("edges", StringType()),
)

LANES = _s(
    ("lane_id", StringType()),
    ("edge_id", StringType()),
    ("lane_index", IntegerType()),
    ("length", DoubleType()),
    ("speed", DoubleType()),
    ("shape", StringType()),
)

TABLES = {
    "passages": PASSAGES,
    "air_feed": AIR_FEED,
    "wx_temperature": WX_TEMPERATURE,
    "wx_pressure": WX_PRESSURE,
    "wx_wind": WX_WIND,
    "boxes": BOXES,
    "scenarios": SCENARIOS,
    "prediction_requests": PREDICTION_REQUESTS,
    "emission_steps": EMISSION_STEPS,
    "routes": ROUTES,
    "detector_log": DETECTOR_LOG,
    "zones": ZONES,
    "lanes": LANES,
}

# The JSON layout of one air-feed document.  Values are read as text and
# converted afterwards, so one odd point cannot turn a whole document into a
# parse failure.
AIR_POINT = _s(("time", StringType()), ("value", StringType()))
AIR_BODY = StructType(
    [
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("geometry", _s(("coordinates", ArrayType(DoubleType())))),
                        StructField(
                            "properties",
                            _s(
                                ("type", StringType()),
                                ("internal_id", StringType()),
                                ("name", StringType()),
                                ("AQI", StringType()),
                                ("timeValueSeries", MapType(StringType(), ArrayType(AIR_POINT))),
                            ),
                        ),
                    ]
                )
            ),
        ),
        StructField("_corrupt", StringType()),
    ]
)
