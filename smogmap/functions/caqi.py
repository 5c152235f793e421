"""Common Air Quality Index sub-indices and the overall index.

The piecewise-linear breakpoints below are the index grid for nitrogen
oxides, particulate matter and carbon monoxide.  They are applied to summed
emission mass, so the score is a relative ranking of cells, not a
concentration-based index.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nox_index(v: Column) -> Column:
    """v/2 below 100, v/8 + 50 above 200, v/4 + 25 in between."""
    return F.when(v < 100, v / 2).when(v > 200, v / 8 + 50).otherwise(v / 4 + 25)


def pm_index(v: Column) -> Column:
    """v below 50, 5v/18 + 50 above 90, 5v/8 + 18.75 in between."""
    return F.when(v < 50, v).when(v > 90, v * 5 / 18 + 50).otherwise(v * 5 / 8 + 18.75)


def co_index(v: Column) -> Column:
    """v/200 below 5000, v/400 + 50 above 10000, v/100 - 25 in between."""
    return F.when(v < 5000, v / 200).when(v > 10000, v / 400 + 50).otherwise(v / 100 - 25)


def with_caqi(df, nox="nox", pmx="pmx", co="co"):
    """Add nox_index, pm_index, co_index and caqi (their maximum, uncapped)."""
    return (
        df.withColumn("nox_index", nox_index(F.col(nox)))
        .withColumn("pm_index", pm_index(F.col(pmx)))
        .withColumn("co_index", co_index(F.col(co)))
        .withColumn("caqi", F.greatest("nox_index", "pm_index", "co_index"))
    )
