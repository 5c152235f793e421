"""smogmap: traffic, emission and air-quality analytics on Spark DataFrames.

The package turns raw counter passages, air-sensor documents, weather station
products and traffic-simulator output into counts, emission grids, air-quality
index scores, feature tables and pollutant predictions.  Every operator is a
function from DataFrames to a DataFrame; scenario ids, box ids and sensor ids
are ordinary columns, so one job handles all of them at once.
"""

__all__ = ["session", "schemas"]
