"""ashmap: Spark-native analytics for geolocated fire detections and incident reports.

The package loads satellite fire detections and geocoded incident reports, matches them in
space and time, enriches and labels detections, cuts them into replay windows (batch or
streaming), trains and applies a kernel classifier, and plans map tiles. Every operator is a
function from DataFrames to DataFrames built from Spark SQL expressions.
"""

__version__ = "0.1.0"
