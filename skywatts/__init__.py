"""Solar telemetry and sky analytics on Spark.

The package turns raw meter documents into a five-minute production grid,
aligns it with Sun and Moon positions per site, fills in missing Moon
positions, exports time ranges, and tests whether night-time output varies
with the Moon.  Every operator is a function from DataFrames to DataFrames
(or Columns), so each one composes with the rest and runs unchanged on one
site or many.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
