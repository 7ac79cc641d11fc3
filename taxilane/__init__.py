"""taxilane: taxi ride analytics as composable Spark DataFrame operators.

The library ingests raw trip and fare records, tags every pickup and drop-off
with a zone by point-in-polygon, cleans the joined rides, and derives reports,
driver timelines, spatial joins and fare / trip-duration models from them.
Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole.
"""

__version__ = "0.1.0"
