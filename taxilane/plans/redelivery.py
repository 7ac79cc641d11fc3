"""Repair stored rides when one month's fare file is delivered again.

The rides are stored in a partition per fare file. A new delivery of a file replaces that partition alone. Its rides are written
beside the table first and take the old ones' place when all of them are there, so a run that stops on the way leaves the
table as it was, or at worst without this one file's rides; running it again completes it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.functions.parsing import parse_timestamp
from taxilane.operators.ingest import ingest
from taxilane.operators.zones import ZoneIndex
from taxilane.session import stored

FILE = "fare_file"


def write_rides_by_file(trips: DataFrame, fares: DataFrame, index: ZoneIndex, out_path: str) -> None:
    """Ingest raw trips and fares into a table with a partition per fare file, failing if it exists."""
    rides = ingest(trips, fares, index, origins=True).drop("trip_file")
    rides.repartition(FILE, F.month("pickup_datetime"), F.dayofmonth("pickup_datetime")).write.mode("errorifexists").partitionBy(FILE).parquet(out_path)


def redeliver_fares(spark: SparkSession, rides_path: str, trips: DataFrame, fares: DataFrame, index: ZoneIndex, file: str) -> None:
    """Replace the rides of the fare file named ``file`` by those that ``fares``, its new rows, give.

    ``trips`` holds the raw trips of all months, since a late trip may lie in another month's file; only those within the
    times of the new fares are read. Delivering the same rows once more changes nothing.
    """
    known = fares.where(parse_timestamp("pickup_datetime").isNotNull())
    first, last = known.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
    # Well-formed times ascend as text, which lets the scan skip the other months.
    near = trips.where(F.col("pickup_datetime").between(F.lit(first), F.lit(last)))
    rides = stored(ingest(near, fares.withColumn("source_file", F.lit(file)), index, origins=True).drop("trip_file"), "redelivered-rides")
    if rides.isEmpty():
        _clear(spark, rides_path, file)
    else:
        rides.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE).parquet(rides_path)


def _clear(spark: SparkSession, rides_path: str, file: str) -> None:
    """Leave the partition of a file without rides; only partitions with new rows are replaced otherwise."""
    old = spark.read.parquet(rides_path).where(F.col(FILE) == file)
    some = old.select("_metadata.file_path").first()
    if some:
        stored(old.drop(FILE).limit(0), "no-rides").write.mode("overwrite").parquet(unquote(some[0]).rpartition("/")[0])


def file_totals(rides: DataFrame) -> DataFrame:
    """Rides and revenue per fare file; sums are exact, so an unchanged file always shows the same."""
    return rides.groupBy(FILE).agg(F.count("*").alias("rides"), F.sum(F.col("taxi_revenue").cast("decimal(28,8)")).cast("double").alias("revenue"))
