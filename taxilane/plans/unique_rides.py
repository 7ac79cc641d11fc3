"""Ingest every ride once, however often its files were delivered.

Rows that are equal in all parsed columns are one version of a trip or fare. A ride key with several versions on either side is in
conflict, since nothing tells which of them is true: it gives no ride, and its versions are kept for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilane.operators.ingest import RIDE_KEY, parse_fares, parse_trips, rides_of_pairs
from taxilane.operators.layout import enough_partitions, spread
from taxilane.operators.zones import ZoneIndex
from taxilane.session import stored


def _versions(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Distinct trips and fares of the keys in ``conflict``, and the one trip of every other key beside its one fare.

    ``trip`` and ``fare`` hold the columns besides the ride key. One shuffle by key finds versions and conflicts and pairs the rest.
    """
    trips, fares = (side.select(*RIDE_KEY, F.struct(*[c for c in side.columns if c not in RIDE_KEY]).alias(name))
                    for side, name in ((trips, "trip"), (fares, "fare")))
    complete = trips.unionByName(fares, allowMissingColumns=True).where(" and ".join(f"{k} is not null" for k in RIDE_KEY))
    key = Window.partitionBy(*RIDE_KEY)
    counted = complete.repartition(*RIDE_KEY).distinct().withColumns({
        "trips": F.count("trip").over(key), "fares": F.count("fare").over(key), "its_fare": F.first("fare", ignorenulls=True).over(key)})
    judged = counted.withColumn("conflict", (F.col("trips") > 1) | (F.col("fares") > 1))
    return stored(judged.where("conflict or (trip is not null and fares = 1)").select(
        *RIDE_KEY, "trip", F.when(F.col("conflict"), F.col("fare")).otherwise(F.col("its_fare")).alias("fare"), "conflict"), "ride-versions")


def write_unique_rides(trip_text: DataFrame, fare_text: DataFrame, index: ZoneIndex, out_path: str) -> DataFrame:
    """Write unique clean rides to ``rides``, and all versions of keys in conflict to ``conflicting_trips`` and ``conflicting_fares``.

    A key in conflict on one side alone keeps its rows of the other side too, so that a reviewer can complete the ride.
    Earlier runs' datasets are replaced. Returns the rides.
    """
    with enough_partitions(trip_text, fare_text):
        versions = _versions(parse_trips(spread(trip_text)), parse_fares(spread(fare_text)))
    for side in ("trip", "fare"):
        versions.where(f"conflict and {side} is not null").select(*RIDE_KEY, f"{side}.*").write.mode("overwrite").parquet(
            f"{out_path}/conflicting_{side}s")
    pairs = versions.where("not conflict").select(*RIDE_KEY, "trip.*", "fare.*")
    rides_of_pairs(pairs, index).write.mode("overwrite").parquet(f"{out_path}/rides")
    return trip_text.sparkSession.read.parquet(f"{out_path}/rides")
