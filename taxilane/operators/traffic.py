"""The speed of traffic around a pickup in the time just before it, without looking ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilane.operators.ingest import RIDE_KEY
from taxilane.operators.reports import grid_cell


def recent_traffic(rides: DataFrame, seconds: int = 3600, cell_degrees: float = 0.01) -> DataFrame:
    """Add to each ride the number and mean speed of rides from its grid cell that ended in the ``seconds`` before its pickup.

    A ride counts if its drop-off lies before this pickup by more than 0 and at most ``seconds``. Rides without a drop-off
    time, or with one before their own pickup, never count. Without any, the number is 0 and the speed null.

    Time is cut into spans of ``seconds``, so what a pickup looks back on lies in its own span or the one before. Endings are summed
    per second and copied into the span after theirs. A window then covers one cell and span, which holds at most a few
    rows per second however many rides there are.
    """
    placed = rides.select(*RIDE_KEY, "dropoff_datetime", "trip_time_in_secs", "average_speed_kmh", *grid_cell("pickup", cell_degrees))

    def second(time: str) -> Column:
        return F.timestamp_diff("SECOND", F.expr("timestamp_ntz'2000-01-01 00:00:00'"), F.col(time))

    pickups = placed.withColumn("second", second("pickup_datetime"))
    endings = (placed.where("dropoff_datetime >= pickup_datetime").groupBy("cell_x", "cell_y", second("dropoff_datetime").alias("second"))
               .agg(F.count("*").alias("n"), F.sum("average_speed_kmh").alias("speeds"), F.count("average_speed_kmh").alias("known")))
    span = F.floor(F.col("second") / seconds)
    copied = endings.withColumn("span", F.explode(F.array(span, span + 1)))
    asked = pickups.select("cell_x", "cell_y", "second").distinct().withColumn("span", span).withColumn("asked", F.lit(True))
    before = Window.partitionBy("cell_x", "cell_y", "span").orderBy("second").rangeBetween(-seconds, -1)
    recent = (copied.unionByName(asked, allowMissingColumns=True)
              .select("cell_x", "cell_y", "second", "asked", *[F.sum(c).over(before).alias(c) for c in ("n", "speeds", "known")])
              .where("asked and n > 0").drop("asked"))
    return pickups.join(recent, ["cell_x", "cell_y", "second"], "left").select(
        *RIDE_KEY, "trip_time_in_secs", F.coalesce("n", F.lit(0)).cast("long").alias("recent_rides"),
        (F.col("speeds") / F.nullif("known", F.lit(0))).alias("recent_speed_kmh"))
