"""Find driver licences in use on several taxis at the same time.

A licence's rides become changes of state at instants: a taxi comes into use or falls out of it. Running totals of the changes say
how many taxis are in use after each instant. A licence that many drivers share can hold a large share of all rides, so the totals
run over slices of about equal size and are carried on from one slice to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilane.operators.layout import enough_partitions
from taxilane.operators.timelines import DRIVER, carried_on
from taxilane.session import stored

ORIGIN = "timestamp_ntz'2000-01-01 00:00:00'"


def _running_total(changes: DataFrame, keys: list[str], slices: int | None) -> DataFrame:
    """Sum ``change`` per key and instant ``at``, drop instants without any and add the ``total`` after each."""
    count = [] if slices is None else [slices]
    net = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change <> 0")
    sliced = stored(net.repartitionByRange(*count, *keys, "at").withColumn("slice", F.spark_partition_id()), "use-slices")
    before = carried_on(sliced.groupBy(*keys, "slice").agg(F.sum("change").alias("before")), keys, "before", F.sum)
    here = F.sum("change").over(Window.partitionBy(*keys, "slice").orderBy("at"))
    return sliced.join(before, [*keys, "slice"], "left").withColumn("total", F.coalesce("before", F.lit(0)) + here).drop("before", "slice")


def _reaches(least: int) -> Column:
    """1 where the total rises to ``least`` or more, -1 where it falls below, else 0."""
    return (F.col("total") >= least).cast("long") - (F.col("total") - F.col("change") >= least).cast("long")


def licence_use(rides: DataFrame, slices: int | None = None) -> DataFrame:
    """Per licence: rides, distinct taxis, the most taxis in use at one instant and since when, and the seconds with two or more.

    A ride runs from its pickup up to, but not including, its drop-off; a ride without a later drop-off never runs. Rides that
    overlap on one taxi count as one use of it. ``peak_taxis`` is 0 and ``peak_start`` null for a licence whose rides never run.
    """
    running = rides.where("dropoff_datetime > pickup_datetime").select(DRIVER, "medallion", F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))))
    taxis = _running_total(running, [DRIVER, "medallion"], slices).select(DRIVER, "at", _reaches(1).alias("change"))
    in_use = _running_total(taxis, [DRIVER], slices)
    # A shared time lasts from where the total reaches two to where it falls below: the sum of its ends less that of its starts.
    seconds = -_reaches(2) * F.timestamp_diff("SECOND", F.expr(ORIGIN), F.col("at"))
    peaks = in_use.groupBy(DRIVER).agg(F.max("total").alias("peak_taxis"), F.min_by("at", F.struct(-F.col("total"), "at")).alias("peak_start"),
                                       F.sum(seconds).alias("shared_seconds"))
    counts = rides.groupBy(DRIVER, "medallion").agg(F.count("*").alias("rides")).groupBy(DRIVER).agg(
        F.sum("rides").alias("rides"), F.count("medallion").alias("taxis"))
    return counts.join(peaks, DRIVER, "left").select(
        DRIVER, "rides", "taxis", F.coalesce("peak_taxis", F.lit(0)).cast("long").alias("peak_taxis"), "peak_start",
        F.coalesce("shared_seconds", F.lit(0)).cast("long").alias("shared_seconds"))


def write_shared_licences(rides: DataFrame, out_path: str) -> DataFrame:
    """Write the use of every licence to ``licences`` and all rides of licences with a peak of two or more taxis to ``rides``.

    Both replace an earlier run's. Returns the use of every licence.
    """
    with enough_partitions(rides) as slices:
        licence_use(rides, slices).write.mode("overwrite").parquet(f"{out_path}/licences")
        use = rides.sparkSession.read.parquet(f"{out_path}/licences")
        # Stored on their own, few enough shared licences are broadcast, so that no task gets all rides of one.
        shared = stored(use.where("peak_taxis >= 2").select(DRIVER), "shared-licences")
        rides.join(shared, DRIVER, "left_semi").write.mode("overwrite").parquet(f"{out_path}/rides")
    return use
