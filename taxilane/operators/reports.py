"""Aggregate reports over the rides table.

Every profile is a single ``groupBy().agg()``: one scan and one shuffle of
partial aggregates per report, whatever the number of measures. Partial
(map-side) aggregation also absorbs hot keys such as a placeholder licence
holding a large share of all rides. Top-k reports use a ranking window that
Spark limits per partition before the shuffle, so only k rows per metric and
partition travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilane.functions.features import bin_index, hour_of_week

PROFILE_COLUMNS = [
    "avg_tip_amount", "avg_trip_time_in_secs", "avg_trip_distance_km", "avg_taxi_revenue",
    "count", "sum_trip_time_in_secs", "sum_trip_distance_km", "sum_taxi_revenue", "sum_passengers",
]


def _profile_aggs(with_passengers: bool, prefix: str = "") -> list[Column]:
    aggs = [
        F.avg(f"{prefix}tip_amount").alias("avg_tip_amount"),
        F.avg(f"{prefix}trip_time_in_secs").alias("avg_trip_time_in_secs"),
        F.avg(f"{prefix}trip_distance_km").alias("avg_trip_distance_km"),
        F.avg(f"{prefix}taxi_revenue").alias("avg_taxi_revenue"),
        F.count(F.lit(1)).alias("count"),
        F.sum(f"{prefix}trip_time_in_secs").alias("sum_trip_time_in_secs"),
        F.sum(f"{prefix}trip_distance_km").alias("sum_trip_distance_km"),
        F.sum(f"{prefix}taxi_revenue").alias("sum_taxi_revenue"),
    ]
    if with_passengers:
        aggs.append(F.sum(f"{prefix}passenger_count").alias("sum_passengers"))
    return aggs


def ride_profile(rides: DataFrame, keys: dict[str, Column] | list[str],
                 with_passengers: bool = True) -> DataFrame:
    """Means and totals per key; rides with a NULL key part are left out.

    ``keys`` is a list of column names or a mapping of output names to
    expressions (for derived keys such as bins or calendar parts).
    """
    named = {k: F.col(k) for k in keys} if isinstance(keys, list) else dict(keys)
    keyed = rides.select(*[v.alias(k) for k, v in named.items()], "tip_amount", "trip_time_in_secs",
                         "trip_distance_km", "taxi_revenue", "passenger_count")
    for k in named:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*named).agg(*_profile_aggs(with_passengers))


def ride_profiles(rides: DataFrame, profiles: dict[str, dict[str, Column]]) -> DataFrame:
    """Several profiles in one pass: the rows of each, with its name as ``profile`` and null in the keys of the others.

    ``profiles`` maps names to keys as for :func:`ride_profile`; keys of one name must mean the same. Meant for keys of
    few values. Unlike there, rides with a null key part form a group.
    """
    keys = {name: column for named in profiles.values() for name, column in named.items()}
    keyed = rides.select(*[column.alias(name) for name, column in keys.items()],
                         *[F.col(c).alias(f"of_{c}") for c in ("tip_amount", "trip_time_in_secs", "trip_distance_km", "taxi_revenue", "passenger_count")])
    grouped = keyed.groupingSets([[F.col(k) for k in named] for named in profiles.values()], *keys)
    # Bits of the keys that a row is not grouped by, the first key highest.
    missing = {name: sum(1 << i for i, key in enumerate(reversed(keys)) if key not in named) for name, named in profiles.items()}
    number = F.create_map(*[F.lit(x) for name, bits in missing.items() for x in (bits, name)])
    rows = grouped.agg(F.grouping_id().alias("set"), *_profile_aggs(True, "of_"))
    return rows.withColumn("profile", number[F.col("set").cast("int")]).drop("set")


def stats_by_rate_code(rides: DataFrame) -> DataFrame:
    """Rides per rate code (a NULL code would form its own group)."""
    return rides.groupBy("rate_code").agg(F.count(F.lit(1)).alias("count"))


def stats_by_payment_type(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, ["payment_type"])


def stats_by_pickup_borough(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, ["pickup_borough"])


def stats_by_dropoff_borough(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, ["dropoff_borough"])


def stats_by_borough_pair(rides: DataFrame) -> DataFrame:
    """Origin-destination matrix (no passenger total)."""
    return ride_profile(rides, ["pickup_borough", "dropoff_borough"], with_passengers=False)


def stats_by_day_of_year(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, {"day_year": F.dayofyear("pickup_datetime")})


def stats_by_day_of_week(rides: DataFrame) -> DataFrame:
    """Sunday = 1 through Saturday = 7."""
    return ride_profile(rides, {"day_week": F.dayofweek("pickup_datetime")})


def stats_by_month(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, {"month": F.month("pickup_datetime")})


def stats_by_hour(rides: DataFrame) -> DataFrame:
    return ride_profile(rides, {"hour": F.hour("pickup_datetime")})


def stats_by_distance_bin(rides: DataFrame, width_km: float = 1.0) -> DataFrame:
    return ride_profile(rides, {"distance_bin": bin_index("trip_distance_km", width_km)})


def stats_by_speed_bin(rides: DataFrame, width_kmh: float = 5.0) -> DataFrame:
    return ride_profile(rides, {"speed_class": bin_index("average_speed_kmh", width_kmh)})


def stats_by_duration_bin(rides: DataFrame, width_secs: float = 30.0) -> DataFrame:
    return ride_profile(rides, {"duration_class": bin_index("trip_time_in_secs", width_secs)})


def stats_by_revenue_bin(rides: DataFrame, width_dollars: float = 5.0) -> DataFrame:
    return ride_profile(rides, {"revenue_bin": bin_index("taxi_revenue", width_dollars)})


def _entity_totals(rides: DataFrame, key: str) -> DataFrame:
    return (rides.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("passenger_count").alias("total_passengers"),
        F.sum("trip_distance_km").alias("total_distance_km"),
        F.sum("taxi_revenue").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("fare_amount").alias("total_fares"),
        F.sum("trip_time_in_secs").alias("total_duration"),
        F.avg("average_speed_kmh").alias("global_average_speed_kmh")))


def driver_totals(rides: DataFrame) -> DataFrame:
    """Totals per driver licence plus revenue per second and per km on rides."""
    return (_entity_totals(rides, "hack_license")
            .withColumn("time_efficiency", F.try_divide("total_revenue", "total_duration"))
            .withColumn("distance_efficiency", F.try_divide("total_revenue", "total_distance_km")))


def medallion_totals(rides: DataFrame) -> DataFrame:
    """Totals per vehicle medallion."""
    return _entity_totals(rides, "medallion")


DRIVER_METRICS = ["total_revenue", "total_tips", "total_distance_km", "count",
                  "total_duration", "time_efficiency", "distance_efficiency"]


def top_by_metrics(totals: DataFrame, key: str, metrics: list[str], k: int = 100) -> DataFrame:
    """The k leading entities per metric, ranked by value descending, key ascending.

    The metrics are unpivoted and ranked in one window; Spark inserts a
    per-partition group limit before the shuffle, so each metric moves at most
    k rows per partition instead of every entity.
    """
    stacked = ", ".join(f"'{m}', cast(`{m}` as double)" for m in metrics)
    long = (totals.select(key, F.expr(f"stack({len(metrics)}, {stacked}) as (metric, value)"))
            .where(F.col("value").isNotNull()))
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col(key).asc())
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("metric", "rank", key, "value"))


def top_drivers(totals: DataFrame, k: int = 100) -> DataFrame:
    return top_by_metrics(totals, "hack_license", DRIVER_METRICS, k)


def top_medallions(totals: DataFrame, k: int = 100) -> DataFrame:
    """Vehicles ranked by distance covered; a global top-k (partial per partition)."""
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("total_distance_km").desc(), F.col("medallion").asc())
    first = totals.where("total_distance_km is not null").orderBy(F.desc("total_distance_km"), "medallion").limit(k)
    return first.select(F.row_number().over(w).alias("rank"), "medallion", "total_distance_km", "count")


def longest_duration_bins(duration_profile: DataFrame, n: int = 5) -> DataFrame:
    """The n highest duration classes with their profiles."""
    return duration_profile.orderBy(F.col("duration_class").desc()).limit(n)


def dataset_counts(rides: DataFrame) -> DataFrame:
    """Rides and distinct drivers."""
    return rides.agg(F.count(F.lit(1)).alias("rides"),
                     F.count_distinct("hack_license").alias("drivers"))


def approx_dataset_counts(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rides exactly and distinct drivers by HyperLogLog++ (relative std. error ``rsd``)."""
    return rides.agg(F.count(F.lit(1)).alias("rides"),
                     F.approx_count_distinct("hack_license", rsd).alias("drivers"))


def pickup_share(pickup_profile: DataFrame) -> DataFrame:
    """Each pickup borough's share of the rides, in percent.

    The total is a scalar subquery over the (small) borough report, so no
    all-rows window or cross join is needed.
    """
    total = pickup_profile.agg(F.sum("count")).scalar()
    return pickup_profile.select("pickup_borough", "count",
                                 (F.lit(100.0) * F.col("count") / total).alias("percent"))


def fare_histogram(rides: DataFrame, width: float = 5.0, min_bin: int = 10, rate_code: int = 1) -> DataFrame:
    """Ride counts per fare bin at one rate, keeping bins above ``min_bin``."""
    binned = rides.where(F.col("rate_code") == rate_code).select(
        bin_index("fare_amount", width).alias("fare_bin"))
    return (binned.where(F.col("fare_bin") > min_bin).groupBy("fare_bin")
            .agg(F.count(F.lit(1)).alias("count")))


def modelled_rate_codes(rides: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Rate codes that get a fare model."""
    return rides.select("rate_code").where(F.col("rate_code").between(low, high)).distinct()


def grid_cell(point: str, cell_degrees: float) -> tuple[Column, Column]:
    """``cell_x`` and ``cell_y`` of the ``pickup`` or ``dropoff`` point on a grid of this cell size."""
    size = F.lit(float(cell_degrees))
    return (F.floor(F.col(f"{point}_longitude") / size).alias("cell_x"), F.floor(F.col(f"{point}_latitude") / size).alias("cell_y"))


def speed_by_borough_and_week_hour(rides: DataFrame) -> DataFrame:
    """Rides and the mean of their average speeds per pickup borough and hour of the week."""
    return rides.groupBy("pickup_borough", hour_of_week("pickup_datetime").alias("pickup_week_hour")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("average_speed_kmh").alias("avg_speed_kmh"))


def pickup_density_grid(rides: DataFrame, cell_degrees: float = 0.001) -> DataFrame:
    """Pickups per longitude-latitude cell, the data behind a heat map."""
    cells = rides.select(*grid_cell("pickup", cell_degrees))
    return (cells.where(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull())
            .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("count")))
