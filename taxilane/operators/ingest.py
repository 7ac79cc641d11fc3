"""The ingest: parse, enrich, tag zones, join trips with fares, clean.

Each step is a DataFrame -> DataFrame function, so the whole ingest is one
logical plan. Cleaning rules that need only trip columns run before the zone
lookups, so the trips that they reject are neither looked up nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilane.functions import features as X
from taxilane.functions.parsing import parse_double, parse_int, parse_timestamp
from taxilane.operators.layout import fence
from taxilane.operators.zones import ZoneIndex, attach_entries, first_holding_label

RIDE_KEY = ["medallion", "hack_license", "pickup_datetime"]

TRIP_INT_COLUMNS = ["rate_code", "passenger_count", "trip_time_in_secs"]
TRIP_DOUBLE_COLUMNS = ["trip_distance", "pickup_longitude", "pickup_latitude",
                       "dropoff_longitude", "dropoff_latitude"]
TRIP_TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
FARE_DOUBLE_COLUMNS = ["fare_amount", "surcharge", "mta_tax", "tip_amount",
                       "tolls_amount", "total_amount"]

PARSED_TRIP_COLUMNS = [
    "medallion", "hack_license", "pickup_datetime", "rate_code", "store_and_fwd_flag",
    "dropoff_datetime", "passenger_count", "trip_time_in_secs", "trip_distance",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
PARSED_FARE_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "pickup_datetime", "payment_type",
    *FARE_DOUBLE_COLUMNS, "taxi_revenue",
]
ENRICHED_TRIP_COLUMNS = [
    "medallion", "hack_license", "pickup_datetime", "trip_time_in_secs", "trip_distance",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "trip_distance_km", "average_speed_kmh", "great_circle_distance_km",
    "pickup_borough", "dropoff_borough",
]
RIDE_COLUMNS = [
    "medallion", "hack_license", "pickup_datetime", "rate_code", "store_and_fwd_flag",
    "dropoff_datetime", "passenger_count", "trip_time_in_secs", "trip_distance",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "trip_distance_km", "average_speed_kmh", "pickup_borough", "dropoff_borough",
    "great_circle_distance_km", "vendor_id", "payment_type", "fare_amount", "surcharge",
    "mta_tax", "tip_amount", "tolls_amount", "total_amount", "taxi_revenue",
]

# Rate codes and thresholds of the eight cleaning rules.
NEGOTIATED_RATE = 5
STANDARD_RATE = 1
MAX_SPEED_KMH = 120
MIN_SPEED_KMH = 1
MAX_TRIP_SECONDS = 24 * 60 * 60
GPS_TOLERANCE_KM = 0.5
OUTSIDE_ZONES = "NA"


def parse_trips(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed trip columns; ``vendor_id`` and ``source_file`` dropped, repeats kept.

    Only ``columns`` are read and parsed, if given.
    """
    cols = []
    for c in columns or PARSED_TRIP_COLUMNS:
        if c in TRIP_INT_COLUMNS:
            cols.append(parse_int(c).alias(c))
        elif c in TRIP_DOUBLE_COLUMNS:
            cols.append(parse_double(c).alias(c))
        elif c in TRIP_TIME_COLUMNS:
            cols.append(parse_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return fence(raw.select(*cols))


def parse_ride_keys(raw: DataFrame) -> DataFrame:
    """The key columns alone of raw trips or fares, parsed."""
    return fence(raw.select("medallion", "hack_license", parse_timestamp("pickup_datetime").alias("pickup_datetime")))


def parse_fares(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fare columns plus ``taxi_revenue``; of the others only those in ``keep`` stay, as they are."""
    typed = raw.select(
        "medallion", "hack_license", "vendor_id", parse_timestamp("pickup_datetime").alias("pickup_datetime"),
        "payment_type", *[parse_double(c).alias(c) for c in FARE_DOUBLE_COLUMNS], *keep)
    return fence(typed.withColumn("taxi_revenue", X.taxi_revenue("fare_amount", "tip_amount")))


def add_trip_measures(trips: DataFrame) -> DataFrame:
    """Metric distance, average speed and the straight-line distance of each trip."""
    return (trips
            .withColumn("trip_distance_km", X.miles_to_km("trip_distance"))
            .withColumn("average_speed_kmh", X.average_speed_kmh("trip_distance_km", "trip_time_in_secs"))
            .withColumn("great_circle_distance_km", X.great_circle_km(
                "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")))


def assign_zones(trips: DataFrame, index: ZoneIndex, pickup_out: str = "pickup_borough",
                 dropoff_out: str = "dropoff_borough") -> DataFrame:
    """Tag pickup and drop-off points with the first zone in claim order holding them.

    A point no zone holds gets ``'NA'``; a point with a NULL coordinate gets NULL.
    """
    with_pick = attach_entries(trips, index, "pickup_longitude", "pickup_latitude", "_pick_entries")
    with_both = attach_entries(with_pick, index, "dropoff_longitude", "dropoff_latitude", "_drop_entries")
    return fence(with_both
            .withColumn(pickup_out, first_holding_label(
                F.col("_pick_entries"), F.col("pickup_longitude"), F.col("pickup_latitude"), OUTSIDE_ZONES))
            .withColumn(dropoff_out, first_holding_label(
                F.col("_drop_entries"), F.col("dropoff_longitude"), F.col("dropoff_latitude"), OUTSIDE_ZONES))
            .drop("_pick_entries", "_drop_entries"))


def enrich_trips(trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Parsed trips with distances, speed and boroughs (all parsed columns kept)."""
    return assign_zones(add_trip_measures(trips), index)


def join_trips_fares(trips: DataFrame, fares: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner equi-join on the ride key in the 27-column ride layout.

    Repeated keys multiply and NULL key parts never match. The trip's
    ``vendor_id`` was dropped at parsing; the fare's is kept. Columns in ``keep`` follow.
    """
    return trips.join(fares, RIDE_KEY, "inner").select(*RIDE_COLUMNS, *keep)


def cleaning_rules() -> list[tuple[str, Column]]:
    """The eight rules a clean ride passes, by name. A NULL comparison fails."""
    c = F.col
    return [
        ("negotiated_rate", c("rate_code") != NEGOTIATED_RATE),
        ("max_speed", c("average_speed_kmh") < MAX_SPEED_KMH),
        ("inside_zones", (c("pickup_borough") != OUTSIDE_ZONES) & (c("dropoff_borough") != OUTSIDE_ZONES)),
        ("gps_consistency", (c("rate_code") != STANDARD_RATE)
         | (c("great_circle_distance_km") < c("trip_distance_km") + GPS_TOLERANCE_KM)),
        ("has_passengers", c("passenger_count") > 0),
        ("positive_fare", c("fare_amount") > 0),
        ("max_duration", c("trip_time_in_secs") < MAX_TRIP_SECONDS),
        ("min_speed", c("average_speed_kmh") > MIN_SPEED_KMH),
    ]


#: Rules that need only columns of the trip.
TRIP_RULES = {"negotiated_rate", "max_speed", "gps_consistency", "has_passengers", "max_duration", "min_speed"}


def passes(rule: Column) -> Column:
    """True only when the rule holds; NULL counts as a failure."""
    return F.coalesce(rule, F.lit(False))


def clean_rides(rides: DataFrame) -> DataFrame:
    """Keep rides passing all eight rules."""
    out = rides
    for _, rule in cleaning_rules():
        out = out.where(rule)
    return out


def ingest(trip_text: DataFrame, fare_text: DataFrame, index: ZoneIndex, clean: bool = True, origins: bool = False) -> DataFrame:
    """The whole ingest from raw text rows to the 27-column rides table.

    With ``origins``, ``trip_file`` and ``fare_file`` say which files a ride's rows came from.
    """
    keep = ("trip_file", "fare_file") if origins else ()
    if origins:
        trip_text = trip_text.withColumnRenamed("source_file", "trip_file")
        fare_text = fare_text.withColumnRenamed("source_file", "fare_file")
    return rides_of(parse_trips(trip_text, [*PARSED_TRIP_COLUMNS, *keep[:1]]), parse_fares(fare_text, keep[1:]), index, clean, keep)


def rides_of(trips: DataFrame, fares: DataFrame, index: ZoneIndex, clean: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rides table of parsed trips and fares. Columns in ``keep`` follow."""
    rides = join_trips_fares(_placed_trips(trips, index, clean), fares, keep)
    return clean_rides(rides) if clean else rides


def rides_of_pairs(pairs: DataFrame, index: ZoneIndex) -> DataFrame:
    """The clean rides of parsed trips that already have their fare's columns beside them."""
    return clean_rides(_placed_trips(pairs, index, clean=True).select(*RIDE_COLUMNS))


def _placed_trips(trips: DataFrame, index: ZoneIndex, clean: bool) -> DataFrame:
    """Trips with measures and zones; with ``clean`` only those that pass the rules about trips."""
    trips = add_trip_measures(trips)
    if clean:
        for name, rule in cleaning_rules():
            if name in TRIP_RULES:
                trips = trips.where(rule)
    return assign_zones(trips, index)


def cleaning_rule_failures(rides: DataFrame) -> DataFrame:
    """Rides failing each rule (a ride may fail several) and the rides kept, in one pass."""
    rules = cleaning_rules()
    aggs = [F.count_if(~passes(rule)).alias(name) for name, rule in rules]
    all_pass = F.lit(True)
    for _, rule in rules:
        all_pass = all_pass & passes(rule)
    aggs.append(F.count_if(all_pass).alias("kept"))
    names = [n for n, _ in rules] + ["kept"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return rides.agg(*aggs).select(F.expr(f"stack({len(names)}, {stacked}) as (rule, rides)"))


def parse_failures(trip_text: DataFrame, fare_text: DataFrame) -> DataFrame:
    """Per parsed column: raw values present and how many of them fail to parse."""
    def report(raw: DataFrame, table: str, parsers: list[tuple[str, Column]]) -> DataFrame:
        aggs = []
        for name, parsed in parsers:
            aggs.append(F.count(name).alias(f"{name}__raw"))
            aggs.append(F.count_if(F.col(name).isNotNull() & parsed.isNull()).alias(f"{name}__bad"))
        stacked = ", ".join(f"'{n}', `{n}__raw`, `{n}__bad`" for n, _ in parsers)
        return (raw.agg(*aggs)
                .select(F.expr(f"stack({len(parsers)}, {stacked}) as (column_name, raw_values, failures)"))
                .select(F.lit(table).alias("table_name"), "column_name", "raw_values", "failures"))

    trip_parsers = []
    for c in PARSED_TRIP_COLUMNS:
        if c in TRIP_INT_COLUMNS:
            trip_parsers.append((c, parse_int(c)))
        elif c in TRIP_DOUBLE_COLUMNS:
            trip_parsers.append((c, parse_double(c)))
        elif c in TRIP_TIME_COLUMNS:
            trip_parsers.append((c, parse_timestamp(c)))
    fare_parsers = [("pickup_datetime", parse_timestamp("pickup_datetime"))] + \
        [(c, parse_double(c)) for c in FARE_DOUBLE_COLUMNS]
    return report(trip_text, "trip_records", trip_parsers).unionByName(
        report(fare_text, "fare_records", fare_parsers))


def _key_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*RIDE_KEY).agg(F.count(F.lit(1)).alias(name))


def unmatched_ride_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Ride keys found on one side only, with their row counts on that side.

    Both sides are pre-aggregated by key before the full outer join, so a key
    repeated many times costs one row in the shuffle. NULL key parts never
    match, so such keys are always listed (grouped together per side).
    """
    t = _key_counts(trips, "trip_rows").select(*[F.col(k).alias("t_" + k) for k in RIDE_KEY], "trip_rows")
    f = _key_counts(fares, "fare_rows").select(*[F.col(k).alias("f_" + k) for k in RIDE_KEY], "fare_rows")
    cond = None
    for k in RIDE_KEY:
        c = F.col("t_" + k) == F.col("f_" + k)
        cond = c if cond is None else cond & c
    j = t.join(f, cond, "full_outer")
    side = F.when(F.col("fare_rows").isNull(), F.lit("trip")).when(F.col("trip_rows").isNull(), F.lit("fare"))
    one_sided = j.select(side.alias("side"), *[F.when(side == "trip", F.col("t_" + k)).otherwise(F.col("f_" + k))
                                               .alias(k) for k in RIDE_KEY],
                         F.coalesce("trip_rows", "fare_rows").alias("rows"))
    return one_sided.where(F.col("side").isNotNull())


def duplicate_ride_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Complete ride keys repeated on either side, and the joined rows each yields."""
    complete = [F.col(k).isNotNull() for k in RIDE_KEY]
    cond = complete[0] & complete[1] & complete[2]
    t = _key_counts(trips.where(cond), "trip_rows")
    f = _key_counts(fares.where(cond), "fare_rows")
    j = t.join(f, RIDE_KEY, "full_outer").select(
        *RIDE_KEY, F.coalesce("trip_rows", F.lit(0)).alias("trip_rows"),
        F.coalesce("fare_rows", F.lit(0)).alias("fare_rows"))
    return (j.where((F.col("trip_rows") > 1) | (F.col("fare_rows") > 1))
            .withColumn("joined_rows", F.col("trip_rows") * F.col("fare_rows")))
