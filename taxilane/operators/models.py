"""Model inputs and the closed-form fare formula.

The fare formula per rate code is ordinary least squares of the fare on trip
seconds and kilometres. Its sufficient statistics (means and population
co-variances) are one partial aggregate per rate code, so fitting costs one
pass over the rides however many there are, and never gathers a group in one
task. Splits are a hash of the ride key, so they do not change with
partitioning, row order or the value being predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilane.functions.features import bin_index, cyclical, hour_of_week
from taxilane.operators.ingest import RIDE_KEY

FARE_TRAINING_COLUMNS = ["cost", "rate_code", "duration", "distance", "surcharge",
                         "total_amount", "tolls_amount", "tip_amount"]
CONGESTION_COLUMNS = [
    "trip_time_in_secs", "trip_distance_km", "average_speed_kmh", "pickup_borough", "dropoff_borough",
    "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "month",
    "pickup_week_hour", "speed_class", "sin_pickup_hour_week", "cos_pickup_hour_week",
]
CONGESTION_FEATURES = ["cos_pickup_hour_week", "sin_pickup_hour_week", "pickup_latitude",
                       "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "trip_distance_km"]
TEST_FRACTION = 0.3
# Relative size below which the 2x2 covariance determinant counts as singular.
SINGULAR_TOLERANCE = 1e-10
_HASH_BUCKETS = 1_000_000


def fare_training_set(rides: DataFrame, keep_key: bool = False) -> DataFrame:
    """The fare model's inputs, renamed; ``keep_key`` also keeps the ride key for splitting."""
    cols = [F.col("fare_amount").alias("cost"), "rate_code", F.col("trip_time_in_secs").alias("duration"),
            F.col("trip_distance_km").alias("distance"), "surcharge", "total_amount", "tolls_amount",
            "tip_amount"]
    return rides.select(*(RIDE_KEY if keep_key else []), *cols)


def assign_side(df: DataFrame, key: list[str] = RIDE_KEY, test_fraction: float = TEST_FRACTION,
                salt: str = "taxilane-split") -> DataFrame:
    """Add ``side`` = 'test' for about ``test_fraction`` of the rows, by a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.lit(salt), *[F.col(k) for k in key]), F.lit(_HASH_BUCKETS))
    return df.withColumn("side", F.when(bucket < F.lit(int(test_fraction * _HASH_BUCKETS)), "test")
                         .otherwise("train"))


def train_test_split(rides: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Fare training rows, each tagged 'train' or 'test'."""
    keyed = assign_side(fare_training_set(rides, keep_key=True), test_fraction=test_fraction)
    return keyed.select(*FARE_TRAINING_COLUMNS, "side")


def fit_fare_formulas(training: DataFrame, y: str = "cost", x1: str = "duration", x2: str = "distance",
                      group: str = "rate_code") -> DataFrame:
    """Least squares ``y = intercept + coeff_seconds * x1 + coeff_km * x2`` per group.

    Coefficients are NULL when the fit is not unique: fewer than three rows,
    or inputs constant or collinear.
    """
    rows = training.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    s = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x2, x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = ((F.col("rows") >= 3) & (F.col("s11") > 0) & (F.col("s22") > 0)
              & (det > F.lit(SINGULAR_TOLERANCE) * F.col("s11") * F.col("s22")))
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    return s.select(
        F.col(group).alias("rateCode"),
        F.when(unique, F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        F.when(unique, b1).alias("coeff_seconds"), F.when(unique, b2).alias("coeff_km"), "rows")


def fare_regression(rides: DataFrame) -> DataFrame:
    """The fare formula of each modelled rate code (1 to 5), fitted on all its rides."""
    training = fare_training_set(rides).where(F.col("rate_code").between(1, 5))
    return fit_fare_formulas(training)


def fare_predictions(training: DataFrame, formulas: DataFrame) -> DataFrame:
    """Score rows with their rate code's formula; ``squared_error`` NULL when the cost is.

    ``formulas`` holds one row per rate code (at most five), so it is broadcast.
    """
    f = formulas.where(F.col("intercept").isNotNull()).select(
        F.col("rateCode").alias("rate_code"), "intercept", "coeff_seconds", "coeff_km")
    scored = (training.where(F.col("duration").isNotNull() & F.col("distance").isNotNull())
              .join(F.broadcast(f), "rate_code"))
    pred = F.col("intercept") + F.col("coeff_seconds") * F.col("duration") + F.col("coeff_km") * F.col("distance")
    return scored.select("cost", "rate_code", "duration", "distance", pred.alias("prediction")) \
        .withColumn("squared_error", F.pow(F.col("cost") - F.col("prediction"), 2))


def regression_mse(predictions: DataFrame) -> DataFrame:
    """Rows scored and mean squared error per rate code."""
    return predictions.groupBy(F.col("rate_code").alias("rateCode")).agg(
        F.count("squared_error").alias("rows"), F.avg("squared_error").alias("mse"))


def congestion_rides(rides: DataFrame, max_speed: float = 70.0, borough: str = "Manhattan") -> DataFrame:
    """The rides that the trip-duration model learns from: standard rate, within one borough, not faster than traffic is."""
    return rides.where((F.col("rate_code") == 1) & (F.col("average_speed_kmh") < max_speed)
                       & (F.col("pickup_borough") == borough) & (F.col("dropoff_borough") == borough))


def congestion_training_set(rides: DataFrame, period: float | None = None, keep_key: bool = False,
                            max_speed: float = 70.0, borough: str = "Manhattan") -> DataFrame:
    """Standard-rate rides within one borough, with hour-of-week encodings.

    The cyclical encoding divides by ``period``; by default the largest
    hour-of-week present in the set, computed as a scalar subquery.
    """
    rows = congestion_rides(rides, max_speed, borough).select(
        *(RIDE_KEY if keep_key else []),
        "trip_time_in_secs", "trip_distance_km", "average_speed_kmh", "pickup_borough", "dropoff_borough",
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
        F.month("pickup_datetime").alias("month"), hour_of_week("pickup_datetime").alias("pickup_week_hour"),
        bin_index("average_speed_kmh", 10.0).alias("speed_class"))
    p = F.lit(float(period)) if period else rows.agg(F.max("pickup_week_hour")).scalar()
    sin_h, cos_h = cyclical("pickup_week_hour", p)
    return rows.withColumn("sin_pickup_hour_week", sin_h).withColumn("cos_pickup_hour_week", cos_h)


def sample_rows(df: DataFrame, fraction: float = 0.2, limit: int = 500, seed: int = 7) -> DataFrame:
    """Keep each row with probability ``fraction`` (Bernoulli), then at most ``limit`` rows."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).limit(limit)


def flag_strange_fares(rides: DataFrame, formulas: DataFrame, deviations: float = 3.0, least_dollars: float = 0.01) -> DataFrame:
    """Rides with the ``first_prediction`` of their rate code's formula, its ``first_mse`` and whether they are ``strange``.

    A fare is strange if it strays from the formula by more than ``deviations`` times the root of the mean squared error and by
    more than ``least_dollars``. Only rides that the formulas were fitted on are returned; those without a formula are never strange.
    """
    f = formulas.select(F.col("rateCode").alias("rate_code"), "intercept", "coeff_seconds", "coeff_km")
    fitted = rides.where("fare_amount is not null and trip_time_in_secs is not null and trip_distance_km is not null").join(F.broadcast(f), "rate_code")
    predicted = fitted.withColumn("first_prediction", F.col("intercept") + F.col("coeff_seconds") * F.col("trip_time_in_secs")
                                  + F.col("coeff_km") * F.col("trip_distance_km")).drop("intercept", "coeff_seconds", "coeff_km")
    stray = F.abs(F.col("fare_amount") - F.col("first_prediction"))
    errors = predicted.groupBy("rate_code").agg(F.avg(stray * stray).alias("first_mse"))  # one row per formula
    strange = (stray > deviations * F.sqrt("first_mse")) & (stray > least_dollars)
    return predicted.join(F.broadcast(errors), "rate_code").withColumn("strange", F.coalesce(strange, F.lit(False)))
