"""The four batch jobs, composed from the operators.

* :func:`run_ingest` - raw trips, fares and zone outlines to the rides table.
* :func:`run_reports` - the rides table to fifteen report datasets.
* :func:`run_fare_models` - per rate code: split, least-squares fare formula,
  held-out scoring, saved models and a summary table.
* :func:`run_congestion_model` - gradient-boosted trees for trip duration.

Jobs communicate only through the tables they write, so each can be re-run
on its own. Every path is an argument; nothing names a storage location.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.functions.features import bin_index
from taxilane.operators import ingest as I
from taxilane.operators import models as M
from taxilane.operators import reports as R
from taxilane.operators import timelines as T
from taxilane.operators import zones as Z
from taxilane.operators.layout import enough_partitions, spread
from taxilane.session import stored
from taxilane.sources import geojson, raw

_INDEX_CACHE: dict[tuple, Z.ZoneIndex] = {}


def zone_index(spark: SparkSession, zones_path: str, bits: int = Z.DEFAULT_BITS) -> Z.ZoneIndex:
    """The borough index of a zone table, built once per session and set of files."""
    zones = geojson.scan_geojson_zones(spark, zones_path)
    key = (id(spark.sparkContext), *sorted(zones.inputFiles()), bits)
    if key not in _INDEX_CACHE:
        _INDEX_CACHE[key] = Z.build_zone_index(zones, Z.zone_priority(zones), "borough", bits)
    return _INDEX_CACHE[key]


def rides_from_raw(spark: SparkSession, trips_path: str, fares_path: str, zones_path: str,
                   clean: bool = True) -> DataFrame:
    """The rides table as a lazy plan over the raw inputs."""
    trips = spread(raw.read_trip_records(spark, trips_path))
    fares = spread(raw.read_fare_records(spark, fares_path))
    return I.ingest(trips, fares, zone_index(spark, zones_path), clean=clean)


def run_ingest(spark: SparkSession, trips_path: str, fares_path: str, zones_path: str,
               out_path: str, clean: bool = True) -> str:
    """Write the rides table as Parquet, failing if ``out_path`` already exists."""
    rides = rides_from_raw(spark, trips_path, fares_path, zones_path, clean)
    with enough_partitions(raw.read_trip_records(spark, trips_path), raw.read_fare_records(spark, fares_path)):
        rides.write.mode("errorifexists").parquet(out_path)
    return out_path


def small_profiles() -> dict[str, dict[str, Column]]:
    """Report datasets that profile the rides by keys of few values, and these keys."""
    return {
        "rateCodes": {"rate_code": F.col("rate_code")},
        "pickups": {"pickup_borough": F.col("pickup_borough")},
        "dropoffs": {"dropoff_borough": F.col("dropoff_borough")},
        "boroughPairs": {"pickup_borough": F.col("pickup_borough"), "dropoff_borough": F.col("dropoff_borough")},
        "dayStats": {"day_year": F.dayofyear("pickup_datetime")},
        "dayWeekStats": {"day_week": F.dayofweek("pickup_datetime")},
        "monthStats": {"month": F.month("pickup_datetime")},
        "hourStats": {"hour": F.hour("pickup_datetime")},
        "distStats": {"distance_bin": bin_index("trip_distance_km", 1.0)},
        "speedStats": {"speed_class": bin_index("average_speed_kmh", 5.0)},
        "durationStats": {"duration_class": bin_index("trip_time_in_secs", 30.0)},
        "revenueStats": {"revenue_bin": bin_index("taxi_revenue", 5.0)},
    }


#: The other report datasets and the query each holds.
LARGE_REPORTS = {
    "topDrivers": R.driver_totals,
    "topMedallions": R.medallion_totals,
    "waitTimes": lambda rides: T.wait_times_by_borough(T.ride_gaps(rides)),
}


def run_reports(spark: SparkSession, rides_path: str, out_root: str, parallelism: int = 4) -> DataFrame:
    """Write the fifteen reports on the rides table, replacing earlier output.

    One pass over the rides with grouping sets gives all small profiles; totals per driver and vehicle and the wait times
    take one each. Every pass reads only its columns, and nothing is cached. Independent reports are written concurrently.
    Returns ``report, rows`` for every dataset plus ``rides`` for the input.
    """
    rides, root, profiles = spark.read.parquet(rides_path), out_root.rstrip("/"), small_profiles()

    def write(name: str, report: DataFrame) -> None:
        report.write.mode("overwrite").parquet(f"{root}/{name}")

    def small(name: str) -> DataFrame:
        keys = list(profiles[name])
        own = every.where(F.col("profile") == name)
        if name == "rateCodes":  # only counts, and also for rides without a rate code
            return own.select(*keys, "count")
        columns = [c for c in R.PROFILE_COLUMNS if name != "boroughPairs" or c != "sum_passengers"]
        return own.dropna(subset=keys).select(*keys, *columns)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        large = [pool.submit(write, name, query(rides)) for name, query in LARGE_REPORTS.items()]
        every = stored(R.ride_profiles(rides, profiles).coalesce(1), "ride-profiles")  # some thousand rows
        for done in [*large, *[pool.submit(write, name, small(name)) for name in profiles]]:
            done.result()
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), "rows") for name in [*profiles, *LARGE_REPORTS]]
    counts.append(spark.read.parquet(f"{root}/rateCodes").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows")).select(F.lit("rides").alias("report"), "rows"))
    reduce(DataFrame.unionByName, counts).write.mode("overwrite").parquet(f"{root}/_report_rows")
    return spark.read.parquet(f"{root}/_report_rows")


def run_shifts(spark: SparkSession, rides_path: str, out_path: str) -> DataFrame:
    """Write the drivers' shifts as Parquet, replacing an earlier run, and return them."""
    T.driver_shifts(spark.read.parquet(rides_path)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _formula(seconds: float, km: float, constant: float) -> str:
    """The fitted formula with its numbers in full, without exponents."""
    a, b, c = (format(Decimal(repr(x)), "f") for x in (seconds, km, constant))
    return f"{a} * seconds + {b} * km + {c}"


def run_fare_models(spark: SparkSession, rides_path: str, out_root: str,
                    test_fraction: float = M.TEST_FRACTION) -> DataFrame:
    """Per modelled rate code: split, fit, score the test side, save all, summarise.

    Writes ``training`` (one dataset per rate code), ``split`` (train and test
    sides), ``predictions`` (test rows with features, label and prediction),
    ``models/rate_code=<c>`` and ``summary``; returns the summary.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import RFormula
    from pyspark.ml.regression import LinearRegression

    root = out_root.rstrip("/")
    rides = spark.read.parquet(rides_path)
    keyed = M.assign_side(M.fare_training_set(rides, keep_key=True), test_fraction=test_fraction)
    modelled = keyed.where(F.col("rate_code").between(1, 5)).select(*M.FARE_TRAINING_COLUMNS, "side")
    modelled.drop("side").write.mode("overwrite").partitionBy("rate_code").parquet(f"{root}/training")
    modelled.write.mode("overwrite").partitionBy("side", "rate_code").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    codes = sorted(r["rate_code"] for r in split.select("rate_code").distinct().collect())

    rows = []
    for code in codes:
        usable = split.where((F.col("rate_code") == code) & F.col("cost").isNotNull()
                             & F.col("duration").isNotNull() & F.col("distance").isNotNull())
        train, test = usable.where(F.col("side") == "train"), usable.where(F.col("side") == "test")
        pipeline = Pipeline(stages=[
            RFormula(formula="cost ~ duration + distance"),
            LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0)])
        if train.isEmpty():
            rows.append((code, None, None, None))
            continue
        model = pipeline.fit(train)
        model.write().overwrite().save(f"{root}/models/rate_code={code}")
        (model.transform(test).select("cost", "duration", "distance", "features", "label", "prediction")
         .write.mode("overwrite").parquet(f"{root}/predictions/rate_code={code}"))
        lr = model.stages[-1]
        coeffs = [float(v) for v in lr.coefficients]
        rows.append((code, _formula(*coeffs, float(lr.intercept)), float(lr.intercept), coeffs))

    coefs = spark.createDataFrame(rows, "rateCode int, formula string, intercept double, coeffs array<double>")
    mse = (spark.read.parquet(f"{root}/predictions").groupBy(F.col("rate_code").alias("rateCode"))
           .agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))) \
        if any(r[2] is not None for r in rows) else spark.createDataFrame([], "rateCode int, mse double")
    summary = coefs.join(mse, "rateCode", "left").select("rateCode", "mse", "formula", "intercept", "coeffs")
    summary.write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def duration_pipeline(regressor):
    """A pipeline that predicts a ride's seconds from the features of the duration model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=M.CONGESTION_FEATURES, outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[features, regressor.setLabelCol("trip_time_in_secs")])


def run_congestion_model(spark: SparkSession, rides_path: str, out_root: str,
                         test_fraction: float = M.TEST_FRACTION, seed: int = 42) -> DataFrame:
    """Boosted trees for trip seconds on Manhattan standard-rate rides.

    20 trees of depth at most 5, 32 bins, step 0.1, squared loss. Saves the
    split, the model (overwriting) and the test predictions; returns
    ``train_rows, test_rows, mse, baseline_mse`` where the baseline predicts
    the training mean.
    """
    from pyspark.ml.regression import GBTRegressor

    root = out_root.rstrip("/")
    rides = spark.read.parquet(rides_path)
    rows = M.assign_side(M.congestion_training_set(rides, keep_key=True), test_fraction=test_fraction)
    rows.drop(*I.RIDE_KEY).write.mode("overwrite").partitionBy("side").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    train = split.where(F.col("side") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = split.where(F.col("side") == "test")
    try:
        pipeline = duration_pipeline(GBTRegressor(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, lossType="squared", seed=seed))
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(f"{root}/model")
    model.transform(test).write.mode("overwrite").parquet(f"{root}/predictions")
    preds = spark.read.parquet(f"{root}/predictions")
    train_mean = split.where(F.col("side") == "train").agg(F.avg("trip_time_in_secs")).scalar()
    err = F.col("trip_time_in_secs") - F.col("prediction")
    base = F.col("trip_time_in_secs") - train_mean
    metrics = preds.agg(F.avg(err * err).alias("mse"), F.avg(base * base).alias("baseline_mse"))
    train_rows = split.agg(F.count_if(F.col("side") == "train")).scalar()
    test_rows = split.agg(F.count_if(F.col("side") == "test")).scalar()
    result = metrics.select(train_rows.alias("train_rows"), test_rows.alias("test_rows"), "mse", "baseline_mse")
    result.write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m taxilane.plans.jobs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("ingest", help="raw trips and fares to the rides table")
    a.add_argument("--trips", required=True)
    a.add_argument("--fares", required=True)
    a.add_argument("--zones", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--no-clean", action="store_true")
    for name, help_text in (("reports", "the fifteen reports"), ("fare-models", "fare formulas per rate code"),
                            ("congestion-model", "trip-duration trees")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--rides", required=True)
        s.add_argument("--out", required=True)
    args = p.parse_args(argv)
    from taxilane.session import build_session
    spark = build_session()
    if args.job == "ingest":
        run_ingest(spark, args.trips, args.fares, args.zones, args.out, clean=not args.no_clean)
    elif args.job == "reports":
        run_reports(spark, args.rides, args.out).show(truncate=False)
    elif args.job == "fare-models":
        run_fare_models(spark, args.rides, args.out).show(truncate=False)
    else:
        run_congestion_model(spark, args.rides, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
