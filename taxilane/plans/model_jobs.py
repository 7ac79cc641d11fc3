"""Jobs that choose, split or repair models of fares and trip durations.

* :func:`run_screened_fare_models` - fare formulas fitted again without the rides that stray from them.
* :func:`compare_duration_models` - the best of several kinds of regression by cross-validation.
* :func:`run_ride_kinds` - rides grouped by time and distance, with a duration model for each kind.

All write what they find below a root folder, replacing an earlier run, and return a small summary.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.operators import ingest as I
from taxilane.operators import models as M
from taxilane.plans.jobs import duration_pipeline

DECIMALS = 6
FOLDS = 3
STARTS = 8  # of the search for kinds, each from other centres
CELL = 0.02  # width on the logarithms within which rides count as one point with a weight
CELL_ERROR = 0.001  # the most that differences within cells may come to, as a share of all squared distances


def run_screened_fare_models(spark: SparkSession, rides_path: str, out_root: str) -> DataFrame:
    """Fit each modelled rate code's fare formula, set the rides with strange fares aside, and fit again on the rest.

    Saves ``strange``, these rides with their first prediction, and ``formulas``: per ``rateCode`` the ``rows`` of the first
    fit, ``strange_rows``, ``first_mse``, and ``mse`` and coefficients of the second fit, null where a fit isn't unique.
    """
    root = out_root.rstrip("/")
    rides = spark.read.parquet(rides_path)
    first = M.fare_regression(rides)
    flagged = M.flag_strange_fares(rides, first)
    flagged.where("strange").select(*I.RIDE_COLUMNS, "first_prediction").write.mode("overwrite").parquet(f"{root}/strange")
    strange = spark.read.parquet(f"{root}/strange").groupBy(F.col("rate_code").alias("rateCode")).agg(F.count("*").alias("strange_rows"))
    errors = flagged.groupBy(F.col("rate_code").alias("rateCode")).agg(F.first("first_mse").alias("first_mse"))
    rest = M.fare_training_set(flagged.where("not strange"))
    second = M.fit_fare_formulas(rest)
    fits = second.drop("rows").join(M.regression_mse(M.fare_predictions(rest, second)).drop("rows"), "rateCode", "left")

    def rounded(name: str) -> Column:
        return (F.round(name, DECIMALS) + 0.0).alias(name)  # the sum turns -0.0 into 0.0

    summary = (first.select("rateCode", "rows").join(errors, "rateCode", "left")
               .join(strange, "rateCode", "left").join(fits, "rateCode", "left"))
    found = summary.select("rateCode", "rows", F.coalesce("strange_rows", F.lit(0)).alias("strange_rows"),
                           *map(rounded, ("first_mse", "mse", "intercept", "coeff_seconds", "coeff_km")))
    found.write.mode("overwrite").parquet(f"{root}/formulas")
    return spark.read.parquet(f"{root}/formulas")


def duration_candidates(seed: int = 42) -> dict[str, object]:
    """The kinds of regression that compete; trees have a depth of at most 5 and 32 bins."""
    trees = {"maxDepth": 5, "maxBins": 32, "seed": seed}
    return {"linear": LinearRegression(regParam=0.0), "tree": DecisionTreeRegressor(**trees), "forest": RandomForestRegressor(numTrees=20, **trees),
            "boosted": GBTRegressor(maxIter=20, stepSize=0.1, **trees)}


def compare_duration_models(spark: SparkSession, rides_path: str, out_root: str, test_fraction: float = M.TEST_FRACTION) -> DataFrame:
    """Choose the trip-duration model by cross-validation and test it on rides held out from the start.

    All candidates are judged on the same folds, which a hash of the ride key deals. Only the best is fitted on all training rows
    and sees the test rows. Saves ``model``, ``predictions`` and ``comparison``: a row per candidate with ``cv_mse``,
    ``chosen``, ``test_mse`` of the chosen one, and ``baseline_mse``, the test error of the training mean.
    """
    root = out_root.rstrip("/")
    rows = M.assign_side(M.congestion_training_set(spark.read.parquet(rides_path), keep_key=True), test_fraction=test_fraction)
    fold = F.pmod(F.xxhash64(F.lit("taxilane-folds"), *I.RIDE_KEY), F.lit(FOLDS)).cast("int")
    rows.withColumn("fold", fold).drop(*I.RIDE_KEY).write.mode("overwrite").partitionBy("side").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    candidates = duration_candidates()
    pipelines = [duration_pipeline(regressor) for regressor in candidates.values()]
    shell = pipelines[0].copy()
    judge = RegressionEvaluator(labelCol="trip_time_in_secs", metricName="mse")
    search = CrossValidator(estimator=shell, estimatorParamMaps=[{shell.stages: p.getStages()} for p in pipelines], evaluator=judge,
                            numFolds=FOLDS, foldCol="fold", parallelism=len(candidates))
    # The search keeps every fold in memory, so it gets only the columns that it learns from.
    found = search.fit(train.select("fold", "trip_time_in_secs", *M.CONGESTION_FEATURES))
    found.bestModel.write().overwrite().save(f"{root}/model")
    found.bestModel.transform(test).drop("features").write.mode("overwrite").parquet(f"{root}/predictions")
    error, stray = F.col("trip_time_in_secs") - F.col("prediction"), F.col("trip_time_in_secs") - train.agg(F.avg("trip_time_in_secs")).scalar()
    mse, baseline = spark.read.parquet(f"{root}/predictions").agg(F.avg(error * error), F.avg(stray * stray)).first()
    best = min(found.avgMetrics)
    chosen = found.avgMetrics.index(best)
    rows = [(name, float(cv), i == chosen, mse if i == chosen else None, baseline) for i, (name, cv) in enumerate(zip(candidates, found.avgMetrics))]
    spark.createDataFrame(rows, "model string, cv_mse double, chosen boolean, test_mse double, baseline_mse double").write.mode("overwrite").parquet(
        f"{root}/comparison")
    return spark.read.parquet(f"{root}/comparison")


def find_kinds(rides: DataFrame, kinds: int, starts: int = STARTS, cell: float = CELL) -> list[tuple[float, float]]:
    """Centres (seconds, km) of the kinds of ``rides``, by seconds: the best of several searches on the logarithms.

    Every ride counts, but the searches run on the means of small cells, weighted by their rides. The number of cells depends on
    the range of seconds and km, not on the number of rides. Where rides lie so close that cells blur them, cells get smaller.
    From the best centres found, a last search over all rides settles them.
    """
    logs = rides.select(F.log("trip_time_in_secs").alias("t"), F.log("trip_distance_km").alias("d"))
    cells = logs.groupBy(F.floor(F.col("t") / cell).alias("row"), F.floor(F.col("d") / cell).alias("column")).agg(
        F.count("*").cast("double").alias("rides"), F.avg("t").alias("t"), F.avg("d").alias("d"),
        (F.count("*") * (F.var_pop("t") + F.var_pop("d"))).alias("within"))
    points = VectorAssembler(inputCols=["t", "d"], outputCol="features").transform(cells).select("features", "rides", "within").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        blurred = points.agg(F.sum("within")).first()[0]

        def search(seed: int):
            return KMeans(k=kinds, seed=seed, maxIter=100, tol=1e-5, weightCol="rides", initMode="random" if seed % 2 else "k-means||").fit(points)
        with ThreadPoolExecutor(4) as pool:
            best = min(pool.map(search, range(starts)), key=lambda model: model.summary.trainingCost)
        if blurred > CELL_ERROR * (best.summary.trainingCost + blurred) and cell > CELL / 1000:
            return find_kinds(rides, kinds, starts, cell / 8)
    finally:
        points.unpersist()
    return _settled(logs, [tuple(map(float, centre)) for centre in best.clusterCenters()])


def _nearest(centres: list[tuple[float, float]], t: Column, d: Column) -> Column:
    """Number, from 1, of the centre nearest to a point on the logarithms."""
    far = [F.struct(F.pow(t - x, 2) + F.pow(d - y, 2), F.lit(i + 1).alias("kind")) for i, (x, y) in enumerate(centres)]
    return F.array_min(F.array(*far))["kind"]


def _settled(logs: DataFrame, centres: list[tuple[float, float]], steps: int = 100, still: float = 1e-5) -> list[tuple[float, float]]:
    """``centres`` moved to the mean of their rides until they stand ``still``, ascending."""
    logs = logs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(steps):
            means = {r.kind: (r.t, r.d) for r in logs.groupBy(_nearest(centres, F.col("t"), F.col("d")).alias("kind")).agg(
                F.avg("t").alias("t"), F.avg("d").alias("d")).collect()}
            before, centres = centres, [means.get(i + 1, centre) for i, centre in enumerate(centres)]
            if all(math.dist(a, b) <= still for a, b in zip(before, centres)):
                break
    finally:
        logs.unpersist()
    return sorted(centres)


def run_ride_kinds(spark: SparkSession, rides_path: str, out_root: str, kinds: int = 4, test_fraction: float = M.TEST_FRACTION) -> DataFrame:
    """Group the duration model's rides into kinds by time and distance and train a model for each kind.

    A ride belongs to the nearest centre on the logarithms of its seconds and km. Saves ``rides`` (a dataset per kind and side),
    ``models/kind=<k>``, ``predictions`` and ``kinds``: per kind its centre, ``rides``, ``test_rows``, ``mse`` and
    ``baseline_mse``, the error of the mean duration of all kinds' training rows. Without training rows a kind has no model.
    """
    root = out_root.rstrip("/")
    rows = M.congestion_training_set(spark.read.parquet(rides_path), keep_key=True).where("trip_time_in_secs > 0 and trip_distance_km > 0")
    centres = find_kinds(rows, kinds)
    kind = _nearest(centres, F.log("trip_time_in_secs"), F.log("trip_distance_km"))
    M.assign_side(rows.withColumn("kind", kind), test_fraction=test_fraction).drop(*I.RIDE_KEY).write.mode("overwrite").partitionBy(
        "kind", "side").parquet(f"{root}/rides")
    sorted_rides = spark.read.parquet(f"{root}/rides")

    def train(number: int) -> None:
        own = sorted_rides.where(F.col("kind") == number)
        known = own.where("side = 'train'")
        if not known.isEmpty():
            model = duration_pipeline(GBTRegressor(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, seed=42)).fit(known)
            model.write().overwrite().save(f"{root}/models/kind={number}")
            model.transform(own.where("side = 'test'")).drop("features", "kind").write.mode("overwrite").parquet(f"{root}/predictions/kind={number}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(train, range(1, len(centres) + 1)))
    mean = sorted_rides.where("side = 'train'").agg(F.avg("trip_time_in_secs")).scalar()
    error, stray = F.col("trip_time_in_secs") - F.col("prediction"), F.col("trip_time_in_secs") - mean
    tested = spark.read.parquet(f"{root}/predictions").groupBy("kind").agg(F.avg(error * error).alias("mse"), F.avg(stray * stray).alias("baseline_mse"))
    sizes = sorted_rides.groupBy("kind").agg(F.count("*").alias("rides"), F.count_if(F.col("side") == "test").alias("test_rows"))
    table = spark.createDataFrame([(i + 1, t, d) for i, (t, d) in enumerate(centres)], "kind int, t double, d double")
    found = table.join(sizes, "kind", "left").join(tested, "kind", "left").select(
        "kind", F.exp("t").alias("centre_seconds"), F.exp("d").alias("centre_km"), F.coalesce("rides", F.lit(0)).alias("rides"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "mse", "baseline_mse")
    found.write.mode("overwrite").parquet(f"{root}/kinds")
    return spark.read.parquet(f"{root}/kinds")
