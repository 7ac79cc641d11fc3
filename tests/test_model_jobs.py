"""The jobs that screen fares, group rides into kinds and choose duration models."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from taxilane.operators import ingest as I
from taxilane.plans import model_jobs as J
from taxilane.plans import queries as Q


def test_strange_fares_are_set_aside_and_the_formula_recovered(spark, small_dir, tmp_path):
    # Made-up fares: exactly 2.5 dollars, half a cent a second and 1.25 dollars a km, but for ten rides; rate code 3 has too few rides.
    rows = [(1 + i % 2, 60 + 37 * (i * i % 97), 0.5 + (i * 7 % 31) / 4, i) for i in range(400)] + [(3, 100, 1.0, 900), (3, 100, 1.0, 901)]
    rides = spark.createDataFrame([(code, secs, km, 2.5 + 0.005 * secs + 1.25 * km + (80.0 if i % 40 == 1 else 0.0), dt.datetime(2013, 1, 1), str(i)) for code, secs, km, i in rows],
                                  "rate_code int, trip_time_in_secs int, trip_distance_km double, fare_amount double, pickup_datetime timestamp_ntz, medallion string")
    whole = spark.read.parquet(Q.rides_path(spark, small_dir)).limit(0).unionByName(rides, allowMissingColumns=True)
    whole.write.parquet(str(tmp_path / "rides"))
    got = {r.rateCode: r for r in J.run_screened_fare_models(spark, str(tmp_path / "rides"), str(tmp_path / "out")).collect()}
    strange = spark.read.parquet(str(tmp_path / "out" / "strange"))
    assert strange.columns == [*I.RIDE_COLUMNS, "first_prediction"]
    assert {int(r.medallion) for r in strange.collect()} == {i for i in range(400) if i % 40 == 1}
    assert tuple(got[2])[1:] == (200, 10, got[2].first_mse, 0.0, 2.5, 0.005, 1.25) and got[2].first_mse > 100
    assert tuple(got[1])[1:] == (200, 0, 0.0, 0.0, 2.5, 0.005, 1.25)
    assert tuple(got[3])[1:] == (2, 0, None, None, None, None, None)


def test_ride_kinds_follow_the_best_centres(spark, small_dir, tmp_path):
    out = str(tmp_path)
    kinds = J.run_ride_kinds(spark, Q.rides_path(spark, small_dir), out).orderBy("kind").collect()
    rides = spark.read.parquet(f"{out}/rides").select("kind", "trip_time_in_secs", "trip_distance_km").toPandas()
    points = np.log(rides[["trip_time_in_secs", "trip_distance_km"]].to_numpy(dtype=float))

    def cost(centres):
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def search(seed):
        centres = points[np.random.default_rng(seed).choice(len(points), 4, replace=False)]
        for _ in range(100):
            near = cost(centres).argmin(axis=1)
            centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(4)])
        return cost(centres).min(axis=1).sum()

    far = cost(np.log([[k.centre_seconds, k.centre_km] for k in kinds]))
    assert far.min(axis=1).sum() <= 1.05 * min(map(search, range(60)))
    assert (far.argmin(axis=1) + 1 == rides.kind).all() and [k.rides for k in kinds] == [int((rides.kind == k.kind).sum()) for k in kinds]
    assert [k.centre_seconds for k in kinds] == sorted(k.centre_seconds for k in kinds)
    tested = [k for k in kinds if k.mse is not None]
    assert sum(k.mse * k.test_rows for k in tested) < sum(k.baseline_mse * k.test_rows for k in tested)
    own = spark.read.parquet(f"{out}/rides").where("kind = 1 and side = 'test'")
    again = sorted(r.prediction for r in PipelineModel.load(f"{out}/models/kind=1").transform(own).collect())
    saved = spark.read.parquet(f"{out}/predictions").where("kind = 1")
    assert again == pytest.approx(sorted(r.prediction for r in saved.collect()))


def test_only_the_best_duration_model_is_tested(spark, small_dir, tmp_path):
    out = str(tmp_path)
    rows = J.compare_duration_models(spark, Q.rides_path(spark, small_dir), out).collect()
    assert {r.model for r in rows} == set(J.duration_candidates())
    best = min(rows, key=lambda r: r.cv_mse)
    assert [r.chosen for r in rows] == [r is best for r in rows] and all((r.test_mse is None) == (r is not best) for r in rows)
    saved = spark.read.parquet(f"{out}/predictions")
    mse = saved.agg(F.avg(F.pow(F.col("trip_time_in_secs") - F.col("prediction"), 2))).first()[0]
    assert math.isclose(best.test_mse, mse) and best.test_mse < best.baseline_mse
    again = PipelineModel.load(f"{out}/model").transform(saved.drop("prediction"))
    assert sorted(r.prediction for r in again.collect()) == pytest.approx(sorted(r.prediction for r in saved.collect()))
    folds = spark.read.parquet(f"{out}/split").where("side = 'train'").groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]


def test_kinds_are_found_on_few_weighted_points_and_told_apart_when_close(spark):
    # Made-up rides: four lengths within two per cent of each other, so that coarse cells would blur them.
    rides = spark.range(4000).selectExpr("cast(100000 + 300 * (id % 4) as int) as trip_time_in_secs", "10.0 as trip_distance_km")
    assert [round(math.exp(t)) for t, _ in J.find_kinds(rides, 4)] == [100000, 100300, 100600, 100900]
