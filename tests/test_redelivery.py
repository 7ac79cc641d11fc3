"""Replacing one fare file's rides in a stored table."""

import os
import shutil
from collections import Counter

import pytest
from helpers import fare_row, fares_df, toy_index, trip_row, trips_df
from pyspark.sql import functions as F

from taxilane.plans.redelivery import file_totals, redeliver_fares, write_rides_by_file

JAN, FEB = "trip fare_1.csv", "trip_fare_2.csv"


@pytest.fixture
def delivered(spark, tmp_path):
    # Made-up rides: the third trip comes late, in February's file; its fare is January's.
    times = ["2013-01-01 10:00:00", "2013-01-31 23:00:00", "2013-01-31 23:30:00", "2013-02-01 09:00:00"]
    trips = trips_df(spark, [trip_row(pickup=t) for t in times])
    fares = fares_df(spark, [fare_row(pickup=t, tip=str(i)) for i, t in enumerate(times)] + [fare_row(pickup="bad")])
    fares = fares.withColumn("source_file", F.when(F.col("pickup_datetime") < "2013-02", JAN).otherwise(FEB))
    path = str(tmp_path / "rides")
    write_rides_by_file(trips, fares.withColumn("tip_amount", F.lit("9")), toy_index(spark), path)
    return trips, fares, path


def tips(spark, path):
    return Counter((r.fare_file, r.tip_amount) for r in spark.read.parquet(path).collect())


def test_one_file_is_replaced_and_repeating_changes_nothing(spark, delivered):
    trips, fares, path = delivered
    for _ in range(2):
        redeliver_fares(spark, path, trips, fares.where(F.col("source_file") == JAN), toy_index(spark), JAN)
        assert tips(spark, path) == Counter({(JAN, 0.0): 1, (JAN, 1.0): 1, (JAN, 2.0): 1, (FEB, 9.0): 1})
    totals = {r.fare_file: (r.rides, r.revenue) for r in file_totals(spark.read.parquet(path)).collect()}
    assert totals == {JAN: (3, 33.0), FEB: (1, 19.0)}


def test_stopped_run_can_be_repeated(spark, delivered):
    trips, fares, path = delivered
    # As a run leaves it that stops while the new rides take the old ones' place: these are gone, those still lie aside.
    folder = next(f for f in os.listdir(path) if "fare_1" in f)
    shutil.copytree(os.path.join(path, folder), os.path.join(path, ".spark-staging-1", folder))
    shutil.rmtree(os.path.join(path, folder))
    assert tips(spark, path) == Counter({(FEB, 9.0): 1})
    redeliver_fares(spark, path, trips, fares.where(F.col("source_file") == JAN), toy_index(spark), JAN)
    assert tips(spark, path) == Counter({(JAN, 0.0): 1, (JAN, 1.0): 1, (JAN, 2.0): 1, (FEB, 9.0): 1})


def test_delivery_without_rides_leaves_none(spark, delivered):
    trips, fares, path = delivered
    redeliver_fares(spark, path, trips, fares.limit(0), toy_index(spark), JAN)
    assert tips(spark, path) == Counter({(FEB, 9.0): 1})
