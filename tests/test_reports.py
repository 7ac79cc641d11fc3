import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from taxilane.operators import reports as R
from taxilane.plans import queries as Q


@pytest.fixture(scope="module")
def rides(spark, small_dir):
    return Q.rides(spark, small_dir)


@pytest.fixture(scope="module")
def pdf(rides):
    return rides.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


KEYS = {
    "day_year": lambda d: d.pickup_datetime.dt.dayofyear,
    "day_week": lambda d: (d.pickup_datetime.dt.dayofweek + 1) % 7 + 1,
    "month": lambda d: d.pickup_datetime.dt.month,
    "hour": lambda d: d.pickup_datetime.dt.hour,
    "distance_bin": lambda d: d.trip_distance_km.pipe(np.floor),
    "speed_class": lambda d: (d.average_speed_kmh / 5).pipe(np.floor),
    "duration_class": lambda d: (d.trip_time_in_secs / 30).pipe(np.floor),
    "revenue_bin": lambda d: (d.taxi_revenue / 5).pipe(np.floor),
}
FUNCS = {"day_year": R.stats_by_day_of_year, "day_week": R.stats_by_day_of_week, "month": R.stats_by_month,
         "hour": R.stats_by_hour, "distance_bin": R.stats_by_distance_bin, "speed_class": R.stats_by_speed_bin,
         "duration_class": R.stats_by_duration_bin, "revenue_bin": R.stats_by_revenue_bin}


@pytest.mark.parametrize("key", list(KEYS))
def test_profiles_match_pandas(rides, pdf, key):
    d = pdf.assign(k=KEYS[key](pdf))
    d = d[d.k.notna()]
    g = d.groupby("k")
    want = pd.DataFrame({
        "avg_tip_amount": g.tip_amount.mean(), "count": g.size(),
        "sum_trip_time_in_secs": g.trip_time_in_secs.sum(), "sum_taxi_revenue": g.taxi_revenue.sum(min_count=1),
        "sum_passengers": g.passenger_count.sum()})
    got = {r[key]: r for r in FUNCS[key](rides).collect()}
    assert set(got) == set(int(k) for k in want.index)
    for k, row in want.iterrows():
        r = got[int(k)]
        assert r["count"] == row["count"] and r["sum_trip_time_in_secs"] == row["sum_trip_time_in_secs"]
        assert r["sum_passengers"] == row["sum_passengers"]
        assert _close(r["avg_tip_amount"], row["avg_tip_amount"])
        assert _close(r["sum_taxi_revenue"], row["sum_taxi_revenue"])


def test_null_key_absent_from_profile_but_counted_by_rate(spark):
    df = spark.createDataFrame([(None, "A", 1.0, 10, 1.0, 2.0, 1), (1, None, 1.0, 10, 1.0, 2.0, 1)],
                               "rate_code int, pickup_borough string, tip_amount double, trip_time_in_secs int, "
                               "trip_distance_km double, taxi_revenue double, passenger_count int")
    assert R.stats_by_pickup_borough(df).count() == 1
    assert R.stats_by_rate_code(df).count() == 2


def test_driver_totals_and_top_k(rides, pdf):
    totals = R.driver_totals(rides)
    g = pdf.groupby("hack_license")
    rev = g.taxi_revenue.sum()
    got = {r["hack_license"]: r for r in totals.collect()}
    for h, v in rev.items():
        assert _close(got[h]["total_revenue"], v)
        assert _close(got[h]["time_efficiency"], v / g.trip_time_in_secs.sum()[h])
    top = R.top_drivers(totals, k=3).where(F.col("metric") == "total_revenue").orderBy("rank").collect()
    want = sorted(rev.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [r["hack_license"] for r in top] == [h for h, _ in want]
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_share_sums_to_hundred(rides):
    share = R.pickup_share(R.stats_by_pickup_borough(rides)).collect()
    assert sum(r["percent"] for r in share) == pytest.approx(100.0)


def test_counts(rides, pdf):
    exact = R.dataset_counts(rides).first()
    approx = R.approx_dataset_counts(rides).first()
    assert exact["rides"] == len(pdf) and exact["drivers"] == pdf.hack_license.nunique()
    assert approx["rides"] == exact["rides"]
    assert abs(approx["drivers"] - exact["drivers"]) <= math.ceil(0.05 * exact["drivers"])


def test_fare_histogram_keeps_upper_tail(rides, pdf):
    d = pdf[pdf.rate_code == 1]
    bins = (d.fare_amount / 5).pipe(np.floor)
    want = bins[bins > 10].value_counts().to_dict()
    got = {r["fare_bin"]: r["count"] for r in R.fare_histogram(rides).collect()}
    assert got == want
