import datetime as dt

import pytest

from taxilane.functions import features as X


def test_units_and_speed(spark):
    df = spark.createDataFrame([(2.5, 600), (3.0, 0), (1.0, None)], "miles double, secs int")
    rows = df.select(X.miles_to_km("miles").alias("km"),
                     X.average_speed_kmh(X.miles_to_km("miles"), "secs").alias("v")).collect()
    assert rows[0]["km"] == pytest.approx(4.02335)
    assert rows[0]["v"] == pytest.approx(24.1401)
    assert rows[1]["v"] is None and rows[2]["v"] is None


def test_great_circle(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (40.7, -73.9, 40.7, -73.9), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(X.great_circle_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.319490793, abs=1e-8)
    assert got[1] == 0.0
    assert got[2] is None


def test_hour_of_week_range(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 1, 6, 0, 0),), (dt.datetime(2013, 1, 5, 23, 0),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(X.hour_of_week("t")).collect()] == [24, 191]


def test_bins_are_indexes(spark):
    df = spark.createDataFrame([(29,), (30,), (-1,)], "s int")
    assert [r[0] for r in df.select(X.bin_index("s", 30.0)).collect()] == [0, 1, -1]


def test_pair_label(spark):
    df = spark.createDataFrame([("Queens", "Bronx")], "a string, b string")
    assert df.select(X.borough_pair_label("a", "b")).first()[0] == "Queens => Bronx"


def test_cyclical_encoding(spark):
    import math
    df = spark.createDataFrame([(24,), (191,)], "h int")
    s, c = X.cyclical("h", 191.0)
    rows = df.select(s, c).collect()
    assert rows[1][0] == pytest.approx(0.0, abs=1e-12) and rows[1][1] == pytest.approx(1.0)
    assert rows[0][0] == pytest.approx(math.sin(2 * math.pi * 24 / 191))
