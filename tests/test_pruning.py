"""Raw scans read what a query needs; made-up rows with known answers for the smaller reports."""

import re

from helpers import fare_row, fares_df, trip_row, trips_df

from taxilane.functions.parsing import parse_timestamp
from taxilane.operators import ingest as I
from taxilane.operators import reports as R


def test_unmatched_keys_read_three_columns_of_each_table(spark, tmp_path):
    trips_df(spark, [trip_row()]).write.parquet(f"{tmp_path}/t")
    fares_df(spark, [fare_row(med="M2")]).write.parquet(f"{tmp_path}/f")
    sides = [I.parse_ride_keys(spark.read.parquet(f"{tmp_path}/{x}")) for x in "tf"]
    out = I.unmatched_ride_keys(*sides)
    plan = out._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas == {"medallion:string,hack_license:string,pickup_datetime:string"}
    assert {r.medallion for r in out.collect()} == {"M1", "M2"}


def test_times_with_a_trailing_newline_do_not_parse(spark):
    rows = spark.createDataFrame([("2013-01-01 10:00:00\n",), ("2013-01-01 10:00:00",)], "t string")
    assert [r.t is None for r in rows.select(parse_timestamp("t").alias("t")).collect()] == [True, False]


def test_top_medallions_keep_their_counts(spark):
    totals = spark.createDataFrame([("a", 5.0, 2), ("b", 9.0, 1), ("c", 5.0, 7), ("d", None, 3)],
                                   "medallion string, total_distance_km double, count long")
    assert [tuple(r) for r in R.top_medallions(totals, 2).collect()] == [(1, "b", 9.0, 1), (2, "a", 5.0, 2)]
