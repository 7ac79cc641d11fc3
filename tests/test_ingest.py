import pytest
from pyspark.sql import functions as F

from helpers import fare_row, fares_df, toy_index, trip_row, trips_df
from taxilane.operators import ingest as I


def test_join_multiplies_repeated_keys_and_drops_null_keys(spark):
    trips = trips_df(spark, [trip_row(secs="600"), trip_row(secs="601"), trip_row(pickup="bad"),
                             trip_row(med="M2")])
    fares = fares_df(spark, [fare_row(tip="1"), fare_row(tip="2"), fare_row(pickup="bad")])
    rides = I.ingest(trips, fares, toy_index(spark), clean=False)
    assert rides.count() == 4
    assert rides.columns == I.RIDE_COLUMNS


def test_keys_compare_exactly(spark):
    trips = trips_df(spark, [trip_row(med="m1"), trip_row(med="M1 ")])
    fares = fares_df(spark, [fare_row()])
    assert I.ingest(trips, fares, toy_index(spark), clean=False).count() == 0


@pytest.mark.parametrize("kw, kept", [
    ({}, True),
    ({"rate": "5"}, False),
    ({"rate": "6"}, True),
    ({"rate": ""}, False),
    ({"passengers": "0"}, False),
    ({"secs": "86400", "miles": "1000"}, False),
    ({"secs": "3600", "miles": str(120 / 1.60934)}, False),
    ({"secs": "3600", "miles": str(1 / 1.60934)}, False),
    ({"secs": "0"}, False),
    ({"px": "15", "py": "5"}, False),
    ({"px": "10", "py": "5"}, False),
    ({"qx": "25", "qy": "5", "miles": "1"}, False),
    ({"qx": "25", "qy": "5", "miles": "1", "rate": "2"}, True),
    ({"px": ""}, False),
])
def test_cleaning_rules(spark, kw, kept):
    rides = I.ingest(trips_df(spark, [trip_row(**kw)]), fares_df(spark, [fare_row()]), toy_index(spark))
    assert (rides.count() == 1) is kept


def test_zero_fare_is_dropped(spark):
    rides = I.ingest(trips_df(spark, [trip_row()]), fares_df(spark, [fare_row(fare="0")]), toy_index(spark))
    assert rides.count() == 0


def test_rule_failures_count_each_rule(spark):
    trips = trips_df(spark, [trip_row(), trip_row(med="M2", rate="5", passengers="0"), trip_row(med="M3", px="50")])
    fares = fares_df(spark, [fare_row(), fare_row(med="M2"), fare_row(med="M3")])
    rides = I.ingest(trips, fares, toy_index(spark), clean=False)
    got = {r["rule"]: r["rides"] for r in I.cleaning_rule_failures(rides).collect()}
    assert got["negotiated_rate"] == 1 and got["has_passengers"] == 1 and got["inside_zones"] == 1
    assert got["kept"] == 1 and got["positive_fare"] == 0


def test_borough_null_for_null_coordinates(spark):
    trips = I.assign_zones(I.parse_trips(trips_df(spark, [trip_row(px="x"), trip_row(qx="0", qy="0")])),
                           toy_index(spark))
    got = [(r["pickup_borough"], r["dropoff_borough"]) for r in trips.collect()]
    assert sorted(got, key=str) == sorted([(None, "Inner"), ("Inner", "NA")], key=str)


def test_unmatched_and_duplicate_keys(spark):
    trips = I.parse_trips(trips_df(spark, [trip_row(), trip_row(), trip_row(med="T"), trip_row(pickup="bad"),
                                           trip_row(pickup="bad")]))
    fares = I.parse_fares(fares_df(spark, [fare_row(), fare_row(med="F"), fare_row(pickup="bad")]))
    un = {(r["side"], r["medallion"], r["pickup_datetime"] is None): r["rows"]
          for r in I.unmatched_ride_keys(trips, fares).collect()}
    assert un == {("trip", "T", False): 1, ("trip", "M1", True): 2, ("fare", "F", False): 1,
                  ("fare", "M1", True): 1}
    dup = I.duplicate_ride_keys(trips, fares).collect()
    assert [(r["trip_rows"], r["fare_rows"], r["joined_rows"]) for r in dup] == [(2, 1, 2)]


def test_parse_failures_report(spark):
    trips = trips_df(spark, [trip_row(rate="x", secs=" 600 "), trip_row(rate=None, pickup="2013-1-1 0:0:0")])
    fares = fares_df(spark, [fare_row(fare="$5.00")])
    got = {(r["table_name"], r["column_name"]): (r["raw_values"], r["failures"])
           for r in I.parse_failures(trips, fares).collect()}
    assert len(got) == 17
    assert got[("trip_records", "rate_code")] == (1, 1)
    assert got[("trip_records", "trip_time_in_secs")] == (2, 0)
    assert got[("trip_records", "pickup_datetime")] == (2, 1)
    assert got[("fare_records", "fare_amount")] == (1, 1)


def test_missing_vendor_column_is_accepted(spark, tmp_path):
    from taxilane.sources import raw
    df = trips_df(spark, [trip_row()]).drop("vendor_id")
    df.write.parquet(str(tmp_path / "t"))
    parsed = I.parse_trips(raw.read_trip_records(spark, str(tmp_path / "t")))
    assert parsed.count() == 1 and "vendor_id" not in parsed.columns
    assert parsed.select(F.col("trip_time_in_secs")).first()[0] == 600
