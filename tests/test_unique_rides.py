from helpers import fare_row, fares_df, toy_index, trip_row, trips_df

from taxilane.operators.ingest import parse_fares, parse_trips
from taxilane.plans.unique_rides import _versions, write_unique_rides

# Made-up deliveries: H1 comes twice unchanged, H2 in two versions of its trip, H3 in two of its fare, H4 once without a pickup time.
TRIPS = [trip_row(), trip_row(), trip_row(hack="H2"), trip_row(hack="H2", secs="700"), trip_row(hack="H3"), trip_row(hack="H4", pickup="bad")]
FARES = [fare_row(), fare_row(), fare_row(hack="H2"), fare_row(hack="H3"), fare_row(hack="H3", tip="3"), fare_row(hack="H4", pickup="bad")]


def test_repeats_collapse_and_conflicts_are_set_aside(spark, tmp_path):
    for again in (1, 2):  # a second delivery of every file changes nothing
        out = f"{tmp_path}/{again}"
        rides = write_unique_rides(trips_df(spark, TRIPS * again), fares_df(spark, FARES * again), toy_index(spark), out)
        assert [r.hack_license for r in rides.collect()] == ["H1"]
        assert sorted((r.hack_license, r.trip_time_in_secs) for r in spark.read.parquet(f"{out}/conflicting_trips").collect()) == [
            ("H2", 600), ("H2", 700), ("H3", 600)]
        assert sorted((r.hack_license, r.tip_amount) for r in spark.read.parquet(f"{out}/conflicting_fares").collect()) == [
            ("H2", 2.0), ("H3", 2.0), ("H3", 3.0)]


def test_no_deliveries_give_no_rides(spark, tmp_path):
    assert write_unique_rides(trips_df(spark, []), fares_df(spark, []), toy_index(spark), str(tmp_path)).count() == 0


def test_one_shuffle_pairs_trips_with_fares(spark):
    trips, fares = TRIPS + [trip_row(hack="H5")], FARES + [fare_row(hack="H6")]  # a trip and a fare alone
    rows = _versions(parse_trips(trips_df(spark, trips)), parse_fares(fares_df(spark, fares))).collect()
    assert [(r.hack_license, r.trip.trip_time_in_secs, r.fare.tip_amount) for r in rows if not r.conflict] == [("H1", 600, 2.0)]
    assert sorted(r.hack_license for r in rows if r.conflict) == ["H2"] * 3 + ["H3"] * 3
