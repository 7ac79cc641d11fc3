import json

import pytest

from taxilane.operators import ingest as I
from taxilane.sources import geojson, raw


def test_feature_collection_reader(spark, tmp_path):
    # Made-up collection: a Polygon with a numeric id and a MultiPolygon without one.
    square = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": 5, "properties": {"borough": "A", "boroughCode": 2},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"borough": "B", "boroughCode": 1, "extra": {"k": [1, 2]}},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, square]}},
    ]}
    path = tmp_path / "zones.geojson"
    path.write_text(json.dumps(fc, indent=2))
    rows = {r["feature_pos"]: r for r in geojson.read_feature_collection(spark, str(path)).collect()}
    assert rows[0]["zone_id"] == "5" and rows[0]["borough_code"] == 2 and len(rows[0]["geometry"]) == 1
    assert rows[1]["zone_id"] is None and len(rows[1]["geometry"]) == 2
    assert json.loads(rows[1]["properties"]["extra"]) == {"k": [1, 2]}


def test_csv_readers_trim_headers_and_accept_missing_vendor(spark, tmp_path):
    trips = tmp_path / "trip_data_1.csv"
    trips.write_text(
        "medallion,hack_license,rate_code,store_and_fwd_flag,pickup_datetime,dropoff_datetime,passenger_count,"
        "trip_time_in_secs,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude\n"
        'M1,H1,1,"N, with comma",2013-01-01 10:00:00,2013-01-01 10:10:00,1, 600 ,2.5,1.5,1.5,1.52,1.52\n')
    fares = tmp_path / "trip_fare_1.csv"
    fares.write_text(
        "medallion, hack_license, vendor_id, pickup_datetime, payment_type, fare_amount, surcharge, mta_tax,"
        " tip_amount, tolls_amount, total_amount\n"
        "M1,H1,VTS,2013-01-01 10:00:00,CRD,10,0.5,0.5,2,0,13\n")
    t = raw.read_trip_csv(spark, str(trips))
    f = raw.read_fare_csv(spark, str(fares))
    assert t.columns == raw.TRIP_TEXT_COLUMNS and f.columns == raw.FARE_TEXT_COLUMNS
    row = I.parse_trips(t).first()
    assert row["trip_time_in_secs"] == 600 and row["store_and_fwd_flag"] == "N, with comma"
    assert t.first()["vendor_id"] is None and t.first()["source_file"] == "trip_data_1.csv"
    assert I.parse_fares(f).first()["taxi_revenue"] == 12.0


def test_csv_files_with_different_headers(spark, tmp_path):
    names = [c for c in raw.TRIP_TEXT_COLUMNS if c != "source_file"]
    for i, columns in enumerate([names, [c for c in names if c != "vendor_id"], names[::-1]]):
        rows = [",".join(f"{c}-{i}-{k}" for c in columns) for k in range(3)]
        (tmp_path / f"trip data_{i}.csv").write_text("\n".join([", ".join(columns), *rows]) + "\n")
    got = raw.read_trip_csv(spark, str(tmp_path)).collect()
    assert len(got) == 9
    for row in got:
        i = row.source_file.split("_")[1][0]
        assert all(row[c].startswith(f"{c}-{i}-") for c in names if c != "vendor_id")
        assert row.vendor_id is None if i == "1" else row.vendor_id.startswith(f"vendor_id-{i}-")


def test_large_csv_files_are_split(spark, tmp_path):
    path = tmp_path / "fares.csv"
    names = ", ".join(c for c in raw.FARE_TEXT_COLUMNS if c not in ("source_file", "fare_amount"))
    path.write_text(f"fare_amount, {names}\n" + "5.0,M,,,,,,,,,\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        fares = raw.read_fare_csv(spark, str(path))
        assert fares.rdd.getNumPartitions() >= 5 and fares.where("fare_amount = '5.0'").count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


TRIP = {"medallion": "M", "hack_license": "H", "vendor_id": "V", "rate_code": "1", "store_and_fwd_flag": "N", "pickup_datetime": "2013-01-01 10:00:00",
        "dropoff_datetime": "2013-01-01 10:10:00", "passenger_count": "1", "trip_time_in_secs": "600", "trip_distance": "2.5",
        "pickup_longitude": "1.5", "pickup_latitude": "1.5", "dropoff_longitude": "1.52", "dropoff_latitude": "1.52"}
FARE = {"medallion": "M", "hack_license": "H", "vendor_id": "V", "pickup_datetime": "2013-01-01 10:00:00", "payment_type": "CRD", "fare_amount": "10",
        "surcharge": "0", "mta_tax": "0", "tip_amount": "2", "tolls_amount": "0", "total_amount": "12"}


def write_csv(path, row, rows=1, **renamed):
    names = {c: renamed.get(c, c) for c in row}
    lines = [",".join(n for n in names.values() if n), *[",".join(v for c, v in row.items() if names[c])] * rows]
    path.write_text("\n".join(lines) + "\n")


def test_missing_column_stops_the_read_and_names_the_file(spark, tmp_path):
    write_csv(tmp_path / "trip_data_1.csv", TRIP)
    write_csv(tmp_path / "trip_data_2.csv", TRIP, medallion="medalion", vendor_id="")
    with pytest.raises(ValueError, match=r"trip_data_2\.csv lacks medallion$"):
        raw.read_trip_csv(spark, str(tmp_path))
