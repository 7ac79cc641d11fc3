"""Builders for small made-up ride tables used across tests."""

import json

from taxilane.operators import zones as Z
from taxilane.sources import geojson
from taxilane.sources.raw import FARE_TEXT_COLUMNS, TRIP_TEXT_COLUMNS

# Made-up zones: "Inner" covers (0,0)-(10,10); "Outer" covers (20,0)-(30,10).
ZONES = [
    (0, json.dumps({"type": "Feature", "properties": {"borough": "Inner", "boroughCode": 1},
                    "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]]}})),
    (1, json.dumps({"type": "Feature", "properties": {"borough": "Outer", "boroughCode": 2},
                    "geometry": {"type": "Polygon", "coordinates": [[[20, 0], [30, 0], [30, 10], [20, 10], [20, 0]]]}})),
]


_INDEXES = {}


def toy_index(spark, bits=3):
    key = (id(spark), bits)
    if key not in _INDEXES:
        _INDEXES[key] = _build(spark, bits)
    return _INDEXES[key]


def _build(spark, bits):
    zones = geojson.parse_features(spark.createDataFrame(ZONES, "feature_pos bigint, feature string"))
    return Z.build_zone_index(zones, Z.zone_priority(zones), "borough", bits=bits)


def trip_row(med="M1", hack="H1", pickup="2013-01-01 10:00:00", dropoff="2013-01-01 10:10:00", rate="1",
             passengers="1", secs="600", miles="2.5", px="1.5", py="1.5", qx="1.52", qy="1.52"):
    vals = dict(medallion=med, hack_license=hack, vendor_id="VTS", rate_code=rate, store_and_fwd_flag="N",
                pickup_datetime=pickup, dropoff_datetime=dropoff, passenger_count=passengers,
                trip_time_in_secs=secs, trip_distance=miles, pickup_longitude=px, pickup_latitude=py,
                dropoff_longitude=qx, dropoff_latitude=qy, source_file="trip_data_1.csv")
    return tuple(vals[c] for c in TRIP_TEXT_COLUMNS)


def fare_row(med="M1", hack="H1", pickup="2013-01-01 10:00:00", fare="10", tip="2"):
    vals = dict(medallion=med, hack_license=hack, vendor_id="VTS", pickup_datetime=pickup, payment_type="CRD",
                fare_amount=fare, surcharge="0.5", mta_tax="0.5", tip_amount=tip, tolls_amount="0",
                total_amount="13", source_file="trip_fare_1.csv")
    return tuple(vals[c] for c in FARE_TEXT_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_TEXT_COLUMNS))


def fares_df(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FARE_TEXT_COLUMNS))
