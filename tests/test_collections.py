"""GeoJSON collections: types, values and order survive being written and read."""

import json
import os

from pyspark.sql import functions as F

from taxilane.plans import flow_maps
from taxilane.plans import queries as Q
from taxilane.sources import geojson

SQUARE = [[[0.1, -73.98765432101234], [1, 0], [1.5, 1], [0.1, -73.98765432101234]]]
# Made-up outlines with ids and properties of all JSON types.
FEATURES = [
    {"type": "Feature", "id": 5, "properties": {"borough": "A b/c", "boroughCode": 1, "code": "1", "on": True, "none": None, "list": [1, "}{"], "of": {"x": 1.5}, "count": "old"},
     "geometry": {"type": "MultiPolygon", "coordinates": [SQUARE]}},
    {"type": "Feature", "id": "five", "properties": {"borough": "B", "boroughCode": 2}, "geometry": {"type": "Polygon", "coordinates": SQUARE}},
    {"type": "Feature", "properties": {"borough": "B", "boroughCode": 2}, "geometry": {"type": "MultiPolygon", "coordinates": [SQUARE, SQUARE]}},
]


def table(spark):
    return spark.createDataFrame([(i, json.dumps(f)) for i, f in enumerate(FEATURES)], "feature_pos bigint, feature string").repartition(3)


def documents(path):
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.startswith("part-")]
    return [json.load(open(f)) for f in files]


def test_geometries_keep_their_type_and_digits(spark, tmp_path):
    path = str(tmp_path / "g")
    geojson.write_geometry_collection(table(spark), path)
    assert documents(path) == [{"type": "GeometryCollection", "geometries": [f["geometry"] for f in FEATURES]}]
    got = geojson.read_geometry_collection(spark, path).orderBy("position").collect()
    assert [(r.position, r.geometry_type, r.geometry) for r in got] == [(0, "MultiPolygon", [SQUARE]), (1, "Polygon", [SQUARE]), (2, "MultiPolygon", [SQUARE, SQUARE])]


def test_flow_maps_keep_types_and_add_figures(spark, tmp_path):
    path = str(tmp_path / "maps")
    rides = spark.createDataFrame([("A b/c", "B", 1.0), ("A b/c", "B", 2.0), ("A b/c", "B", None), ("B", "B", None), ("B", "elsewhere", 3.0)],
                                  "pickup_borough string, dropoff_borough string, tip_amount double")
    flow_maps.write_flow_maps(table(spark), rides, path)
    flows = {("A b/c", "B"): (3, 1.5), ("B", "B"): (1, None)}
    written = {d["name"]: d for d in documents(path)}
    assert set(written) == {"A b/c", "B"}
    for start, document in written.items():
        for feature, given in zip(document["features"], FEATURES, strict=True):
            count, tip = flows.get((start, given["properties"]["borough"]), (0, None))
            figures = {"pair": f"{start} => {given['properties']['borough']}", "count": count, "avg_tip_amount": tip}
            assert feature == given | {"properties": given["properties"] | figures}
    first = flow_maps.read_flow_maps(spark, path).where("pickup_borough = 'A b/c'").orderBy("position").first()
    assert (first.zone_id, first["count"], first.avg_tip_amount, first.geometry) == ("5", 0, None, [SQUARE])
    assert first.property_types == {"borough": "string", "boroughCode": "number", "code": "string", "on": "boolean", "none": "null", "list": "array",
                                    "of": "object", "pair": "string", "count": "number", "avg_tip_amount": "null"}


def test_queries_on_given_outlines(spark, small_dir):
    zones = Q.scan_geojson_zones(spark, small_dir).collect()
    copied = Q.geometry_collections(spark, small_dir).where("source = 'borough_zones'").orderBy("position").collect()
    assert [r.geometry for r in copied] == [r.geometry for r in sorted(zones, key=lambda r: r.feature_pos)]
    maps = Q.borough_flow_maps(spark, small_dir)
    pairs = maps.select("pickup_borough", "dropoff_borough", "count", "avg_tip_amount").distinct().where(F.col("count") > 0).collect()
    want = Q.stats_by_borough_pair(spark, small_dir).select("pickup_borough", "dropoff_borough", "count", "avg_tip_amount").collect()
    assert sorted(map(str, pairs)) == sorted(map(str, want))
