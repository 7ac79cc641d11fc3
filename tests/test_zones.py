import json
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from geo_oracle import area, holds, polygons
from taxilane.operators import ingest as I
from taxilane.operators import zones as Z
from taxilane.sources import geojson

# Made-up test outlines: square A (0,0)-(4,4) with a hole (1,1)-(2,2); an
# overlapping square B; and a two-part zone C far away.
SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}
OVERLAP = {"type": "Polygon", "coordinates": [[[3, 3], [5, 3], [5, 5], [3, 5], [3, 3]]]}
TWO_PART = {"type": "MultiPolygon", "coordinates": [
    [[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]], [[[12, 10], [13, 10], [13, 11], [12, 11], [12, 10]]]]}


def _feature(geom, borough, code, fid=None):
    f = {"type": "Feature", "properties": {"borough": borough, "boroughCode": code}, "geometry": geom}
    if fid is not None:
        f["id"] = fid
    return json.dumps(f)


@pytest.fixture(scope="module")
def toy_zones(spark):
    rows = [(0, _feature(OVERLAP, "Bravo", 2, "b")), (1, _feature(SQUARE_WITH_HOLE, "Alpha", 1, 7)),
            (2, _feature(TWO_PART, "Charlie", 3))]
    return geojson.parse_features(spark.createDataFrame(rows, "feature_pos bigint, feature string"))


def _tag(spark, zones, points, bits=2):
    idx = Z.build_zone_index(zones, Z.zone_priority(zones), "borough", bits=bits)
    fl = [(None if x is None else float(x), None if y is None else float(y)) for x, y in points]
    df = spark.createDataFrame([(i, x, y, x, y) for i, (x, y) in enumerate(fl)],
                               "i int, pickup_longitude double, pickup_latitude double, "
                               "dropoff_longitude double, dropoff_latitude double")
    return [r["pickup_borough"] for r in I.assign_zones(df, idx).orderBy("i").collect()]


def test_scan_parses_ids_labels_and_shapes(toy_zones):
    rows = {r["feature_pos"]: r for r in toy_zones.collect()}
    assert rows[1]["zone_id"] == "7" and rows[0]["zone_id"] == "b" and rows[2]["zone_id"] is None
    assert rows[1]["borough_code"] == 1 and rows[1]["properties"]["boroughCode"] == "1"
    assert len(rows[1]["geometry"]) == 1 and len(rows[1]["geometry"][0]) == 2
    assert len(rows[2]["geometry"]) == 2


def test_feature_without_label_is_an_error(spark):
    bad = json.dumps({"type": "Feature", "properties": {"boroughCode": 1}, "geometry": OVERLAP})
    df = geojson.parse_features(spark.createDataFrame([(0, bad)], "feature_pos bigint, feature string"))
    with pytest.raises(Exception):
        df.collect()


def test_priority_and_area(toy_zones):
    rows = {r["feature_pos"]: r for r in Z.zone_priority(toy_zones).collect()}
    assert rows[1]["area"] == pytest.approx(15.0) and rows[1]["priority"] == 1
    assert rows[0]["priority"] == 2 and rows[2]["area"] == pytest.approx(2.0)


@pytest.mark.parametrize("bits", [0, 2, 5])
def test_truth_table_points(spark, toy_zones, bits):
    points = [(3, 3), (1.5, 1.5), (4, 2), (0, 0), (1, 1.5), (-1, 4), (7, 8), (3.5, 3.5), (4.5, 4.5),
              (10.5, 10.5), (12.5, 10.2), (11.5, 10.5), (5, 4), (None, 1.0)]
    expected = ["Alpha", "NA", "NA", "NA", "NA", "NA", "NA", "Alpha", "Bravo",
                "Charlie", "Charlie", "NA", "NA", None]
    assert _tag(spark, toy_zones, points, bits) == expected


def test_index_matches_brute_force_on_real_outlines(spark, small_dir):
    path = f"{small_dir}/borough_zones.parquet"
    feats = duckdb.sql(f"select feature_pos, feature from '{path}'").fetchall()
    parsed = []
    for pos, text in feats:
        props = json.loads(text)["properties"]
        parsed.append((props["boroughCode"], -area(polygons(text)), pos, props["borough"], polygons(text)))
    parsed.sort()
    rng = random.Random(11)
    pts = []
    for _, _, _, _, polys in parsed:
        ring = polys[0][0]
        for k in range(0, len(ring) - 1, max(1, len(ring) // 40)):
            (x1, y1), (x2, y2) = ring[k], ring[k + 1]
            pts.append((x1, y1))
            pts.append(((x1 + x2) / 2, (y1 + y2) / 2))
            pts.append((x1 + rng.uniform(-1e-3, 1e-3), y1 + rng.uniform(-1e-3, 1e-3)))
    pts += [(rng.uniform(-74.3, -73.6), rng.uniform(40.45, 40.95)) for _ in range(1500)]
    zones = geojson.scan_geojson_zones(spark, path)
    got = _tag(spark, zones, pts, bits=9)
    want = []
    for x, y in pts:
        label = "NA"
        for *_, name, polys in parsed:
            if holds(polys, x, y):
                label = name
                break
        want.append(label)
    assert got == want


def test_geojson_lines_round_trip(spark, toy_zones, tmp_path):
    out = str(tmp_path / "zones")
    geojson.write_feature_lines(toy_zones, out)
    back = geojson.read_feature_lines(spark, out)
    assert sorted(back.collect()) == sorted(toy_zones.collect())
    text = [r[0] for r in spark.read.text(out).collect()]
    assert '"id"' not in text[2] and '"MultiPolygon"' in text[2]
