"""GeoJSON features as typed zone rows, and back.

A zone row is ``feature_pos, zone_id, <label columns>, properties, geometry``
where ``geometry`` is ``array<array<array<array<double>>>>``: polygons, rings
(outer first, then holes), points, ``[longitude, latitude]``. A Polygon becomes
a one-polygon list, so every consumer handles a single shape.

Documents with many outlines (FeatureCollection, GeometryCollection) are built from JSON values as they were read, so
numbers stay numbers and a MultiPolygon of one polygon stays one. A document holds a whole zone table, which doesn't grow with the rides.

Features are parsed with ``from_json`` on the executors; the outline text is
never brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilane.functions.parsing import parse_int

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
_POLYGON_TYPE = "array<array<array<double>>>"
_FEATURE_SCHEMA = ("struct<type:string,id:string,properties:map<string,string>,"
                   "geometry:struct<type:string,coordinates:string>>")

# Label properties of the two kinds of outline the jobs use.
BOROUGH_LABELS = {"borough": ("borough", "string"), "borough_code": ("boroughCode", "int")}
GEOFENCE_LABELS = {"name": ("name", "string"), "kind": ("kind", "string")}


def geometry_from_json(geom_type: Column, coordinates: Column) -> Column:
    """Polygon or MultiPolygon coordinates text as the nested geometry array."""
    return (F.when(geom_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON_TYPE)))
            .when(geom_type == "MultiPolygon", F.from_json(coordinates, GEOMETRY_TYPE))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported geometry type: "),
                                              F.coalesce(geom_type, F.lit("null"))))
                       .cast(GEOMETRY_TYPE)))


def parse_features(df: DataFrame, labels: dict[str, tuple[str, str]] = BOROUGH_LABELS,
                   pos_col: str = "feature_pos", feature_col: str = "feature", keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per GeoJSON Feature text, with the columns in ``keep`` as they are.

    ``labels`` maps output columns to (property name, type). A feature missing
    any of these properties fails the job rather than producing a row.
    """
    f = F.from_json(F.col(feature_col), _FEATURE_SCHEMA)
    parsed = df.select(F.col(pos_col).alias("feature_pos"), f.alias("_f"), *keep)
    props = F.col("_f.properties")
    cols = [F.col("feature_pos"), F.col("_f.id").alias("zone_id")]
    for out, (prop, typ) in labels.items():
        raw = props.getItem(prop)
        value = parse_int(raw) if typ == "int" else raw
        missing = F.concat(F.lit(f"feature without property {prop} at position "),
                           F.col("feature_pos").cast("string"))
        cols.append(F.when(value.isNull(), F.raise_error(missing).cast(typ))
                    .otherwise(value).alias(out))
    cols.append(props.alias("properties"))
    cols.append(geometry_from_json(F.col("_f.geometry.type"),
                                   F.col("_f.geometry.coordinates")).alias("geometry"))
    return parsed.select(*cols, *keep)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of ``feature_pos bigint, feature string`` rows."""
    return spark.read.schema("feature_pos bigint, feature string").parquet(path)


def scan_geojson_zones(spark: SparkSession, path: str,
                       labels: dict[str, tuple[str, str]] = BOROUGH_LABELS) -> DataFrame:
    """Zones from a feature table (Parquet) as typed rows."""
    return parse_features(read_feature_table(spark, path), labels)


def read_feature_collection(spark: SparkSession, path: str,
                            labels: dict[str, tuple[str, str]] = BOROUGH_LABELS) -> DataFrame:
    """Zones from GeoJSON FeatureCollection files, positions taken from the array order."""
    text = spark.read.text(path, wholetext=True)
    feats = text.select(F.posexplode(F.from_json(
        F.get_json_object("value", "$.features"), "array<string>")).alias("feature_pos", "feature"))
    return parse_features(feats.withColumn("feature_pos", F.col("feature_pos").cast("bigint")), labels)


def read_feature_lines(spark: SparkSession, path: str,
                       labels: dict[str, tuple[str, str]] = BOROUGH_LABELS) -> DataFrame:
    """Zones from text with one Feature per line; ``feature_pos`` is the line's position.

    Outline files are small (a zone table does not grow with the ride data),
    so numbering the lines through a single ordered window is cheap.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("_file"),
                     F.monotonically_increasing_id().alias("_line"), F.col("value").alias("feature"))
             .where(F.length(F.trim("feature")) > 0))
    w = Window.orderBy("_file", "_line")
    numbered = lines.select((F.row_number().over(w) - 1).cast("bigint").alias("feature_pos"), "feature")
    return parse_features(numbered, labels)


def feature_json(zones: DataFrame) -> Column:
    """One GeoJSON Feature object per zone row; ``id`` only when ``zone_id`` is set."""
    head = F.to_json(F.struct(F.lit("Feature").alias("type"), F.col("zone_id").alias("id"),
                              F.col("properties").alias("properties")))
    geom = F.when(F.size("geometry") == 1,
                  F.concat(F.lit('{"type":"Polygon","coordinates":'),
                           F.to_json(F.col("geometry").getItem(0)), F.lit("}"))) \
        .otherwise(F.concat(F.lit('{"type":"MultiPolygon","coordinates":'),
                            F.to_json(F.col("geometry")), F.lit("}")))
    return F.concat(F.expr("substr({0}, 1, length({0}) - 1)".format("_head")),
                    F.lit(',"geometry":'), geom, F.lit("}")), head


def write_feature_lines(zones: DataFrame, path: str) -> None:
    """Write zones as GeoJSON text, one Feature per line, in ``feature_pos`` order."""
    body, head = feature_json(zones)
    (zones.withColumn("_head", head).select(F.col("feature_pos"), body.alias("value"))
     .repartition(1).sortWithinPartitions("feature_pos").select("value")
     .write.mode("errorifexists").text(path))


def in_order(features: DataFrame, **parts: Column) -> DataFrame:
    """All features as one row with one array ``ordered`` of structs of ``parts``, by position."""
    row = F.struct("feature_pos", *[part.alias(name) for name, part in parts.items()])
    return features.agg(F.sort_array(F.collect_list(row)).alias("ordered"))


def json_part(name: str) -> Column:
    """A member of a feature as JSON text with its type kept, null if the feature lacks it."""
    return F.to_json(F.variant_get(F.parse_json("feature"), f"$.{name}", "variant"))


def json_types(properties: Column) -> Column:
    """The JSON type of every value of a map of variants."""
    def name(_: Column, value: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (F.when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind)).when(kind == "VOID", "null").otherwise("number"))
    return F.transform_values(properties, name)


def read_collection_features(spark: SparkSession, path: str) -> DataFrame:
    """The features of the FeatureCollection documents below ``path``: ``name`` of the document, ``feature_pos`` and ``feature``."""
    document = F.parse_json("value")
    features = spark.read.text(path, wholetext=True).select(
        F.variant_get(document, "$.name", "string").alias("name"),
        F.posexplode(F.variant_get(document, "$.features", "array<variant>")).alias("feature_pos", "feature"))
    return features.select("name", F.col("feature_pos").cast("bigint"), F.to_json("feature").alias("feature"))


def write_geometry_collection(features: DataFrame, path: str) -> None:
    """Write the bare geometries of ``features (feature_pos, feature)`` as one GeometryCollection document, by position."""
    document = F.struct(F.lit("GeometryCollection").alias("type"),
                        F.transform("ordered", lambda f: F.parse_json(f["geometry"])).alias("geometries"))
    in_order(features, geometry=json_part("geometry")).select(F.to_json(document).alias("value")).write.mode("errorifexists").text(path)


def read_geometry_collection(spark: SparkSession, path: str) -> DataFrame:
    """``position``, ``geometry_type`` and ``geometry`` of each member of a GeometryCollection document."""
    geometries = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.variant_get(F.parse_json("value"), "$.geometries", "array<variant>")).alias("position", "member"))
    member = F.from_json(F.to_json("member"), "struct<type:string,coordinates:string>")
    return geometries.select(F.col("position").cast("bigint"), member.alias("_m")).select(
        "position", F.col("_m.type").alias("geometry_type"), geometry_from_json(F.col("_m.type"), F.col("_m.coordinates")).alias("geometry"))
