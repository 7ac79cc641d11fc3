"""Map documents of where rides go, for tools that draw GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.functions.features import borough_pair_label
from taxilane.operators.layout import fence
from taxilane.sources import geojson

FIGURES = ["pair", "count", "avg_tip_amount"]


def write_flow_maps(features: DataFrame, rides: DataFrame, path: str) -> None:
    """Write a FeatureCollection document for each pickup borough with all ``features (feature_pos, feature)``.

    A feature keeps its id, geometry and properties with their JSON types, and gets the number and mean tip of the rides from
    the document's borough to its own, and the label of that pair. Features of one borough get the same figures.
    """
    borough = F.variant_get(F.parse_json("feature"), "$.properties.borough", "string")
    outlines = geojson.in_order(features, borough=borough, **{p: geojson.json_part(p) for p in ("id", "properties", "geometry")})
    flows = rides.groupBy("pickup_borough", "dropoff_borough").agg(F.count("*").alias("count"), F.avg("tip_amount").alias("tip"))
    flows = flows.where("dropoff_borough is not null").groupBy("pickup_borough").agg(
        F.map_from_entries(F.collect_list(F.struct("dropoff_borough", F.struct("count", "tip")))).alias("to"))
    maps = features.select(borough.alias("pickup_borough")).distinct().join(flows, "pickup_borough", "left")
    maps = fence(maps.withColumn("ordered", outlines.scalar()))

    def feature(outline):
        flow = F.try_element_at("to", outline["borough"])
        figures = F.struct(borough_pair_label("pickup_borough", outline["borough"]).alias("pair"),
                           F.coalesce(flow["count"], F.lit(0)).alias("count"), flow["tip"].alias("avg_tip_amount"))
        added = F.from_json(F.to_json(figures, {"ignoreNullFields": "false"}), "map<string,variant>")
        own = F.map_filter(F.from_json(outline["properties"], "map<string,variant>"), lambda name, _: ~name.isin(FIGURES))
        return F.struct(F.lit("Feature").alias("type"), F.parse_json(outline["id"]).alias("id"),
                        F.map_concat(own, added).alias("properties"), F.parse_json(outline["geometry"]).alias("geometry"))

    document = F.struct(F.lit("FeatureCollection").alias("type"), F.col("pickup_borough").alias("name"),
                        F.transform("ordered", feature).alias("features"))
    maps.select("pickup_borough", F.to_json(document).alias("value")).write.mode("errorifexists").partitionBy("pickup_borough").text(path)


def read_flow_maps(spark: SparkSession, path: str) -> DataFrame:
    """A row for each feature of each written map."""
    features = geojson.read_collection_features(spark, path).withColumn(
        "values", F.variant_get(F.parse_json("feature"), "$.properties", "map<string,variant>"))
    zones = geojson.parse_features(features, {"dropoff_borough": ("borough", "string")}, keep=("name", "values"))
    figures = [F.variant_get(F.col("values")[name], "$", kind).alias(name) for name, kind in zip(FIGURES, ("string", "bigint", "double"))]
    return zones.select(F.col("name").alias("pickup_borough"), F.col("feature_pos").alias("position"), "zone_id", "dropoff_borough", *figures,
                        geojson.json_types(F.col("values")).alias("property_types"), "geometry")
