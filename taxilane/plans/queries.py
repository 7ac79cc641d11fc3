"""Named queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds the raw tables as Parquet: ``trip_records``,
``fare_records``, ``borough_zones`` and ``geofences``. Queries downstream of
the ingest read the rides table, which is ingested from the folder once per
session, and again when the folder's files change, and written under the session's shared folder, as the ingest job
would; report queries then scan only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.operators import ingest as I
from taxilane.operators import licences, traffic
from taxilane.operators import models as M
from taxilane.operators import reports as R
from taxilane.operators import zones as Z
from taxilane.plans import flow_maps, jobs, model_jobs, unique_rides
from taxilane.session import fresh_path
from taxilane.sources import geojson, raw

_RIDES: dict[tuple, str] = {}
_JOB_OUTPUT: dict[tuple, str] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_trip_records(spark, table_path(data_dir, "trip_records"))


def fare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_fare_records(spark, table_path(data_dir, "fare_records"))


def borough_index(spark: SparkSession, data_dir: str) -> Z.ZoneIndex:
    return jobs.zone_index(spark, table_path(data_dir, "borough_zones"))


def _input_key(spark: SparkSession, data_dir: str, *more) -> tuple:
    """Identifies the session and the state of the raw tables' files."""
    tables = [table_path(data_dir, name) for name in ("trip_records", "fare_records", "borough_zones")]
    files = spark.read.format("binaryFile").load(tables).select("path", "length", "modificationTime")  # lists them only
    return (id(spark.sparkContext), hash(tuple(sorted(map(tuple, files.collect())))), *more)


def rides_path(spark: SparkSession, data_dir: str, clean: bool = True) -> str:
    """Path of the rides table ingested from ``data_dir``, written on first use and when the files there change."""
    key = _input_key(spark, data_dir, clean)
    if key not in _RIDES:
        out = fresh_path(spark, "rides" if clean else "rides-unfiltered")
        jobs.run_ingest(spark, table_path(data_dir, "trip_records"), table_path(data_dir, "fare_records"),
                        table_path(data_dir, "borough_zones"), out, clean=clean)
        _RIDES[key] = out
    return _RIDES[key]


def rides(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    return spark.read.parquet(rides_path(spark, data_dir, clean))


POINTS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


# ---- ingest -----------------------------------------------------------------

def parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_trips(trip_text(spark, data_dir))


def parse_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_fares(fare_text(spark, data_dir))


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = I.enrich_trips(I.parse_trips(trip_text(spark, data_dir)), borough_index(spark, data_dir))
    return trips.select(*I.ENRICHED_TRIP_COLUMNS)


def assign_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = I.assign_zones(I.parse_trips(trip_text(spark, data_dir), [*I.RIDE_KEY, *POINTS]), borough_index(spark, data_dir))
    return trips.select(*I.RIDE_KEY, "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                        "dropoff_latitude", "pickup_borough", "dropoff_borough")


def ingest_rides_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides(spark, data_dir, clean=False)


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the ingest job into a new folder (failing if it exists) and reads the result."""
    out = fresh_path(spark, "rides")
    jobs.run_ingest(spark, table_path(data_dir, "trip_records"), table_path(data_dir, "fare_records"),
                    table_path(data_dir, "borough_zones"), out, clean=True)
    _RIDES.setdefault(_input_key(spark, data_dir, True), out)
    return spark.read.parquet(out)


def unique_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ride once, and apart from them the versions of rides that were delivered in conflicting ones."""
    return unique_rides.write_unique_rides(trip_text(spark, data_dir), fare_text(spark, data_dir), borough_index(spark, data_dir),
                                           fresh_path(spark, "unique-rides"))


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_failures(trip_text(spark, data_dir), fare_text(spark, data_dir))


def unmatched_ride_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.unmatched_ride_keys(I.parse_ride_keys(trip_text(spark, data_dir)), I.parse_ride_keys(fare_text(spark, data_dir)))


def duplicate_ride_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.duplicate_ride_keys(I.parse_ride_keys(trip_text(spark, data_dir)), I.parse_ride_keys(fare_text(spark, data_dir)))


def cleaning_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.cleaning_rule_failures(rides(spark, data_dir, clean=False))


# ---- zones --------------------------------------------------------------------

def scan_geojson_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.scan_geojson_zones(spark, table_path(data_dir, "borough_zones"))


def sink_geojson_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zones as GeoJSON lines to a new folder and read them back."""
    out = fresh_path(spark, "zones-geojson")
    geojson.write_feature_lines(scan_geojson_zones(spark, data_dir), out)
    return geojson.read_feature_lines(spark, out)


def geometry_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outlines of zones and of geofences as a GeometryCollection each and read both back."""
    def copied(name: str) -> DataFrame:
        out = fresh_path(spark, f"{name}-geometries")
        geojson.write_geometry_collection(geojson.read_feature_table(spark, table_path(data_dir, name)), out)
        return geojson.read_geometry_collection(spark, out).select(F.lit(name).alias("source"), "*")
    return copied("borough_zones").union(copied("geofences"))


def borough_flow_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a map document of the rides from each borough and read them back."""
    out = fresh_path(spark, "flow-maps")
    flow_maps.write_flow_maps(geojson.read_feature_table(spark, table_path(data_dir, "borough_zones")), rides(spark, data_dir), out)
    return flow_maps.read_flow_maps(spark, out)


def zone_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_priority(scan_geojson_zones(spark, data_dir)).select(
        "feature_pos", "borough", "borough_code", "area", F.col("priority").cast("int"))


# ---- reports ------------------------------------------------------------------

def stats_by_rate_code(spark, data_dir):
    return R.stats_by_rate_code(rides(spark, data_dir))


def stats_by_payment_type(spark, data_dir):
    """Ride profile per payment type, exactly as the fare records write it."""
    return R.stats_by_payment_type(rides(spark, data_dir))


def stats_by_pickup_borough(spark, data_dir):
    return R.stats_by_pickup_borough(rides(spark, data_dir))


def stats_by_dropoff_borough(spark, data_dir):
    return R.stats_by_dropoff_borough(rides(spark, data_dir))


def stats_by_borough_pair(spark, data_dir):
    return R.stats_by_borough_pair(rides(spark, data_dir))


def stats_by_day_of_year(spark, data_dir):
    return R.stats_by_day_of_year(rides(spark, data_dir))


def stats_by_day_of_week(spark, data_dir):
    return R.stats_by_day_of_week(rides(spark, data_dir))


def stats_by_month(spark, data_dir):
    return R.stats_by_month(rides(spark, data_dir))


def stats_by_hour(spark, data_dir):
    return R.stats_by_hour(rides(spark, data_dir))


def stats_by_distance_bin(spark, data_dir):
    return R.stats_by_distance_bin(rides(spark, data_dir))


def stats_by_speed_bin(spark, data_dir):
    return R.stats_by_speed_bin(rides(spark, data_dir))


def stats_by_duration_bin(spark, data_dir):
    return R.stats_by_duration_bin(rides(spark, data_dir))


def stats_by_revenue_bin(spark, data_dir):
    return R.stats_by_revenue_bin(rides(spark, data_dir))


def driver_totals(spark, data_dir):
    return R.driver_totals(rides(spark, data_dir))


def medallion_totals(spark, data_dir):
    return R.medallion_totals(rides(spark, data_dir))


def dataset_counts(spark, data_dir):
    return R.dataset_counts(rides(spark, data_dir))


def approx_dataset_counts(spark, data_dir):
    return R.approx_dataset_counts(rides(spark, data_dir))


def pickup_share(spark, data_dir):
    return R.pickup_share(R.stats_by_pickup_borough(rides(spark, data_dir)))


def fare_histogram(spark, data_dir):
    return R.fare_histogram(rides(spark, data_dir))


def top_drivers(spark, data_dir):
    return R.top_drivers(R.driver_totals(rides(spark, data_dir)))


def top_medallions(spark, data_dir):
    return R.top_medallions(R.medallion_totals(rides(spark, data_dir)))


def longest_duration_bins(spark, data_dir):
    return R.longest_duration_bins(R.stats_by_duration_bin(rides(spark, data_dir)))


def modelled_rate_codes(spark, data_dir):
    return R.modelled_rate_codes(rides(spark, data_dir))


def pickup_density_grid(spark, data_dir):
    return R.pickup_density_grid(rides(spark, data_dir))


def speed_by_borough_and_week_hour(spark, data_dir):
    """Average speed through the week in each borough, to show where and when traffic slows."""
    return R.speed_by_borough_and_week_hour(rides(spark, data_dir))


def analysis_reports(spark, data_dir):
    return jobs.run_reports(spark, rides_path(spark, data_dir), fresh_path(spark, "reports"))


# ---- timelines ----------------------------------------------------------------


def driver_shifts(spark, data_dir):
    """Each driver's shifts, written as a table and read back."""
    return jobs.run_shifts(spark, rides_path(spark, data_dir), fresh_path(spark, "shifts"))


def shared_licences_job(spark, data_dir):
    """How many taxis each licence drives at once; the rides of shared licences are written apart for review."""
    return licences.write_shared_licences(rides(spark, data_dir), fresh_path(spark, "shared-licences"))


# ---- models -------------------------------------------------------------------

def fare_training_set(spark, data_dir):
    """The training rows; also writes one dataset per modelled rate code."""
    r = rides(spark, data_dir)
    (M.fare_training_set(r).where(F.col("rate_code").between(1, 5))
     .write.partitionBy("rate_code").parquet(fresh_path(spark, "fare-training")))
    return M.fare_training_set(r)


def train_test_split(spark, data_dir):
    return M.train_test_split(rides(spark, data_dir))


def fare_regression(spark, data_dir):
    return M.fare_regression(rides(spark, data_dir))


def fare_predictions(spark, data_dir):
    r = rides(spark, data_dir)
    return M.fare_predictions(M.fare_training_set(r), M.fare_regression(r)).select(
        "cost", "rate_code", "duration", "distance", "prediction", "squared_error")


def regression_mse(spark, data_dir):
    r = rides(spark, data_dir)
    return M.regression_mse(M.fare_predictions(M.fare_training_set(r), M.fare_regression(r)))


def _fare_job_root(spark, data_dir):
    key = _input_key(spark, data_dir, "fare")
    if key not in _JOB_OUTPUT:
        root = fresh_path(spark, "fare-models")
        jobs.run_fare_models(spark, rides_path(spark, data_dir), root)
        _JOB_OUTPUT[key] = root
    return _JOB_OUTPUT[key]


def fare_model_job(spark, data_dir):
    return spark.read.parquet(f"{_fare_job_root(spark, data_dir)}/summary")


def sample_predictions(spark, data_dir, rate_code: int = 3):
    preds = spark.read.parquet(f"{_fare_job_root(spark, data_dir)}/predictions")
    chosen = preds.where(F.col("rate_code") == rate_code).select(
        "duration", "distance", "label", "prediction")
    return M.sample_rows(chosen, 0.2, 500)


def congestion_training_set(spark, data_dir):
    return M.congestion_training_set(rides(spark, data_dir)).select(*M.CONGESTION_COLUMNS)


def recent_traffic_features(spark, data_dir):
    """The speed of traffic near each ride's pickup in the hour before, as a feature for trip durations."""
    return traffic.recent_traffic(M.congestion_rides(rides(spark, data_dir)))


def congestion_model_job(spark, data_dir):
    return jobs.run_congestion_model(spark, rides_path(spark, data_dir), fresh_path(spark, "congestion"))


def screened_fare_model_job(spark, data_dir):
    return model_jobs.run_screened_fare_models(spark, rides_path(spark, data_dir), fresh_path(spark, "screened-fares"))


def compare_duration_models_job(spark, data_dir):
    return model_jobs.compare_duration_models(spark, rides_path(spark, data_dir), fresh_path(spark, "duration-models"))


def ride_kinds_job(spark, data_dir):
    return model_jobs.run_ride_kinds(spark, rides_path(spark, data_dir), fresh_path(spark, "ride-kinds"))


# ---- spatial joins ------------------------------------------------------------

def _geofences(spark, data_dir):
    return geojson.scan_geojson_zones(spark, table_path(data_dir, "geofences"), geojson.GEOFENCE_LABELS)


def _pickups(spark, data_dir):
    return I.parse_trips(trip_text(spark, data_dir), [*I.RIDE_KEY, *POINTS[:2]])


_OUTLINES: dict[tuple, list] = {}


def geofence_index(spark, data_dir) -> Z.ZoneIndex:
    fences = _geofences(spark, data_dir)
    key = (id(spark.sparkContext), *sorted(fences.inputFiles()))
    if key not in _INDEXES:
        order = fences.select("feature_pos", (F.col("feature_pos") + 1).alias("priority"), "name")
        _INDEXES[key] = Z.build_zone_index(fences, order, "name")
    return _INDEXES[key]


_INDEXES: dict[tuple, Z.ZoneIndex] = {}
