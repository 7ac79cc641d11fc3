"""Raw trip and fare records, read with declared all-text schemas.

Trip and fare files arrive as comma-separated text with a header. Every value
is kept as text here; :mod:`taxilane.operators.ingest` parses them under
strict rules, so a malformed value becomes NULL instead of failing the job.
The same declared schemas serve the Parquet copies of those files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TRIP_TEXT_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "source_file",
]

FARE_TEXT_COLUMNS = [
    "medallion", "hack_license", "vendor_id", "pickup_datetime", "payment_type",
    "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
    "total_amount", "source_file",
]


class CsvFile(NamedTuple):
    """A comma-separated file, the trimmed names in its header and the needed columns that it lacks."""

    path: str
    names: tuple[str, ...]
    missing: tuple[str, ...]


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


TRIP_TEXT_SCHEMA = text_schema(TRIP_TEXT_COLUMNS)
FARE_TEXT_SCHEMA = text_schema(FARE_TEXT_COLUMNS)


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Trip rows from Parquet under the declared text schema.

    Columns absent from the files (``vendor_id`` in some releases) read as NULL.
    """
    return spark.read.schema(TRIP_TEXT_SCHEMA).parquet(path)


def read_fare_records(spark: SparkSession, path: str) -> DataFrame:
    """Fare rows from Parquet under the declared text schema."""
    return spark.read.schema(FARE_TEXT_SCHEMA).parquet(path)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name (fare headers carry some)."""
    return df.toDF(*[c.strip() for c in df.columns])


# Quotes inside values are doubled (RFC 4180).
CSV_OPTIONS = {"header": "true", "escape": '"'}
#: Columns of a trip or fare file that a release may lack.
OPTIONAL_COLUMNS = {"trip": ("vendor_id",), "fare": ()}
#: A file's name, or that of the folder that holds its parts.
FILE_NAME = r"(?:source_file=)?([^/]+?)(?:/part-[^/]*)?$"


def file_name() -> Column:
    return F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME, 1))


def check_headers(spark: SparkSession, path: str, columns: list[str], optional: tuple[str, ...] = ()) -> list[CsvFile]:
    """The header of every file below ``path`` and the needed ``columns`` that it lacks, ascending.

    One small job a file reads its header. White space around names doesn't matter. Files without any line are left out.
    """
    files = [unquote(f) for f in spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()]
    needed = set(columns) - {"source_file", *optional}

    def header(file: str) -> CsvFile:
        names = trim_column_names(spark.read.options(**CSV_OPTIONS).csv(file)).columns
        return CsvFile(file, tuple(names), tuple(sorted(needed - set(names))))

    with ThreadPoolExecutor(8) as pool:
        return [file for file in pool.map(header, files) if file.names]


def read_csv_files(spark: SparkSession, files: list[CsvFile], columns: list[str], multi_line: bool = False) -> DataFrame:
    """Checked files as text ``columns``, each read by its own header; those that agree are read together."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        groups.setdefault(file.names, []).append(file.path)
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower()}

    def read(names: tuple[str, ...], group: list[str]) -> DataFrame:
        values = {c: F.col(f"`{c}`") if c in names else F.lit(None).cast("string") for c in columns} | {"source_file": file_name()}
        return spark.read.schema(text_schema(list(names))).options(**options).csv(group).select(*[values[c].alias(c) for c in columns])

    return reduce(DataFrame.unionByName, [read(*group) for group in groups.items()], spark.createDataFrame([], text_schema(columns)))


def _read_csv(spark: SparkSession, path: str, columns: list[str], optional: tuple[str, ...], multi_line: bool) -> DataFrame:
    files = check_headers(spark, path, columns, optional)
    faulty = [f"{f.path} lacks {', '.join(f.missing)}" for f in files if f.missing]
    if faulty:
        raise ValueError("; ".join(faulty))
    return read_csv_files(spark, files, columns, multi_line)


def read_trip_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Trip CSV files (a glob or folder) with a header, as the declared text schema.

    Nothing is inferred: every value stays text. Header names are trimmed, files may order their columns differently, a
    missing ``vendor_id`` reads as NULL, and any other missing column is an error that names the file. ``source_file`` is the name of the file, or of
    the folder that Spark wrote it as. Large files are read by many tasks; ``multi_line`` is for files with line ends inside quoted values, which take one task each.
    """
    return _read_csv(spark, path, TRIP_TEXT_COLUMNS, OPTIONAL_COLUMNS["trip"], multi_line)


def read_fare_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Fare CSV files with a header whose names may carry stray spaces; as :func:`read_trip_csv`, but no column may be missing."""
    return _read_csv(spark, path, FARE_TEXT_COLUMNS, OPTIONAL_COLUMNS["fare"], multi_line)
