"""Tables that the corpus operators read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.session import stored

__all__ = ["pack_others", "stored", "table", "unpack_others"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_others(rows: DataFrame, *used: str) -> DataFrame:
    """Put all columns but ``used`` into one struct ``others``, so that their names can't clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in used]
    return rows.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpack_others(rows: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """Undo :func:`pack_others`: the given columns in order, then ``more``."""
    return rows.select(*[F.col(f"`{c}`") if c in rows.columns and c != "others" and c not in rows.schema["others"].dataType.names
                         else F.col("others")[c].alias(c) for c in columns], *more)
