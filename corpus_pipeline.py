"""Prepare a corpus for training: filter, clean, deduplicate, mix and pack ``documents``.

Every stage takes a session, the documents that its predecessor left, and the folder of the tables, and returns a
DataFrame. :func:`run` writes each result and hands the written table on, so a stage can be repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.llm.jaccard_join import distinct_documents
from taxilane.llm.line_spread import remove_spread_lines
from taxilane.llm.mixing import mixed_documents
from taxilane.llm.packing import pack_documents
from taxilane.llm.quality import good_documents, text_statistics, train_quality
from taxilane.llm.store import stored, table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on all labels and drop the documents that it rejects."""
    labels = table(spark, sf_dir, "labels")
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    return good_documents(docs, train_quality(text_statistics(labelled), labels))


def drop_spread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share."""
    cleaned = remove_spread_lines(docs).drop("removed_lines", "removed_words")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return distinct_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out the sources to their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_spread_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
