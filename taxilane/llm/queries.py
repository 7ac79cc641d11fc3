"""The corpus operators applied to whole tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilane.llm.archives import archive_pages
from taxilane.llm.collocations import find_collocations
from taxilane.llm.jaccard_join import similar_documents
from taxilane.llm.labels import fold
from taxilane.llm.line_cleaning import MEASURES, clean_lines
from taxilane.llm.line_spread import remove_spread_lines
from taxilane.llm.mixing import mix_sources
from taxilane.llm.packing import pack_documents
from taxilane.llm.personal_data import KINDS, find_personal_data, train_personal_data
from taxilane.llm.quality import score_quality, text_statistics, train_quality
from taxilane.llm.store import stored, table
from taxilane.llm.toxicity import score_toxicity, train_toxicity
from taxilane.llm.url_filter import judge_urls, labelled_urls, train_url_model
from taxilane.session import fresh_path

PREDICTED = 0.3  # least score of a document that counts as positive
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept after its faulty lines are removed."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(documents).select("doc_id", *MEASURES, "base_failed", "kept")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_documents(table(spark, folder, "documents")).drop("text_key")


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fold."""
    documents, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    model = train_toxicity(documents, labels.where(fold(F.col("doc_id"), TOXICITY_FOLDS) != TOXICITY_HELD_OUT))
    return _judged(score_toxicity(documents, model), TOXICITY_FOLDS, TOXICITY_HELD_OUT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(documents, keep_text=False).select("doc_id", "size", "source_size", "target", "taken")


def documents_without_spread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_spread_lines(table(spark, folder, "documents").select("doc_id", "source", "text"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of the held-out fold."""
    statistics = stored(text_statistics(table(spark, folder, "documents")), "text-statistics")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return _judged(score_quality(statistics, train_quality(statistics, labels)), QUALITY_FOLDS, QUALITY_HELD_OUT)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages"), train_url_model(labelled_urls(spark)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with a checksum of each piece."""
    packed = pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives, which are written to the shared folder."""
    return archive_pages(table(spark, folder, "pages"), fresh_path(spark, "archives"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of every language."""
    return find_collocations(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and the places of all of it."""
    found = find_personal_data(table(spark, folder, "documents"), train_personal_data())
    fixed = F.filter("spans", lambda s: s["fixed"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
