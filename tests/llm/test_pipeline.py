"""The corpus pipeline and its stages on odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from taxilane.llm import packing

corpus_pipeline = pytest.importorskip("corpus_pipeline")


# Column names that operators use for themselves.
CLASHES = ["name", "size", "lane", "start", "found", "of", "gone", "kept_id", "kept_text", "others", "row", "rank", "taken", "id", "text_key"]


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) < 5000").limit(120)
    odd = spark.createDataFrame([(10_001, None, "en", None, None), (10_002, "", None, "s", 0), (10_003, "a" + " " * 2_000_000 + "b", "en", "s", 2_000_002),
                                 (None, "no id here but a text", "en", "s", 21)], docs.schema)
    return docs.union(odd).union(odd).withColumns({c: F.lit(f"own {c}") for c in CLASHES})


def test_stages_keep_all_columns_of_odd_tables(spark, small_dir, documents):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, small_dir)
        assert kept.columns == documents.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == f"own {c}" for r in rows for c in CLASHES), name
        assert {r.doc_id for r in rows} <= {r.doc_id for r in documents.select("doc_id").collect()}
        assert stage(spark, documents.limit(0), small_dir).count() == 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, small_dir)
    assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_long_gaps_have_the_ids_of_short_ones():
    encode = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    fast = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for gap in (" " * 10_000, "\n \t" * 5_000, " " * 20_001 + "\n"):
        text = f"Words before{gap}and after" + gap
        assert encode(text) == fast.encode(text, allowed_special="all")
