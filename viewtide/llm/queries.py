"""Corpus queries over a dataset directory, each a function of `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from viewtide.llm.boilerplate import drop_boilerplate_lines
from viewtide.llm.bpe import encode_and_decode
from viewtide.llm.contamination import find_contamination
from viewtide.llm.extraction import extract_main_text
from viewtide.llm.fingerprints import with_fingerprints
from viewtide.llm.languages import identify_languages, train_language_model
from viewtide.llm.near_duplicates import cluster_near_duplicates
from viewtide.llm.quality import train_quality_model, score_quality
from viewtide.llm.sharding import Shards, reshard, row_size
from viewtide.llm.vocabulary import Vocabulary
from viewtide.sources.datasets import table_path
from viewtide.sources.storage import create_scratch_dir

SHARD_COUNT = 24
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the dataset directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return Vocabulary.read(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARD_COUNT
) -> DataFrame:
    """Rebalance the document files into equal-sized shards and return each row's placement."""
    old_shards = Shards.adopt(spark, table_path(data_dir, "documents"), num_shards)
    resharded = reshard(old_shards, num_shards, create_scratch_dir(spark)).read()
    return resharded.select(
        "doc_id",
        row_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", _n_chars(), "path")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_fingerprints(texts).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(texts, model).select("doc_id", "held_out", "score", predicted)


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and digests of both results."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(texts, read_vocabulary(tokenizer_file)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in too many documents from the same source site."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", _n_chars(), "n_dropped")


def _n_chars() -> Column:
    return length("text").cast("bigint").alias("n_chars")
