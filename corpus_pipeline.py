"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All stages but the last return only the `documents` columns.
Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from viewtide.llm.boilerplate import drop_boilerplate_lines
from viewtide.llm.bpe import encode_and_decode
from viewtide.llm.contamination import drop_contaminated
from viewtide.llm.languages import identify_languages, train_language_model
from viewtide.llm.near_duplicates import drop_near_duplicates
from viewtide.llm.queries import read_corpus_table, read_vocabulary
from viewtide.llm.stages import run_stages, build_stage_report
from viewtide.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Above this score, a language covers most of the text and outweighs all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and set `lang` to its prediction.

    Drops documents with null text, no letters or a low-confidence prediction. If no document is
    labelled, all documents are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    predictions_df = identify_languages(docs, train_language_model(docs))
    accepted_df = predictions_df.where(col("score") > MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur too frequently within a source and recompute `n_chars`.

    No documents are dropped, and the text is unchanged if the text or source is missing. Duplicates
    count once, so a heavily duplicated document is not emptied before the deduplication stage.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select(*DOCUMENT_COLUMNS), copies_count_once=True
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null and empty texts are treated as duplicates of each other. Documents with a null ID are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, the token count and a SHA-256 digest of the decoded text to each row.

    Null and empty texts produce no tokens.
    """
    return encode_and_decode(docs.select(*DOCUMENT_COLUMNS), read_vocabulary()).select(
        *DOCUMENT_COLUMNS,
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet in the shared directory.

    If `work_dir` is set, checkpoints persist there and reruns resume after the last completed stage.
    """
    *_, tokens_df = run_stages(spark, STAGES, sf_dir, work_dir).values()
    return tokens_df


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the tokenized dataset to a new directory and print a per-stage report."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument("data_dir", help="the folder with `documents` and `benchmark`")
    parser.add_argument("output", help="the new folder for the tokenized documents")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from there"
    )
    args = parser.parse_args(argv)
    stage_outputs = run_stages(
        spark or build_session(), STAGES, args.data_dir, args.work_dir
    )
    *_, tokens_df = stage_outputs.values()
    tokens_df.write.parquet(args.output)
    build_stage_report(stage_outputs).show(truncate=False)


if __name__ == "__main__":
    main()
