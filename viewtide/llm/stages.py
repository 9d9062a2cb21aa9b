"""Resumable stage pipeline: an interrupted run continues after its last completed stage."""

from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from viewtide.llm.queries import read_corpus_table
from viewtide.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run named stages on a dataset's `documents` and return the input and each stage's output.

    Outputs are written as Parquet to `work_dir`, by default a scratch directory that lasts until
    the application exits. A stage is skipped if it has already completed there for the same input
    files. Files are identified by name, so use a new directory after editing one in place, or
    after changing a stage or the other tables it reads. Each attempt writes to its own directory,
    and old attempts are not cleaned up.
    """
    work_dir = work_dir or storage.create_scratch_dir(spark)
    docs = read_corpus_table(spark, data_dir)
    results = {"documents": docs}
    lineage_key = "\n".join(
        [storage.qualify_path(spark, data_dir), *sorted(docs.inputFiles())]
    )
    for name, stage in stages:
        stage_dir = f"{work_dir}/{name}/{sha256(lineage_key.encode()).hexdigest()[:16]}"
        attempt_id = _find_completed_attempt(spark, stage_dir)
        if attempt_id is None:
            attempt_id = uuid4().hex
            stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            storage.make_marker(spark, f"{stage_dir}/_finished_{attempt_id}")
        docs = results[name] = spark.read.parquet(f"{stage_dir}/{attempt_id}")
        lineage_key = attempt_id
    return results


def build_stage_report(results: dict[str, DataFrame]) -> DataFrame:
    """Count the documents and characters output by each `stage`, ordered by `position`."""
    totals = (
        docs.agg(
            lit(position).alias("position"),
            lit(name).alias("stage"),
            count("*").alias("n_docs"),
            coalesce(F.sum(length("text")), lit(0)).alias("n_chars"),
        )
        for position, (name, docs) in enumerate(results.items())
    )
    return reduce(DataFrame.unionByName, totals).orderBy("position")


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    name_parts = (name.rpartition("_") for name in storage.list_names(spark, stage_dir))
    return min(
        (attempt_id for prefix, _, attempt_id in name_parts if prefix == "_finished"),
        default=None,
    )
