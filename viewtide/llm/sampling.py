"""Bounded, deterministic sampling of labelled text for classifier training.

A sample depends only on the values and their labels, not on row order or partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from viewtide.llm.columns import hash_to_unit_interval
from viewtide.sources.storage import broadcast_if_small

_OVERSAMPLING_FACTOR = 2


def sample_per_label(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct `column` values per `label`, ranked from 1 in `place`.

    Rows are downsampled map-side, so only about twice the sample size is shuffled, regardless of
    how many rows or duplicates a label has.
    """
    fractions = df.groupBy("label").agg(
        (_OVERSAMPLING_FACTOR * sample_size / approx_count_distinct(column)).alias(
            "chance"
        )
    )
    sampled = df.join(broadcast_if_small(fractions), "label")
    sampled = (
        sampled.where(hash_to_unit_interval(column) < col("chance"))
        .select("label", column)
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_to_unit_interval(column), column)
    )
    return sampled.withColumn("place", rank).where(col("place") <= sample_size)


def gather_passages(
    sample: DataFrame, passage_chars: int, limit_bytes: int
) -> DataFrame:
    """Split sampled texts and collect distinct `passages` per `label`, up to a byte budget."""
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{passage_chars}}}"), 0)
    passages = sample.select("label", explode(chunks).alias("passage")).distinct()
    sort_key = struct(hash_to_unit_interval("passage").alias("lot"), "passage")
    size = octet_length("passage")
    byte_offset = F.sum(size).over(Window.partitionBy("label").orderBy(sort_key)) - size
    selected = passages.withColumn("before", byte_offset).where(
        col("before") < limit_bytes
    )
    sorted_passages = sort_array(collect_list(sort_key))["passage"]
    return selected.groupBy("label").agg(sorted_passages.alias("passages"))
