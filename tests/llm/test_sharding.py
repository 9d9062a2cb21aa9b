"""Tests that resharding minimizes bytes moved, limits file rewrites and preserves all rows."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    get_parquet_mtimes,
    collect_rows,
    collect_sorted_rows,
    write_parquet_file,
)
from viewtide.llm.queries import document_shards
from viewtide.llm.sharding import Shards, reshard
from viewtide.llm.transfers import plan_transfers


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("seed", range(40))
def test_plan_cost_matches_brute_force_minimum(seed):
    rng = Random(seed)
    source_shards = rng.choices(range(3), k=6)
    target_shards = rng.choices(range(4), k=7)
    costs = [rng.choices(range(6), k=4) for _ in range(3)]
    capacities = [target_shards.count(shard) for shard in range(4)]
    plan = plan_transfers(
        Counter(source_shards), capacities, lambda src, dst: costs[src][dst]
    )

    transfers = [(src, dst) for src, dst, start, end in plan for _ in range(start, end)]
    assert sorted(src for src, _ in transfers) == sorted(source_shards)
    assert Counter(dst for _, dst in transfers) <= Counter(target_shards)
    assert sum(costs[src][dst] for src, dst in transfers) == min(
        sum(costs[src][dst] for src, dst in zip(source_shards, assignment, strict=True))
        for assignment in set(permutations(target_shards, 6))
    )


def test_plan_moves_only_excess_bytes_and_rejects_insufficient_capacity():
    assert plan_transfers({0: 10, 1: 2, 5: 3}, [6, 9]) == [
        (0, 0, 0, 6),
        (0, 1, 6, 10),
        (1, 1, 0, 2),
        (5, 1, 0, 3),
    ]
    with pytest.raises(ValueError, match="do not hold 15 bytes"):
        plan_transfers({0: 15}, [7, 7])


def test_rewrites_only_files_with_moved_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtide.llm.sharding._RUN_ROWS", 7)
    source_dir = tmp_path / "old table"
    for part in range(8):
        rows = [{"doc_id": 10 * part + i, "text": "x" * 92} for i in range(10)]
        write_parquet_file(
            source_dir / f"{part}.parquet", rows, {"doc_id": "bigint", "text": "string"}
        )
    mtimes_before = get_parquet_mtimes(source_dir)

    original = Shards.adopt(spark, str(source_dir), 2)
    expanded = reshard(original, [2500, 4000, 1500], str(tmp_path / "grown"))
    rows_before = collect_sorted_rows(original.read())
    rows_after = collect_sorted_rows(expanded.read())
    assert Counter(row[2] for row in rows_after) == {0: 25, 1: 40, 2: 15}
    assert len(set(rows_after) - set(rows_before)) == 15
    assert spark.read.parquet(str(tmp_path / "grown/rows")).count() == 20
    assert get_parquet_mtimes(source_dir) == mtimes_before
    assert expanded.where(col("shard") == 2).read().count() == 15

    merged = reshard(
        Shards.open(spark, str(tmp_path / "grown")), 1, str(tmp_path / "shrunk")
    )
    assert [row[:3] for row in collect_sorted_rows(merged.read())] == [
        (*row[:2], 0) for row in rows_before
    ]
    assert_contiguous_slots(merged.read())
    unchanged = reshard(merged, 1, str(tmp_path / "same"))
    assert collect_sorted_rows(unchanged.files) == collect_sorted_rows(merged.files)


def test_preserves_edge_case_rows_duplicates_and_conflicting_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "long " * 300_000])
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df), "shard Slot file row size target first _metadata"
    )
    docs_df.write.parquet(str(tmp_path / "old"))
    resharded_df = reshard(
        Shards.adopt(spark, str(tmp_path / "old"), 1), 5, str(tmp_path / "new")
    ).read()
    assert collect_sorted_rows(
        resharded_df.drop("shard", "slot")
    ) == collect_sorted_rows(docs_df.drop("shard", "slot"))
    assert_contiguous_slots(resharded_df)


def test_empty_table_produces_empty_shards(spark, tmp_path):
    assert document_shards(spark, write_corpus(tmp_path)).count() == 0


def test_sample_shards_are_balanced(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    docs = read_rows(sample_dir, "documents")
    doc_sizes = {row["doc_id"]: len(row["text"].encode()) + 8 for row in docs}
    assert collect_sorted_rows(sharded_df.select("doc_id", "size")) == sorted(
        doc_sizes.items()
    )
    shard_sizes = dict(collect_rows(sharded_df.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(24))
    mean_shard_size = sum(doc_sizes.values()) / 24
    assert all(
        abs(size - mean_shard_size) <= max(doc_sizes.values())
        for size in shard_sizes.values()
    )
    assert_contiguous_slots(sharded_df)
