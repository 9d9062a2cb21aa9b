"""Tests that winnowing finds the same contaminated windows as a brute-force comparison."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, collect_rows, collect_sorted_rows
from viewtide.llm import contamination
from viewtide.llm.contamination import drop_contaminated, find_contamination, winnow
from viewtide.llm.plain_sql import BENCHMARK_CONTAMINATION_SQL
from viewtide.llm.queries import benchmark_contamination
from viewtide.sources import storage

BENCHMARK_ITEM = prose("item", 20, "yy")


def assert_matches_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_same_table(benchmark_contamination(spark, data_dir), expected)


def test_winnow_covers_all_windows_at_expected_density():
    hashes = np.random.default_rng(1).integers(2**63, size=10_012, dtype=np.uint64)
    fingerprints, first_windows, last_windows = winnow(hashes, np.arange(10_000), 13)
    assert [*first_windows, 10_000] == [0, *(last_windows + 1)]
    assert len(fingerprints) == pytest.approx(2500, rel=0.05)


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


@pytest.mark.parametrize("is_large", [False, True])
def test_repetitive_texts_and_short_items_match_sql(
    spark, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(storage, "fits_broadcast", lambda *_: False)
        saturated_bitmap = np.full(contamination.BITMAP_BITS // 64, -1)
        monkeypatch.setattr(contamination, "_bitmap", lambda _: saturated_bitmap)
    rng = Random(6)

    def make_text(n_words):
        words = rng.choices(
            ["a", "A", "b", "É", "é", "long4word"], [9, 9, 9, 1, 1, 1], k=n_words
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [
        *EDGE_CASE_TEXTS[:-2],
        "a " * 30,
        *(make_text(n_words) for n_words in [*range(5, 30)] * 2),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *(make_text(rng.randrange(200)) for _ in range(150)),
    ]
    benchmark_rows = [(i % 40, item) for i, item in enumerate(items)] + [
        (None, "long4word é")
    ]
    assert_matches_sql(
        spark,
        write_corpus(
            tmp_path, documents=enumerate(texts), benchmark=benchmark_rows * 2
        ),
    )


def test_spans_threshold_duplicates_and_conflicting_columns(spark):
    item_prefix = " ".join(BENCHMARK_ITEM.split()[:12])
    texts = [
        f"{prose(1, 380)} {BENCHMARK_ITEM}",
        f"{prose(1, 381)} {BENCHMARK_ITEM}",
        item_prefix,
        None,
    ]
    texts.append(f"{BENCHMARK_ITEM} {prose(2, 300_000)} {BENCHMARK_ITEM}")
    rows = [*enumerate(texts), (0, texts[0]), (None, BENCHMARK_ITEM)]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "digest id marks contaminated start"
    )
    benchmark_df = with_conflicting_columns(
        table(spark, "benchmark", [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM)]),
        "marks window",
    )

    expected_at_threshold = (
        0,
        400,
        20,
        [{"start": 380, "end": 400}],
        ["10", "9"],
        True,
    )
    actual = collect_sorted_rows(find_contamination(docs_df, benchmark_df))
    assert actual[:2] == [expected_at_threshold] * 2
    assert [row[1:3] for row in actual[2:]] == [
        (401, 20),
        (12, 0),
        (0, 0),
        (300_040, 40),
        (20, 20),
    ]
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        docs_df.where("doc_id > 0")
    )


def test_empty_tables(spark):
    empty_benchmark_df, benchmark_df = (
        table(spark, "benchmark", rows) for rows in ([], [(1, BENCHMARK_ITEM)])
    )
    assert (
        collect_rows(find_contamination(make_documents_df(spark, []), benchmark_df))
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [BENCHMARK_ITEM]), empty_benchmark_df
    )
    assert collect_rows(result_df) == [(0, 20, 0, [], [], False)]
