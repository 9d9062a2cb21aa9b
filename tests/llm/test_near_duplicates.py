"""Tests that near-duplicate clusters match brute force, with linear cost on hot buckets."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm import near_duplicates, shingles
from viewtide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from viewtide.llm.shingles import Shingles, weighted_jaccard, compute_weighted_minhash
from viewtide.sources import storage


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def compute_reference_clusters(texts):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = [count_shingles(text.lower().split()) for text in texts]
    doc_frequency = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        key: 1 + math.log(len(texts) / count, 10_000)
        for key, count in doc_frequency.items()
    }
    weights = [
        Counter({key: count * idf[key] for key, count in counts.items()})
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(weights), 2):
        if (left & right).total() >= 0.8 * (left | right).total():
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def get_cluster_ids(docs_df, **options):
    return [
        row[1]
        for row in collect_sorted_rows(cluster_near_duplicates(docs_df, **options))
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    left = Shingles.of(pa.array(["a " * 9 + "b c", prose(1, 300), "a b c"]), 1)
    right = Shingles.of(
        pa.array(["a b b b d", apply_random_edits(prose(1, 300), 1, 60), "A, b; C"]), 1
    )
    exact = weighted_jaccard(left, right)
    assert (exact[0], exact[2]) == (2 / 14, 1)
    collision_rate = (
        compute_weighted_minhash(left, 4000) == compute_weighted_minhash(right, 4000)
    ).mean(axis=0)
    assert np.allclose(collision_rate, exact, atol=0.025)


@pytest.mark.parametrize("bar", [1e-9, 1.0, shingles._BAR_IN_MEANS])
def test_pruned_minhash_matches_exhaustive_search(monkeypatch, bar):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 5000 + "di",
        *(prose(size, size) for size in range(1, 900, 9)),
    ]
    shingle_counts = Shingles.of(pa.array(texts), 5)
    factors = np.random.default_rng(1).lognormal(size=len(shingle_counts.keys))
    weighted_shingles = Shingles(
        shingle_counts.keys, shingle_counts.weights * factors, len(texts)
    )
    monkeypatch.setattr(shingles, "_BAR_IN_MEANS", math.inf)
    expected = compute_weighted_minhash(weighted_shingles, 125)
    monkeypatch.setattr(shingles, "_BAR_IN_MEANS", bar)
    assert np.array_equal(compute_weighted_minhash(weighted_shingles, 125), expected)


def test_texts_without_words_have_no_minhash_signature():
    assert compute_weighted_minhash(
        Shingles.of(pa.array([None, "", "?"]), 5), 4
    ).shape == (4, 0)


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_match_brute_force_on_chained_edits(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(storage, "fits_broadcast", lambda *_: False)
        monkeypatch.setattr(near_duplicates, "_WAVE_GROWTH", 3)
    rng = Random(5)
    texts = [prose(seed, 150) for seed in range(4)] + [
        "la " * 80 + "di",
        "la " * 70 + "da",
    ]
    while len(texts) < 130:
        texts.append(
            apply_random_edits(rng.choice(texts), len(texts), rng.randrange(6))
        )
    rng.shuffle(texts)
    expected = compute_reference_clusters(texts)
    assert 10 < len(set(expected)) < 100
    assert get_cluster_ids(make_documents_df(spark, texts).repartition(3)) == expected


def test_finds_pair_when_neither_matches_bucket_representative(spark):
    passage = prose("passage", 300)
    texts = [passage, *(f"{passage} {prose(i // 2, 85)} end{i}" for i in range(40))]
    actual = get_cluster_ids(make_documents_df(spark, texts), bands=8, band_samples=1)
    assert (
        actual
        == compute_reference_clusters(texts)
        == [0, *(i - i % 2 + 1 for i in range(40))]
    )


def test_hot_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = near_duplicates._CandidateMatcher.links

    def spy_links(self, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(self, pairs)

    monkeypatch.setattr(near_duplicates._CandidateMatcher, "links", spy_links)
    texts = [prose("exact", 60)] * 1000
    texts += [
        apply_random_edits(prose("near", 150), seed, min(seed, 1))
        for seed in range(1000)
    ]
    texts += [f"{prose('passage', 100)} {prose(seed, 40)}" for seed in range(1000)]
    assert get_cluster_ids(make_documents_df(spark, texts)) == [0] * 1000 + [
        1000
    ] * 1000 + [*range(2000, 3000)]
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = prose("long", 150_000)
    texts = [
        None,
        "",
        "?",
        "?",
        "!",
        "Two words",
        "two, WORDS",
        long_text,
        f"{long_text} x",
    ]
    texts.append(f"{long_text[:200_000]} {prose('tail', 50_000)}")
    rows = [
        *enumerate(texts),
        (4, "!"),
        (20, "one id"),
        (20, "two texts"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "id class_id count bucket digest"
    )
    assert get_cluster_ids(docs_df) == [0, 0, 2, 2, 4, 5, 5, 7, 7, 9, 20]

    reordered_df = docs_df.select("text", "doc_id", "count", "class_id", "`a.b`")
    deduplicated_df = drop_near_duplicates(reordered_df)
    assert deduplicated_df.columns == reordered_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [0, 2, 4, 5, 7, 9, 20, None]


def test_empty_table(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []
