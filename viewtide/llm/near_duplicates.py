"""Near-duplicate detection with weighted MinHash and locality-sensitive hashing (LSH).

1. Consistent weighted samples of each text's TF-IDF shingles are hashed in LSH bands. Texts that
   match in a band share a bucket. Exact duplicates are collapsed before bucketing.
2. Every bucket member is compared with the bucket's centre, the text with the lowest mean IDF,
   by exact weighted Jaccard similarity. This resolves most buckets in linear time.
3. Where the other members still span several clusters, a prefix filter (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008) finds every remaining edge.

Two similar texts that share a bucket therefore always end up in the same cluster, without any
bucket being capped, collected into one task or expanded into all of its pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, inline, lit, struct

from viewtide.graphs.components import connected_components
from viewtide.llm.batches import to_list_array, counts_to_offsets, with_computed_columns
from viewtide.llm.columns import (
    hash_to_unit_interval,
    text_digest,
    get_unused_column_name,
)
from viewtide.llm.lookups import join_lookup
from viewtide.llm.shingles import (
    SHINGLE_SLICE_BYTES,
    TfIdf,
    compute_document_frequencies,
    weighted_jaccard,
    compute_weighted_minhash,
)
from viewtide.llm.words import mix_hashes
from viewtide.sources.storage import broadcast_if_small, written

_SLICE_OPTIONS = {"keep_inputs": False, "slice_bytes": SHINGLE_SLICE_BYTES}
_ROUNDING_TOLERANCE = 1e-9
_WAVE_GROWTH = 32


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_samples: int = 5,
    idf_base: float = 10_000,
) -> DataFrame:
    """Return one row per id, with `class_id` (the smallest id in its cluster) and `is_duplicate`.

    A cluster contains documents connected by identical text or by a similarity of at least
    `threshold`. With the defaults, LSH misses one pair in 20,000 at a similarity of 0.8 and one in
    5 billion at 0.9.

    `idf_base` is the base of the IDF logarithm: a shingle found in one of every `idf_base` texts
    has twice the weight of one found in all texts. With a small base, a very large group of
    duplicates would down-weight its own shingles until its members were no longer similar.

    Null text is treated as empty. A text without words matches only its exact duplicates. An id
    with several texts gets the smallest of their cluster ids. Rows with a null id are dropped, and
    other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts = docs.select(col(id_col).alias("id"), text.alias("text")).dropna(subset="id")
    tfidf = TfIdf.learn(texts, shingle_words, idf_base)
    sketches = written(_compute_sketches(texts, tfidf, bands, band_samples))

    canonicalized = _with_canonical_ids(sketches)
    members = written(
        _get_bucket_members(canonicalized.where(col("id") == col("original")))
    )
    matcher = _CandidateMatcher(
        written(_filter_by_ids(texts, members).distinct()), tfidf, threshold
    )
    non_centres = members.where(col("id") != col("centre"))
    edges = matcher.links(non_centres.select("centre", "id").toDF("source", "target"))
    clusters = connected_components(edges)
    clusters = _merge_unresolved_clusters(
        clusters, _get_unresolved_members(non_centres, clusters), matcher
    )

    clustered = _with_cluster_ids(
        canonicalized.select("id", "original").toDF("copy", "id"), clusters
    )
    min_cluster_id = F.min("class_id")
    assignments = clustered.groupBy("copy").agg(
        min_cluster_id, col("copy") != min_cluster_id
    )
    return assignments.toDF(id_col, "class_id", "is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options: object
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id in each cluster.

    All columns are preserved, and rows with a null id are kept. `options` are passed to
    `cluster_near_duplicates`.
    """
    clusters = cluster_near_duplicates(docs, id_col=id_col, **options)
    duplicate_ids = broadcast_if_small(clusters.where("is_duplicate").select(id_col))
    deduplicated = docs.join(duplicate_ids, id_col, "left_anti")

    # Limit the dropDuplicates shuffle to ids that occur more than once.
    count_col = get_unused_column_name(docs, "count")
    id_counts = docs.groupBy(id_col).agg(count(id_col).alias(count_col))
    repeated_ids = broadcast_if_small(
        id_counts.where(col(count_col) > 1).select(id_col)
    )
    if not repeated_ids.isEmpty():
        one_per_id = deduplicated.join(
            repeated_ids, id_col, "left_semi"
        ).dropDuplicates([id_col])
        deduplicated = deduplicated.join(repeated_ids, id_col, "left_anti").unionByName(
            one_per_id
        )
    return deduplicated.to(docs.schema.toNullable())


@dataclass(frozen=True)
class _CandidateMatcher:
    """Matches texts from shared LSH buckets using TF-IDF weights and a similarity threshold."""

    texts: DataFrame
    weighting: TfIdf
    threshold: float

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the (`source`, `target`) pairs whose text similarity meets the threshold.

        A source can be a heavily skewed join key. Its text is joined last, when the rows are at
        their full size, so that adaptive query execution detects and splits the skewed partitions.
        """
        vectorize = self.weighting.weigh
        pairs = pairs.distinct()
        for endpoint in ("target", "source"):
            pairs = pairs.join(self.texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
        scored_pairs = with_computed_columns(
            pairs,
            ["source_text", "target_text"],
            {"similarity": "double"},
            lambda sources, targets: [
                weighted_jaccard(vectorize(sources), vectorize(targets))
            ],
            **_SLICE_OPTIONS,
        )
        is_similar = col("similarity") >= self.threshold - _ROUNDING_TOLERANCE
        return scored_pairs.where(is_similar).select("source", "target")

    def rarest_shingles(self, ids: DataFrame) -> DataFrame:
        """Return each text's prefix: enough of its rarest shingles that similar texts share one.

        Each row includes the text's total `weight` and the shingle's `reach`: the maximum weight
        of a similar text if this is the rarest shingle the two have in common.
        """
        texts = written(_filter_by_ids(self.texts, ids))
        tfidf = self.weighting
        threshold = self.threshold * (1 - 1e-6)
        doc_freqs = compute_document_frequencies(texts, tfidf.length)
        broadcast_freqs = texts.sparkSession.sparkContext.broadcast(doc_freqs)

        def compute_prefixes(slice_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            shingles = tfidf.weigh(slice_texts)
            text_indices = shingles.owners
            totals = shingles.total(shingles.weights)
            freqs = broadcast_freqs.value[shingles.counters]
            order = np.lexsort((freqs, text_indices))
            weights = shingles.weights[order]
            suffix_weights = totals.cumsum()[text_indices] - weights.cumsum() + weights
            in_prefix = (suffix_weights >= threshold * totals[text_indices]) & (
                freqs[order] > 1
            )
            max_weights = suffix_weights * (1 + 1 / threshold) - totals[text_indices]
            entries = pa.StructArray.from_arrays(
                [
                    shingles.hashes[order][in_prefix].view(np.int64),
                    max_weights[in_prefix],
                ],
                ["shingle", "reach"],
            )
            prefix_lengths = np.bincount(text_indices[in_prefix], minlength=len(totals))
            return totals, to_list_array(entries, counts_to_offsets(prefix_lengths))

        columns = {
            "weight": "double",
            "rarest": "array<struct<shingle:bigint,reach:double>>",
        }
        prefixes = with_computed_columns(
            texts, ["text"], columns, compute_prefixes, **_SLICE_OPTIONS
        )
        return prefixes.select("id", "weight", inline("rarest"))


def _compute_sketches(
    texts: DataFrame, tfidf: TfIdf, bands: int, band_samples: int
) -> DataFrame:
    """Replace each text with its `digest`, LSH `buckets` and mean shingle IDF (`rarity`)."""

    def sketch_slice(slice_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        shingles = tfidf.weigh(slice_texts)
        sizes = np.bincount(shingles.owners, minlength=len(slice_texts))
        signatures = compute_weighted_minhash(shingles, bands * band_samples)
        buckets = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
        for sample_per_band in np.split(signatures, band_samples):
            buckets = mix_hashes(buckets) + sample_per_band
        bucket_lists = to_list_array(
            buckets.T.ravel().view(np.int64), counts_to_offsets(bands * (sizes > 0))
        )
        return bucket_lists, shingles.total(
            tfidf.idf.value[shingles.counters]
        ) / np.maximum(sizes, 1)

    with_digests = texts.withColumn("digest", text_digest("text"))
    columns = {"buckets": "array<bigint>", "rarity": "double"}
    return with_computed_columns(
        with_digests, ["text"], columns, sketch_slice, **_SLICE_OPTIONS
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add `original`, the smallest id among rows with identical text."""
    by_digest = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("size")
    )
    duplicates = by_digest.where(col("size") > 1).select(
        col("digest").alias("copied"), "original"
    )
    joined = join_lookup(sketches, col("digest"), duplicates)
    return joined.withColumn("original", coalesce("original", "id"))


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and the bucket's `centre` for buckets with more than one member."""
    entries = sketches.select("id", "rarity", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("rarity", "id"))["id"].alias("centre"), count("*").alias("size")
    )
    centres = broadcast_if_small(buckets.where(col("size") > 1).drop("size"))
    return entries.drop("rarity").join(centres, "bucket")


def _get_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that still span more than one cluster."""
    is_mixed = F.min("class_id") != F.max("class_id")
    buckets = (
        _with_cluster_ids(members, clusters)
        .groupBy("bucket")
        .agg(is_mixed.alias("is_mixed"))
    )
    mixed_buckets = broadcast_if_small(buckets.where("is_mixed").select("bucket"))
    return members.join(mixed_buckets, "bucket", "left_semi")


def _merge_unresolved_clusters(
    clusters: DataFrame, unresolved: DataFrame, matcher: _CandidateMatcher
) -> DataFrame:
    """Merge clusters connected by any similar pair of unresolved texts.

    Among texts that share a prefix shingle, only those outside the largest cluster need to probe
    for matches. Probes run in rounds of increasing size, because one match makes all other
    comparisons between the two clusters unnecessary.
    """
    if unresolved.isEmpty():
        return clusters
    entries = written(matcher.rarest_shingles(unresolved))
    probes_per_shingle = _WAVE_GROWTH
    while True:
        marked_entries = written(
            _mark_probe_entries(
                _with_cluster_ids(entries, clusters), probes_per_shingle
            )
        )
        edges = written(matcher.links(_generate_candidate_pairs(marked_entries)))
        if not edges.isEmpty():
            clusters = _merge_clusters(clusters, edges)
        pending = marked_entries.where(~col("seeks"))
        if pending.where("is_stray").isEmpty():
            return clusters
        entries = pending.select(*entries.columns)
        probes_per_shingle = probes_per_shingle * _WAVE_GROWTH


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge clusters connected by edges. Only those clusters enter the graph, each as one node."""
    for endpoint in edges.columns:
        edges = _map_ids_to_clusters(edges, endpoint, clusters)
    components = connected_components(edges)
    return written(
        components.unionByName(
            _map_ids_to_clusters(clusters, "component", components)
        ).distinct()
    )


def _mark_probe_entries(entries: DataFrame, probes_per_shingle: int) -> DataFrame:
    """Prune entries that cannot match, and flag about `probes_per_shingle` probes per shingle."""
    cluster_stats = entries.groupBy("shingle", "class_id").agg(
        count("*").alias("size"),
        F.min("weight").alias("weight"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(struct("size", "class_id"))["class_id"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("strays"),
        F.min("weight").alias("lightest"),
        F.max("reach").alias("farthest"),
    )
    candidates = entries.join(
        broadcast_if_small(shingle_stats.where(col("strays") > 0)), "shingle"
    )
    in_weight_bounds = (col("reach") >= col("lightest")) & (
        col("weight") <= col("farthest")
    )
    outside_largest = col("class_id") != col("largest")
    is_probe = outside_largest & (
        hash_to_unit_interval("id") * col("strays") < float(probes_per_shingle)
    )
    return candidates.where(in_weight_bounds).select(
        *entries.columns, outside_largest.alias("is_stray"), is_probe.alias("seeks")
    )


def _generate_candidate_pairs(marked_entries: DataFrame) -> DataFrame:
    probes = marked_entries.where("seeks").select(
        "shingle", struct("*").alias("seeker")
    )
    probe = col("seeker")
    is_candidate = (
        (probe["class_id"] != col("class_id"))
        & (probe["weight"] <= col("reach"))
        & (probe["reach"] >= col("weight"))
        & (~col("seeks") | (probe["id"] < col("id")))
    )
    pairs = marked_entries.join(broadcast_if_small(probes), "shingle").where(
        is_candidate
    )
    return pairs.select(probe["id"].alias("source"), col("id").alias("target"))


def _with_cluster_ids(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return _map_ids_to_clusters(
        df.withColumn("class_id", col("id")), "class_id", clusters
    )


def _map_ids_to_clusters(df: DataFrame, column: str, clusters: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their cluster ids. An id without edges maps to itself."""
    labelled = df.join(clusters.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def _filter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(ids.select("id").distinct()), "id", "left_semi"
    )
