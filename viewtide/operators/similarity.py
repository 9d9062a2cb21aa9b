"""Jaccard similarity join of games, based on their sets of streamers.

Comparing all pairs of games, globally or per streamer, would be quadratic. Instead:

1. Prefix filtering: if a pair must share m streamers, each game can drop its m - 1 most frequent
   streamers and the pair will still match. m grows with the set sizes, so streamers who play many
   games only produce a candidate pair if there are enough of them to reach the threshold.
2. Sketch filtering: each game is represented by a bottom-k sketch, its streamers with the smallest
   hashes. Pairs with too little sketch overlap are pruned. This is exact for sets of size <= k.
3. Verification: the exact similarity of the remaining pairs is computed on the full sets.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    xxhash64,
)

from viewtide.operators.games import filter_known_user_and_game
from viewtide.operators.ordering import top_rows
from viewtide.sources.storage import broadcast_if_small, checkpointed

MIN_SIMILARITY = Fraction(1, 5)
MIN_STREAMERS = 5

# Sketches are sized so that a pair at the threshold has an expected sketch overlap of at least 32.
# A false negative needs an overlap four standard deviations below that: a few times in 100,000.
_EXPECTED_MATCHES = 32
_DEVIATIONS = 4


def similar_games(
    silver: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_streamers: int = MIN_STREAMERS,
) -> DataFrame:
    """Return game pairs whose streamer sets have a Jaccard similarity of at least `min_similarity`.

    `shared_streamers` and `similarity` are exact, and there are no false positives.
    """
    game_streamers = checkpointed(
        filter_known_user_and_game(silver).select("game_id", "user_id").distinct()
    )
    candidates = broadcast_if_small(
        candidate_pairs(game_streamers, min_similarity, min_streamers)
    )
    overlaps = (
        game_streamers.toDF("small", "user_id")
        .join(candidates, "small")
        .join(
            game_streamers.toDF("large", "user_id"), ["large", "user_id"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_streamers"))
    )
    intersection_size = col("shared_streamers")
    union_size = col("small_size") + col("large_size") - intersection_size
    meets_threshold = (
        intersection_size * min_similarity.denominator
        >= union_size * min_similarity.numerator
    )
    return overlaps.where(meets_threshold).select(
        least("small", "large").alias("game_id_a"),
        greatest("small", "large").alias("game_id_b"),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def candidate_pairs(
    game_streamers: DataFrame, min_similarity: Fraction, min_streamers: int
) -> DataFrame:
    """Generate candidate (`small`, `large`) game pairs from distinct (game id, user id) rows."""
    pairs = _prefix_filter_pairs(game_streamers, min_similarity, min_streamers)
    sketch_size = ceil(_EXPECTED_MATCHES / min_similarity)
    sketch_rows = top_rows(
        game_streamers, sketch_size, [xxhash64("user_id"), "user_id"], per=["game_id"]
    )
    sketches = checkpointed(sketch_rows.groupBy("game_id").agg(collect_list("user_id")))

    sample_rate = least(sketch_size / col("large_size"), lit(1.0))
    expected_overlap = (
        _min_overlap(col("small_size") + col("large_size"), min_similarity)
        * sample_rate
    )
    overlap = F.size(array_intersect("small_sketch", "large_sketch"))
    return (
        pairs.join(sketches.toDF("small", "small_sketch"), "small")
        .join(sketches.toDF("large", "large_sketch"), "large")
        .where(
            overlap
            >= floor(
                expected_overlap
                - _DEVIATIONS * sqrt(expected_overlap * (1 - sample_rate))
            )
        )
        .select(*pairs.columns)
    )


def _min_overlap(combined_size: Column, min_similarity: Fraction) -> Column:
    """Return m, the overlap that two sets of this combined size need to reach `min_similarity`."""
    numerator, denominator = min_similarity.as_integer_ratio()
    return F.ceil(combined_size * numerator / (denominator + numerator))


def _prefix_filter_pairs(
    game_streamers: DataFrame, min_similarity: Fraction, min_streamers: int
) -> DataFrame:
    """Return game pairs whose prefixes (their least frequent streamers) share a streamer."""
    numerator, denominator = min_similarity.as_integer_ratio()
    size, rank = col("size"), col("place")
    ranked = _with_frequency_ranks(game_streamers).where(
        (size >= min_streamers) & (rank * denominator >= size * numerator)
    )
    probe_prefixes = checkpointed(ranked.select("game_id", "size", "place", "user_id"))
    index_prefixes = probe_prefixes.where(
        rank >= _min_overlap(size * 2, min_similarity)
    )

    small_size = col("small_size")
    large_size = col("large_size")
    tie_breaker = (small_size == large_size) & (col("small") < col("large"))
    required_overlap = _min_overlap(small_size + large_size, min_similarity)
    return (
        index_prefixes.toDF("small", "small_size", "small_place", "user_id")
        .join(
            probe_prefixes.toDF("large", "large_size", "large_place", "user_id"),
            "user_id",
        )
        .where((small_size < large_size) | tie_breaker)
        .where(least("small_place", "large_place") >= required_overlap)
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _with_frequency_ranks(game_streamers: DataFrame) -> DataFrame:
    """Add each game's streamer count (`size`) and each streamer's frequency rank (`place`).

    The rank is the number of the game's streamers who play at least as many games. Streamers are
    grouped into tiers by game count, so only each game's tiers need sorting.
    """
    frequencies = game_streamers.join(
        game_streamers.groupBy("user_id").agg(count("*").alias("games")), "user_id"
    )
    game_window = Window.partitionBy("game_id")
    tier_size = count("*")
    tiers = frequencies.groupBy("game_id", "games").agg(
        F.sum(tier_size).over(game_window).alias("size"),
        F.sum(tier_size).over(game_window.orderBy(desc("games"))).alias("place"),
    )
    return frequencies.join(broadcast_if_small(tiers), ["game_id", "games"])
