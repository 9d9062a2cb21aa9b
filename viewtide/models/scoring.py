"""Exact top-k scoring of each streamer's unplayed games under a latent factor model.

A rating is the inner product of a streamer's and a game's factors, so it is bounded by the product
of their norms (Teflioudi, Gemulla and Mykytiuk, 2015). The games with the largest norms are scored
first, which gives each streamer a threshold: their k-th best rating. The remaining games are pruned
if their norm is too small to reach the threshold, and only ratings that reach it are shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from viewtide.operators.ordering import top_rows
from viewtide.sources.storage import broadcast_if_small, checkpointed, written

BLOCK_ROWS = 4096

_STREAMER_BATCH_SIZE = 64
# Ratings are float32. Each factor can add this much rounding error, relative to the norms' product.
_FLOAT32_EPSILON = 2.0**-23


def score_top_games(streamers: DataFrame, games: DataFrame, k: int) -> DataFrame:
    """Return the top `k` games for each `user_id`, with their `rating` and `position`.

    Both inputs need a `features` column. `games` also needs `game_id`, which breaks ties, and an
    `item` index. The `played` column of `streamers` lists the items to exclude.
    """
    streamers = checkpointed(streamers.select("user_id", "features", "played"))
    games = checkpointed(
        games.select("game_id", "item", "features", _feature_norm().alias("length"))
    )
    top_norm_games = checkpointed(
        games.orderBy(desc("length"), "game_id").limit(BLOCK_ROWS)
    )
    unbounded = streamers.withColumns({"bar": lit(-np.inf), "length": lit(0.0)})
    initial_scores = written(_score_candidates(unbounded, top_norm_games, k))

    threshold = when(count("*") == k, F.min("rating")).otherwise(-np.inf)
    thresholds = initial_scores.groupBy("user_id").agg(threshold.alias("bar"))
    bounded = streamers.join(thresholds, "user_id", "left").fillna({"bar": -np.inf})
    margin = 1 + size("features") * _FLOAT32_EPSILON
    min_norm = greatest(try_divide("bar", _feature_norm() * margin), lit(0.0))
    bounded = bounded.withColumn("length", min_norm)
    other_games = games.join(
        broadcast(top_norm_games.select("item")), "item", "left_anti"
    )
    pending = checkpointed(
        bounded.where(min_norm <= other_games.select(F.max("length")).first()[0])
    )
    candidates = initial_scores
    if not pending.isEmpty():
        candidates = initial_scores.union(
            _score_candidates(
                _partition_by_norm(pending), _partition_by_norm(other_games), k
            )
        )
    return top_rows(candidates, k, [desc("rating"), "game_id"], per=["user_id"])


def _feature_norm() -> Column:
    squares = transform("features", lambda factor: F.pow(factor, 2))
    return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))


def _partition_by_norm(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows by norm, with enough partitions to use all cores."""
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(num_partitions, "length").sortWithinPartitions(
        "length"
    )


def _pack_arrow_blocks(df: DataFrame) -> DataFrame:
    """Serialize consecutive rows into Arrow blocks, each with its minimum and maximum `length`."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write(block)
                bounds = pc.min_max(block["length"]).as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"block": bytes(sink.getvalue()), **bounds}]
                )

    return df.mapInArrow(pack_batches, "block binary, min double, max double")


def _score_candidates(streamers: DataFrame, games: DataFrame, k: int) -> DataFrame:
    """Return each streamer's top `k` games per block, among those that reach the threshold `bar`.

    A streamer's `length` is the minimum game norm needed to reach it. The helpers are nested so that
    they are serialized with the job, and executors do not need this library installed.
    """

    def to_factor_matrix(block: pa.RecordBatch) -> np.ndarray:
        return block["features"].flatten().to_numpy().reshape(block.num_rows, -1)

    def find_candidates(
        estimates: np.ndarray, thresholds: np.ndarray, tolerance: np.ndarray
    ) -> list[np.ndarray]:
        """Return the row and column indices of the estimates that could be in their row's top k."""
        candidate_rows = np.flatnonzero(estimates.max(axis=1) >= thresholds - tolerance)
        estimates = estimates[candidate_rows]
        thresholds = thresholds[candidate_rows]
        if k < estimates.shape[1]:
            thresholds = np.maximum(thresholds, np.partition(estimates, -k)[:, -k])
        # Played games are masked with -inf, so they are excluded even when there is no threshold.
        cutoffs = np.maximum(
            thresholds - tolerance[candidate_rows], np.finfo(np.float32).min
        )
        rows, columns = np.divmod(
            np.flatnonzero(estimates >= cutoffs[:, None]), estimates.shape[1]
        )
        return [candidate_rows[rows], columns]

    def score_block_pair(
        users: pa.RecordBatch, items: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Shortlist by matrix product, then sum sequentially so ratings are block-independent."""
        user_factors = to_factor_matrix(users)
        item_factors = to_factor_matrix(items)
        thresholds = users["bar"].to_numpy().astype(np.float32)
        upper_bounds = (
            np.linalg.norm(user_factors.astype(float), axis=1)
            * pc.max(items["length"]).as_py()
        )
        tolerance = (
            4 * user_factors.shape[1] * _FLOAT32_EPSILON * upper_bounds
        ).astype(np.float32)
        played_columns = pc.index_in(users["played"].flatten(), items["item"])
        played_rows = (
            pc.list_parent_indices(users["played"])
            .filter(played_columns.is_valid())
            .to_numpy()
        )
        played_columns = played_columns.drop_null().to_numpy()
        results = []
        for start in range(0, users.num_rows, _STREAMER_BATCH_SIZE):
            user_slice = slice(start, start + _STREAMER_BATCH_SIZE)
            estimates = user_factors[user_slice] @ item_factors.T
            played_slice = slice(
                *np.searchsorted(played_rows, [start, user_slice.stop])
            )
            estimates[
                played_rows[played_slice] - start, played_columns[played_slice]
            ] = -np.inf
            rows, columns = find_candidates(
                estimates, thresholds[user_slice], tolerance[user_slice]
            )
            ratings = np.cumsum(
                user_factors[user_slice][rows] * item_factors[columns], axis=1
            )[:, -1]
            is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            top_indices = np.lexsort((columns, -ratings, rows))[is_top_k]
            results.append(
                (rows[top_indices] + start, columns[top_indices], ratings[top_indices])
            )
        rows, columns, ratings = map(np.concatenate, zip(*results, strict=True))
        ids = {
            "user_id": users["user_id"].take(rows),
            "game_id": items["game_id"].take(columns),
        }
        return pa.record_batch({**ids, "rating": ratings})

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                users, items = (
                    next(pa.ipc.open_stream(block.as_py())) for block in pair
                )
                yield score_block_pair(users, items.sort_by("game_id"))

    users = _pack_arrow_blocks(streamers).selectExpr("block AS users", "min AS needed")
    items = broadcast_if_small(
        _pack_arrow_blocks(games).selectExpr("block AS items", "max AS longest")
    )
    block_pairs = users.join(items, col("longest") >= col("needed")).select(
        "users", "items"
    )
    return block_pairs.mapInArrow(
        score_batches, "user_id string, game_id string, rating float"
    )
