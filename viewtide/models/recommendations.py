"""Recommend new games to streamers using collaborative filtering.

The model is a matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008), fitted on
all streamer-game pairs. It never builds game-game pairs, so none need to be pruned.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, row_number

from viewtide.models.scoring import score_top_games
from viewtide.operators.games import filter_known_user_and_game
from viewtide.sources.storage import broadcast_if_small, checkpointed

NUM_RECOMMENDATIONS = 10

# Item id of a dummy game added to every streamer's history. It gives all streamers one shared
# preference, so recommendations fall back to popularity when there is no other signal.
_COMMON_GAME = 0
_INDEX_BUCKETS = 1024


def recommend_games(
    history: DataFrame,
    suggestions: int = NUM_RECOMMENDATIONS,
    *,
    factors: int = 16,
    confidence: float = 10.0,
    penalty: float = 2.0,
    sweeps: int = 10,
) -> DataFrame:
    """Recommend each streamer's top `suggestions` unplayed games, or all if there are fewer.

    The keyword-only options map to `rank`, `alpha`, `regParam` and `maxIter` of MLlib's ALS.
    """
    interactions = checkpointed(
        filter_known_user_and_game(history).select("user_id", "game_id").distinct()
    )
    if interactions.isEmpty():
        return interactions.selectExpr(
            "user_id", "1 AS position", "game_id", "0D AS score"
        )
    streamers = checkpointed(_assign_integer_ids(interactions, "user_id", "user"))
    games = broadcast_if_small(
        _assign_integer_ids(interactions, "game_id", "item").drop("count")
    )
    pairs = (
        interactions.join(games, "game_id")
        .join(streamers, "user_id")
        .select("user", "item")
    )
    pairs = checkpointed(pairs.union(streamers.select("user", lit(_COMMON_GAME))))

    als = ALS(
        rank=factors,
        alpha=confidence,
        regParam=penalty,
        maxIter=sweeps,
        implicitPrefs=True,
        seed=0,
    )
    num_blocks = max(streamers.rdd.getNumPartitions(), 1)
    model = als.setNumBlocks(num_blocks).fit(pairs.withColumn("rating", lit(1.0)))

    played_items = pairs.groupBy("user").agg(collect_list("item").alias("played"))
    user_factors = model.userFactors.toDF("user", "features").join(played_items, "user")
    item_factors = model.itemFactors.toDF("item", "features").join(games, "item")
    top_games = score_top_games(
        user_factors.join(streamers, "user"), item_factors, suggestions
    )
    return top_games.selectExpr(
        "user_id", "position", "game_id", "double(rating) AS score"
    )


def _assign_integer_ids(
    interactions: DataFrame, key_col: str, id_col: str
) -> DataFrame:
    """Return each key's row `count` and a unique positive id, avoiding a single-partition sort."""
    bucket = pmod(F.hash(key_col), lit(_INDEX_BUCKETS))
    row_num = row_number().over(Window.partitionBy(bucket).orderBy(key_col))
    return (
        interactions.groupBy(key_col)
        .count()
        .withColumn(id_col, row_num * _INDEX_BUCKETS + bucket)
    )
