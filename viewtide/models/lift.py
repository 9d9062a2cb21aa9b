"""Estimate each game's effect on viewership, controlling for streamer popularity.

The model is a ridge regression with one effect per streamer and one per game:

    mean ln(1 + viewers) of a streamer in a game = overall mean + streamer effect + game effect.

Given the game effects, each streamer's effect has a closed form, so streamers are eliminated and
the remaining equations, one per game, are solved by preconditioned conjugate gradients. Effects
stay in DataFrames throughout; only a few dot products are collected per iteration.
"""

from collections.abc import Callable
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, exp, lit, log1p

from viewtide.operators.games import filter_known_user_and_game
from viewtide.sources.storage import checkpointed, fits_broadcast

TOLERANCE = 1e-8
MAX_STEPS = 1000


def game_audience_lift(silver: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each game's streamer count and `lift`, the multiplier on its streamers' audience."""
    pairs = checkpointed(
        filter_known_user_and_game(silver)
        .where(col("viewer_count") >= 0)
        .groupBy("user_id", "game_id")
        .agg(avg(log1p("viewer_count")).alias("level"))
    )
    # Every iteration groups the pairs by streamer, so repartition and cache to shuffle only once.
    by_streamer = pairs.repartition(max(pairs.rdd.getNumPartitions(), 1), "user_id")
    by_streamer = by_streamer.sortWithinPartitions("user_id").persist()
    try:
        games = _solve_conjugate_gradient(
            by_streamer, _initial_state(by_streamer), tolerance
        )
    finally:
        by_streamer.unpersist()
    return games.select("game_id", "streamers", exp("effect").alias("lift"))


def _streamer_shrinkage_weight() -> Column:
    """Return the weight 1 / (n + 1) that maps a streamer's summed values to their ridge effect."""
    return 1 / (count("*").over(Window.partitionBy("user_id")) + 1)


def _streamer_residual(value: Column) -> Column:
    """Return a pair's value minus the streamer effect fitted to those values."""
    return (
        value
        - F.sum(value).over(Window.partitionBy("user_id"))
        * _streamer_shrinkage_weight()
    )


def _initial_state(pairs: DataFrame) -> DataFrame:
    centred = pairs.withColumn(
        "level", col("level") - pairs.select(avg("level")).scalar()
    )
    terms = centred.select(
        "game_id",
        _streamer_residual(col("level")).alias("residual"),
        (1 - _streamer_shrinkage_weight()).alias("diagonal"),
    )
    games = terms.groupBy("game_id").agg(
        count("*").alias("streamers"),
        (F.sum("diagonal") + 1).alias("diagonal"),
        F.sum("residual").alias("residual"),
        lit(0.0).alias("effect"),
    )
    return checkpointed(
        games.withColumn("direction", col("residual") / col("diagonal"))
    )


def _solve_conjugate_gradient(
    pairs: DataFrame, games: DataFrame, tolerance: float
) -> DataFrame:
    """Run conjugate gradient until every game's preconditioned residual is within `tolerance`."""
    apply_operator = _build_linear_operator(pairs, games)
    for _ in range(MAX_STEPS):
        games = checkpointed(apply_operator(games))
        max_residual, residual_norm, image_norm, cross_term, curvature = (
            games.selectExpr(
                "max(abs(residual / diagonal))",
                "sum(residual * residual / diagonal)",
                "sum(image * image / diagonal)",
                "sum(residual * image / diagonal)",
                "sum(direction * image)",
            ).first()
        )
        if not curvature:
            return games
        alpha = residual_norm / curvature
        if not isfinite(alpha):
            raise ArithmeticError("The lift model met a value that is not finite")
        beta = 1 + alpha * (alpha * image_norm - 2 * cross_term) / residual_norm
        games = games.withColumns({"step": lit(alpha), "turn": lit(beta)}).selectExpr(
            "game_id",
            "streamers",
            "diagonal",
            "effect + step * direction AS effect",
            "residual - step * image AS residual",
            "(residual - step * image) / diagonal + turn * direction AS direction",
        )
        if max_residual <= tolerance:
            return games
    raise ArithmeticError(f"The lift model did not converge in {MAX_STEPS} steps")


def _build_linear_operator(
    pairs: DataFrame, games: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds `image`, the product of the system matrix and `direction`."""
    can_broadcast = fits_broadcast(games.select("game_id", "direction"))
    term = _streamer_residual(col("direction")).alias("image")
    sums = [
        F.sum(name).alias(name)
        for name in [*games.columns, "image"]
        if name != "game_id"
    ]

    def apply_operator(state: DataFrame) -> DataFrame:
        directions = state.select("game_id", "direction")
        pair_directions = pairs.join(
            broadcast(directions) if can_broadcast else directions, "game_id"
        )
        penalty = state.selectExpr("*", "direction AS image")
        terms = penalty.unionByName(
            pair_directions.select("game_id", term), allowMissingColumns=True
        )
        return terms.groupBy("game_id").agg(*sums)

    return apply_operator
