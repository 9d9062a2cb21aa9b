"""Detect broadcasts whose viewer counts look artificially inflated (viewbotting).

An organic audience fluctuates between polls and decays after a raid. Fake viewers appear at once,
hold a fixed count and disappear at once. Each of these patterns is a separate signal.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    when,
)

from viewtide.functions.measures import hours_watched
from viewtide.operators.broadcasts import (
    SPIKE_FACTOR,
    SPIKE_MARGIN,
    broadcast_window,
    audience_curves,
)

FLAG_SCORE = 0.6

# Below this viewer count, consecutive polls are often equal by chance.
_MIN_FLAT_VIEWERS = 20
# An organic audience changes by about this fraction per poll, on top of the noise from individual
# viewers. A step is flat, or failing that volatile, if within this many standard deviations.
_TYPICAL_CHANGE = 0.15
_FLAT_DEVIATIONS = 0.35
_VOLATILE_DEVIATIONS = 2.5
# Log odds of an inflated audience: the prior, and each signal's contribution. About 30% of steps
# are flat for an organic audience, versus 80% for an inflated one.
_PRIOR_LOG_ODDS = -6.0
_FLAT_LOG_ODDS = log(0.8 / 0.3)
_VOLATILE_LOG_ODDS = log(0.2 / 0.7)
_EVENT_LOG_ODDS = 3.0
# A spike is sustained if, this many polls later, this fraction of the audience remains.
_HOLD_POLLS = 3
_HOLD_SHARE = 0.9


def score_broadcasts(silver: DataFrame, flag_score: float = FLAG_SCORE) -> DataFrame:
    """Return each broadcast's inflation score from 0 to 1, with the underlying signals.

    `flatness` is the fraction of steps where a large enough audience changed far less than expected
    for its size. `held_leaps` counts sustained spikes, excluding the first polls, when every
    audience grows. `collapses` counts sudden drops that did not recover. `hours_watched` shows the
    potential impact. A high score warrants review but is not proof of inflation.
    """

    def viewers_at(offset: int) -> Column:
        return lead("viewers", offset).over(broadcast_window())

    viewers = col("viewers")
    previous = viewers_at(-1)
    is_eligible = (viewers >= _MIN_FLAT_VIEWERS) & (previous >= _MIN_FLAT_VIEWERS)
    stddev = sqrt(previous + (previous * _TYPICAL_CHANGE) ** 2)
    is_spike = viewers_at(-3).isNotNull() & _exceeds_spike_threshold(
        viewers, greatest(previous, viewers_at(-2))
    )
    is_drop = _exceeds_spike_threshold(previous, viewers) & _exceeds_spike_threshold(
        viewers_at(-2), viewers_at(1)
    )
    steps = audience_curves(silver).withColumns(
        {
            "sizeable": is_eligible,
            "flat": is_eligible
            & (F.abs(viewers - previous) <= stddev * _FLAT_DEVIATIONS),
            "lively": is_eligible
            & (F.abs(viewers - previous) <= stddev * _VOLATILE_DEVIATIONS),
            "held_leap": is_spike & (viewers_at(_HOLD_POLLS) >= viewers * _HOLD_SHARE),
            "collapse": is_drop,
        }
    )
    step_log_odds = (
        when(col("flat"), _FLAT_LOG_ODDS)
        .when(col("lively"), _VOLATILE_LOG_ODDS)
        .otherwise(0)
    )
    steps = steps.withColumn("so_far", F.sum(step_log_odds).over(broadcast_window()))
    steps = steps.withColumn(
        "lowest", least(F.min("so_far").over(broadcast_window()), lit(0))
    )
    flat_count = count_if("flat")
    eligible_count = count_if("sizeable")
    event_count = count_if("held_leap") + count_if("collapse")
    # Inflation may affect only part of a broadcast, so score its flattest run (maximum subarray).
    log_odds = (
        _PRIOR_LOG_ODDS
        + F.max(col("so_far") - col("lowest"))
        + event_count * _EVENT_LOG_ODDS
    )
    signals = steps.groupBy("stream_id").agg(
        count("*").alias("polls"),
        F.max("viewers").alias("peak_viewers"),
        hours_watched(F.sum("viewers")).alias("hours_watched"),
        (flat_count / greatest(eligible_count, lit(1))).alias("flatness"),
        count_if("held_leap").alias("held_leaps"),
        count_if("collapse").alias("collapses"),
        (1 / (1 + exp(-log_odds))).alias("score"),
    )
    return signals.withColumn("flagged", col("score") >= flag_score)


def _exceeds_spike_threshold(high: Column, low: Column) -> Column:
    return (high >= low * SPIKE_FACTOR) & (high >= low + SPIKE_MARGIN)
