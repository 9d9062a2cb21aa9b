"""Ranking, top-N and event ordering that avoid sorting a whole table in a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from viewtide.functions.instants import utc_date
from viewtide.sources.storage import broadcast_if_small, checkpointed


def with_dense_ranks(
    df: DataFrame, rank_measures: Mapping[str, str], per: Sequence[str] = ()
) -> DataFrame:
    """Add a dense rank for each entry of `rank_measures` (output column to integer measure).

    Each `per` group is ranked separately, in descending order from rank 1, with nulls last. Only
    the distinct values are sorted, then joined back. Their cardinality stays low at any scale:
    integers whose absolute values sum to T have at most 2 * sqrt(T) + 1 distinct values.
    """
    df = checkpointed(df)
    distinct_values = df.unpivot(
        list(per), list(rank_measures.values()), "measure", "_value"
    ).distinct()
    rank = row_number().over(
        Window.partitionBy(*per, "measure").orderBy(desc("_value"))
    )
    ranked_values = broadcast_if_small(distinct_values.withColumn("place", rank))
    for rank_col, measure in rank_measures.items():
        join_keys = {**{f"_per_{name}": name for name in per}, "_value": measure}
        rank_lookup = (
            ranked_values.where(col("measure") == measure)
            .drop("measure")
            .toDF(*join_keys, rank_col)
        )
        join_conditions = [
            col(name).eqNullSafe(col(key)) for key, name in join_keys.items()
        ]
        df = df.join(rank_lookup, join_conditions, "left").drop(*join_keys)
    return df


def top_rows(
    df: DataFrame,
    limit: int,
    sort_cols: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` rows, overall or for each `per` group, numbered in `position`.

    Each task applies the limit locally, so large groups are truncated before the shuffle.
    """
    candidates = df if per else df.orderBy(*sort_cols).limit(limit)
    position = row_number().over(Window.partitionBy(*per).orderBy(*sort_cols))
    return candidates.withColumn("position", position).where(col("position") <= limit)


def build_timeline(
    events: DataFrame,
    time_col: str,
    *tie_breakers: str,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sequence events, such as polls or refreshes, by time. The full sort key must be unique.

    Adds a 1-based `position`; `previous` and `next`, the adjacent events as structs; and a running
    total for each entry of `running` (output column to non-null amount column). Events are sorted
    within daily partitions, and one summary row per day supplies the offsets and adjacent events
    across day boundaries.
    """
    sort_cols = [time_col, *tie_breakers]
    event = struct(
        *sort_cols, *(name for name in events.columns if name not in sort_cols)
    )
    amounts = {"position": lit(1), **(running or {})}
    dated_events = checkpointed(events).withColumn("_day", utc_date(time_col))

    cross_day_window = Window.orderBy("_day")
    daily_summary = dated_events.groupBy("_day").agg(
        struct(
            lag(F.max(event)).over(cross_day_window).alias("previous"),
            lead(F.min(event)).over(cross_day_window).alias("next"),
            *(
                (F.sum(F.sum(amount)).over(cross_day_window) - F.sum(amount)).alias(
                    name
                )
                for name, amount in amounts.items()
            ),
        ).alias("_carried")
    )

    day_window = Window.partitionBy("_day").orderBy(*sort_cols)
    carryover = col("_carried")
    new_cols = {
        "previous": coalesce(lag(event).over(day_window), carryover["previous"]),
        "next": coalesce(lead(event).over(day_window), carryover["next"]),
        **{
            name: carryover[name] + F.sum(amount).over(day_window)
            for name, amount in amounts.items()
        },
    }
    return (
        dated_events.join(daily_summary, "_day")
        .withColumns(new_cols)
        .select(*events.columns, *new_cols)
    )
