"""Predict each streamer's probability of going live again soon."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    when,
)

from viewtide.models.linear import fit_linear_score
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.filters import filter_before
from viewtide.periods import as_utc
from viewtide.sources.storage import checkpointed

HORIZON_DAYS = 3


def predict_streamer_return(
    silver: DataFrame, cutoff: datetime, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate each streamer's probability of being live within `horizon_days` after `cutoff`.

    `cutoff` must be a UTC midnight, and only earlier rows are used. A logistic regression is
    trained on features as of one horizon earlier, for which the labels are known. If the history
    is too short to contain both classes, every streamer gets the smoothed base rate.
    """
    history = with_poll_date(
        filter_before(silver, cutoff).where(col("user_id").isNotNull())
    )
    active_days = checkpointed(history.select("user_id", "poll_date").distinct())
    cutoff_date = as_utc(cutoff).date()

    labelled_df = _build_activity_features(
        active_days, cutoff_date - timedelta(days=horizon_days), horizon_days
    )
    train_df = checkpointed(labelled_df.select("features", "label"))
    total_count, positive_count = train_df.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < total_count:
        log_odds = fit_linear_score(
            LogisticRegression(regParam=0.01, tol=1e-4), train_df
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((positive_count + 1) / (total_count + 2))
    streamers = _build_activity_features(active_days, cutoff_date, horizon_days)
    return streamers.select(
        "user_id", "active_days", probability.alias("return_probability")
    )


def _build_activity_features(
    active_days: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build features from activity before `as_of_date`; `label` marks activity on or after it.

    The features are rates and recent counts, so they stay comparable as the history grows.
    """
    age = datediff(lit(as_of_date), "poll_date")
    past_age = when(age > 0, age)
    active_day_count = count(past_age)
    features = array(
        (active_day_count - 0.5) / (F.max(past_age) + 2),
        log(F.min(past_age)),
        count_if(past_age <= horizon_days),
        count_if(past_age <= 7),
        count_if(past_age.between(8 - horizon_days, 7)),
    )
    streamer_features = active_days.groupBy("user_id").agg(
        active_day_count.alias("active_days"),
        features.alias("features"),
        F.max((age <= 0).cast("double")).alias("label"),
    )
    return streamer_features.where(col("active_days") > 0)
