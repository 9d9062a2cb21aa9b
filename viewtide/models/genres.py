"""Naive Bayes classifier that predicts a stream's genre from its title."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    get,
    lit,
    log,
    log1p,
    max_by,
    sha2,
    struct,
    unhex,
)

from viewtide.functions.text import is_non_empty, tokenize_words
from viewtide.periods import as_utc
from viewtide.sources.storage import broadcast_if_small, checkpointed

# Pseudo-count of titles added to each word, distributed across genres according to the prior.
_SMOOTHING_TITLES = 5.0
# Sentinel word appended to every title to carry the genre's log prior. No real word is empty.
_PRIOR_WORD = ""


def classify_title_genre(
    clean_df: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict a genre for each title first seen at or after `cutoff`, using only the title.

    The model is trained on earlier titles, labelled with their game's primary genre. It is stored
    as a table of (word, genre) pairs, so the vocabulary can be of any size. Predictions are null
    if there is no training data.
    """
    title_games = checkpointed(
        clean_df.where(is_non_empty("title"))
        .groupBy("title", "game_id")
        .agg((F.min("timestamp") < as_utc(cutoff)).alias("is_early"))
    )
    labels = catalog.select("game_id", get("genres", 0).alias("genre")).dropna()
    word_log_odds = broadcast_if_small(
        _compute_word_log_odds(title_games.where("is_early").join(labels, "game_id"))
    )

    titles = (
        title_games.groupBy("title")
        .agg(F.max("is_early").alias("is_early"))
        .where("not is_early")
    )
    # Use a digest as the join key, since a title can be thousands of characters long.
    titles = titles.select("title", unhex(sha2("title", 256)).alias("digest"))
    words = array_append(_title_words(), _PRIOR_WORD)
    predictions = (
        titles.select("digest", explode(words).alias("word"))
        .join(word_log_odds, "word")
        .groupBy("digest", "genre")
        .agg(F.sum("evidence").alias("score"))
        .groupBy("digest")
        .agg(max_by("genre", struct("score", "genre")).alias("predicted_genre"))
    )
    return titles.join(predictions, "digest", "left").select("title", "predicted_genre")


def _compute_word_log_odds(train_df: DataFrame) -> DataFrame:
    """Return each word's contribution to each genre's log odds, as an integer scaled by 1e6.

    With smoothing towards the prior, a word contributes nothing to a genre it was never seen with,
    so only observed (word, genre) pairs need a row.
    """
    genre_counts = checkpointed(
        train_df.groupBy("genre").agg(count("*").alias("titles"))
    )
    prior = col("titles") / genre_counts.select(F.sum("titles")).scalar()
    priors = genre_counts.select("genre", prior.alias("prior"))
    word_counts = (
        train_df.select("genre", explode(_title_words()).alias("word"))
        .groupBy("word", "genre")
        .agg(count("*").alias("titles"))
    )
    log_odds = log1p(col("titles") / (col("prior") * _SMOOTHING_TITLES))
    word_log_odds = word_counts.join(priors, "genre").select(
        "word", "genre", log_odds.alias("evidence")
    )
    log_priors = priors.select(lit(_PRIOR_WORD), "genre", log("prior"))
    return word_log_odds.union(log_priors).withColumn(
        "evidence", (col("evidence") * 1e6).cast("long")
    )


def _title_words() -> Column:
    return array_distinct(tokenize_words("title"))
