"""Write stored API pages to the landing zone as snapshot rows, one directory per poll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from viewtide.functions.instants import LOCAL_TIMEZONE
from viewtide.operators.pages import page_links, resolve_page_chains
from viewtide.sources.landing import LandingFolder
from viewtide.sources.storage import checkpointed


def land_polls(
    pages_df: DataFrame, landing_dir: str, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Land complete polls not yet in the landing zone, and return a status for every input poll.

    `outcome` is 'skipped' if the poll had already landed, 'failed' if a page is invalid or missing
    (nothing is written for that poll), 'empty' if it has no records, and 'landed' otherwise.
    `status_code` is 500 on failure and 200 otherwise. `landed_rows` is counted in the landing zone.
    """
    landing = LandingFolder(landing_dir, timezone)
    poll_states_df = land_missing_polls(pages_df, landing)
    outcome = (
        when(col("state").isNull(), "skipped")
        .when(col("state") != "complete", "failed")
        .when(col("records") == 0, "empty")
        .otherwise("landed")
    )
    return (
        pages_df.select("poll_ts")
        .distinct()
        .join(poll_states_df, "poll_ts", "left")
        .join(landing.landed_polls(pages_df), "poll_ts", "left")
        .select(
            "poll_ts",
            outcome.alias("outcome"),
            when(outcome == "failed", 500).otherwise(200).alias("status_code"),
            coalesce("landed_rows", lit(0)).alias("landed_rows"),
        )
    )


def land_missing_polls(pages_df: DataFrame, landing: LandingFolder) -> DataFrame:
    """Resolve page chains for polls not yet landed, write complete ones, and return all states.

    Pages of polls that have already landed are not parsed again.
    """
    new_pages_df = landing.not_landed(pages_df)
    poll_states_df = checkpointed(resolve_page_chains(page_links(new_pages_df)))
    landing.write(new_pages_df, poll_states_df)
    return poll_states_df
