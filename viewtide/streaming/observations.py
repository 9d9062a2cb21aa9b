"""An append-only table of observations, deduplicated by stream and poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from viewtide.operators.cleaning import with_poll_date
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse
from viewtide.streaming import sinks

_KEY_COLUMNS = {"stream_id": "string", "timestamp": "timestamp"}
_VALUE_COLUMNS = {"user_id": "string", "game_id": "string", "viewer_count": "bigint"}

OBSERVATIONS = Table(
    "observations",
    {**_KEY_COLUMNS, **_VALUE_COLUMNS},
    {**POLL_DATE, "batch_id": "bigint"},
)


def append_observations(warehouse: Warehouse, silver: DataFrame) -> None:
    """Append new observations, deduplicating against all earlier batches with no time limit.

    Across batches, the first record for a key is kept. Within a batch, deduplication is
    deterministic, so a batch retried after a failure writes the same rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(*_KEY_COLUMNS).agg(
            F.max(struct(*_VALUE_COLUMNS)).alias("chosen")
        )
        observations = with_poll_date(deduplicated.select(*_KEY_COLUMNS, "chosen.*"))
        sinks.append_new_records(
            warehouse, OBSERVATIONS, observations, batch_id, ["timestamp", "stream_id"]
        )

    valid_df = silver.where(col("stream_id").isNotNull()).select(*OBSERVATIONS.columns)
    sinks.for_each_batch(valid_df, warehouse, OBSERVATIONS, write_batch)
