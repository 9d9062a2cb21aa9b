"""Assemble polls from pages that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide import schemas
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.pages import PAGE_KEY, resolve_page_chains, with_links
from viewtide.sources.landing import LandingFolder
from viewtide.sources.storage import checkpointed
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse
from viewtide.streaming import sinks

RECEIVED_PAGES = Table(
    "received_pages",
    {**schemas.API_PAGE, "records": "int", "link": "string"},
    {**POLL_DATE, "batch_id": "bigint"},
)
POLL_STATES = Table(
    "poll_states",
    {"poll_ts": "timestamp", "state": "string", "pages": "bigint", "records": "bigint"},
    POLL_DATE,
)


def assemble_polls(
    warehouse: Warehouse, pages: DataFrame, landing: LandingFolder
) -> None:
    """Ingest a page stream and land each poll's records once, when its page chain is complete.

    Pages are staged in a table with their pagination links, so pending polls have no size limit
    or timeout, and resolving a chain again does not require reparsing JSON.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_pages = with_poll_date(
            with_links(batch_df).dropDuplicates(PAGE_KEY), "poll_ts"
        )
        sinks.append_new_records(
            warehouse, RECEIVED_PAGES, incoming_pages, batch_id, PAGE_KEY
        )
        received_pages = warehouse.read(RECEIVED_PAGES)
        new_pages = received_pages.where(col("batch_id") == batch_id)
        affected_pages = received_pages.where(
            sinks.build_partition_filter_from_rows(new_pages, "poll_date")
        )
        polls = checkpointed(resolve_page_chains(affected_pages))
        landing.write(affected_pages, landing.not_landed(polls))
        warehouse.replace_partitions(POLL_STATES, with_poll_date(polls, "poll_ts"))

    sinks.for_each_batch(pages, warehouse, POLL_STATES, process_batch)
