"""Validate landed rows against the strict rules and quarantine failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, count_if, split

from viewtide import schemas
from viewtide.operators.cleaning import (
    Rules,
    filter_invalid_rows,
    filter_valid_rows,
    strict_rules,
)
from viewtide.session import run_concurrently
from viewtide.sources.warehouse import Table, Warehouse

ACCEPTED = Table("accepted_snapshots", schemas.SNAPSHOT)
QUARANTINE = Table("quarantined_snapshots", {**schemas.SNAPSHOT, "reasons": "string"})
RULE_FAILURES = Table("rule_failures", {"rule": "string", "failures": "bigint"})


def validate_snapshots(
    warehouse: Warehouse, df: DataFrame, rules: Rules | None = None
) -> None:
    """Write each full row to the accepted or quarantine table, and count failures per rule."""
    rules = strict_rules() if rules is None else rules

    def write_valid_rows() -> None:
        warehouse.replace(ACCEPTED, filter_valid_rows(df, rules))

    def quarantine_invalid_rows() -> None:
        warehouse.replace(QUARANTINE, filter_invalid_rows(df, rules))
        reasons = split("reasons", ",")
        counts_df = warehouse.read(QUARANTINE).agg(
            *(count_if(array_contains(reasons, name)).alias(name) for name in rules)
        )
        warehouse.replace(
            RULE_FAILURES, counts_df.unpivot([], list(rules), "rule", "failures")
        )

    run_concurrently(warehouse.spark, [write_valid_rows, quarantine_invalid_rows])
