"""Merge-on-read tables for streamer data, where each batch would otherwise touch every partition.

Each batch writes only its changes to a separate directory, and readers merge them. Batches are
compacted into one directory, and those directories are compacted in turn, so a read merges a few
dozen directories and a row is rewritten at most three times.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame

from viewtide.sources.warehouse import Table, Warehouse
from viewtide.streaming.sinks import Transform

FOLDERS_PER_FOLD = 16

_BATCH = "batch"
_COMPACTION_LEVELS = (_BATCH, "fold1", "fold2", "fold3")


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table. `combine` merges consecutive change sets, preserving their schema."""

    table: Table
    combine: Transform

    def is_due(self, warehouse: Warehouse, batch_id: int) -> bool:
        """Return whether a batch is uncommitted, raising `ValueError` if it was skipped."""
        committed_ids = warehouse.published(self.table, _BATCH)
        if batch_id not in committed_ids and batch_id < max(
            committed_ids, default=batch_id
        ):
            raise ValueError(
                f"{self.table.name} is at batch {committed_ids[-1]}, so batch {batch_id} is out of order"
            )
        return batch_id not in committed_ids

    def append(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Idempotently commit a batch's changes, then compact any level at the threshold."""
        if self.is_due(warehouse, batch_id):
            warehouse.publish(self.table, _BATCH, batch_id, changes)
        for level, next_level in pairwise(_COMPACTION_LEVELS):
            commit_ids = self._current_folders(warehouse)[level]
            if len(commit_ids) >= FOLDERS_PER_FOLD:
                compacted_df = self.combine(
                    warehouse.read_published(self.table, level, commit_ids)
                )
                warehouse.publish(self.table, next_level, commit_ids[-1], compacted_df)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the table's current state by merging all committed changes."""
        active_commits = self._current_folders(warehouse).items()
        level_dfs = (
            warehouse.read_published(self.table, *level_commits)
            for level_commits in active_commits
        )
        return self.combine(reduce(DataFrame.union, level_dfs))

    def _current_folders(self, warehouse: Warehouse) -> dict[str, list[int]]:
        """Return each level's uncompacted commit IDs. A compaction uses its last batch's ID."""
        active_commits, high_water_mark = {}, -inf
        for level in reversed(_COMPACTION_LEVELS):
            commit_ids = warehouse.published(self.table, level)
            active_commits[level] = [
                commit_id for commit_id in commit_ids if commit_id > high_water_mark
            ]
            high_water_mark = max(active_commits[level], default=high_water_mark)
        return active_commits
