"""Upsert micro-batches into plain Parquet using merge-on-read.

Rewriting a large table for every batch would cost far more than the batch itself. Instead, each batch
writes its own folder and the folders are merged on read. To limit the folder count, every eight folders
at the same level are compacted into one, so a row is rewritten only a logarithmic number of times.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from statloom.operators.ranking import first_per_group
from statloom.sources.filesystem import (
    list_complete_folders,
    remove_created_folders,
    write_folder,
)
from statloom.sources.tables import small_table

FOLDERS_PER_COMPACTION = 8

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_max_by(keys: Sequence[str], *order_by: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``order_by`` values for each key."""
    return lambda df: first_per_group(df, keys, [desc(name) for name in order_by])


class UpsertTable:
    """A Parquet table that applies each batch exactly once.

    ``merge`` combines rows with equal keys and must give the same result regardless of how rows
    were partially merged. Without it the table is append-only. ``prune`` drops stale but
    harmless rows and is applied only during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: MergeFunction = lambda df: df,
        folders_per_merge: int = FOLDERS_PER_COMPACTION,
        prune: MergeFunction = lambda df: df,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.merge = merge
        self._folders_per_merge = folders_per_merge
        self._prune = prune

    def upsert(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, unless it was committed before a restart, and return its stored rows."""
        folders = self._folders()
        if (batch_id, batch_id) in folders:
            # A stateful query commits its state only if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return self._scan([folders[batch_id, batch_id]])
        if any(last >= batch_id for _, last in folders):
            raise RuntimeError(
                f"{self.location} is ahead of batch {batch_id}: it belongs to another checkpoint"
            )
        self._compact_before(batch_id, folders)
        return self._scan([self._write(batch_df, batch_id, batch_id)])

    def read(self) -> DataFrame:
        """Return the merged contents of the active folders."""
        return self.merge(
            self._scan(list(_get_active_folders(self._folders()).values()))
        )

    def _compact_before(
        self, batch_id: int, folders: dict[tuple[int, int], str]
    ) -> None:
        active, n_batches = _get_active_folders(folders), 1
        while batch_id and batch_id % (n_batches * self._folders_per_merge) == 0:
            n_batches *= self._folders_per_merge
        to_compact = [
            folder
            for (first, _), folder in active.items()
            if first >= batch_id - n_batches
        ]
        if n_batches == 1 or len(to_compact) < 2:
            return
        # Folders superseded by the previous compaction are deleted only now, so readers had time to finish.
        remove_created_folders(self.spark, set(folders.values()) - set(active.values()))
        self._write(
            self._prune(self.merge(self._scan(to_compact))),
            batch_id - n_batches,
            batch_id - 1,
        )

    def _write(self, df: DataFrame, first_batch: int, last_batch: int) -> str:
        return write_folder(
            self.spark,
            self.location,
            f"{first_batch:010d}-{last_batch:010d}",
            df.write.parquet,
        )

    def _folders(self) -> dict[tuple[int, int], str]:
        """Return the committed folders, keyed by their first and last batch IDs."""
        folders_by_name = list_complete_folders(self.spark, self.location)
        return {
            tuple(map(int, name.split("-"))): folder
            for name, folder in folders_by_name.items()
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def _get_active_folders(
    folders: dict[tuple[int, int], str],
) -> dict[tuple[int, int], str]:
    """Return the folders that have not been superseded by compaction."""
    active, last_covered = {}, -1
    for first, last in sorted(
        folders, key=lambda batch_range: (batch_range[0], -batch_range[1])
    ):
        if first > last_covered:
            active[first, last], last_covered = folders[first, last], last
    return active
