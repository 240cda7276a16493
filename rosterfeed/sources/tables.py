"""Parquet tables with atomic commits, which a job can safely read and then modify."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfeed.errors import TableError
from rosterfeed.operators.joins import join_splittable
from rosterfeed.sources.files import FileSystemClient
from rosterfeed.sources.scratch import materialize

# Above MAX_PATCHES, the most recent patches are compacted to keep reads cheap. The whole table is
# rewritten only once the total patch size reaches REWRITE_THRESHOLD as a fraction of the base size.
MAX_PATCHES = 16
REWRITE_THRESHOLD = 0.25

TableState = dict[str, Any]


class Batch(NamedTuple):
    """Idempotency key for a write. Batches with the same name must arrive in `number` order."""

    name: str
    number: int = 0


class CommitLog:
    """A log of sequentially numbered JSON commits. The latest lists the current data folders.

    Data is always written to a new folder before it is committed, so a failed or interrupted job
    leaves the previous state intact. Commit files are small and must never be deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = FileSystemClient(spark)
        self._folder = f"{path}/commits"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a listing."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return (
            json.loads(self._files.read_bytes(self._path(number))) if number else None
        )

    def add(self, commit: dict[str, Any], parent: dict[str, Any] | None) -> None:
        """Write the commit that follows `parent`; fail if a concurrent writer already has."""
        number = parent["number"] + 1 if parent else 1
        if not self._is_free(number):
            raise TableError(
                f"another writer has already committed '{self._path(number)}'"
            )
        self._files.write_new(
            self._path(number), json.dumps({**commit, "number": number}).encode()
        )

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._path(number))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"


class StoredTable:
    """A single-writer table with atomic `replace`, `append` and `upsert`.

    Writes never delete committed files, so earlier reads stay valid until `expire` is called.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark)
        self._commits = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._commits.latest() is not None

    def label(self) -> str | None:
        """Return the label set when the table was last created or replaced."""
        return (self._commits.latest() or {}).get("label")

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch` has ever been committed. Always False for None."""
        state = batch and self._commits.latest()
        return bool(state) and state["batches"].get(batch.name, -1) >= batch.number

    def read(self) -> DataFrame:
        state = self._commits.latest()
        if state is None:
            raise TableError(f"no table has been stored at '{self.path}'")
        return self._rows(state)

    def create(self, schema: StructType, label: str | None = None) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(None, None, **self._fresh(schema), label=label)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        batch: Batch | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `rows`, sorted by `order`. `rows` may derive from the table."""
        if not self.has_applied(batch):
            self._replace(rows, self._commits.latest(), label, batch, order)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. An append-only table's `data` folder contains each row exactly once."""
        if self.has_applied(batch):
            return
        self.create(rows.schema)
        state = self._state_for(rows)
        if state["patches"]:
            self._replace(
                self._rows(state).unionByName(rows), state, state["label"], batch
            )
            return
        # A retry overwrites any output left by an attempt that failed before committing.
        rows.write.parquet(
            self._folder(state["base"], state["parts"]), mode="overwrite"
        )
        self._commit(state, batch, parts=state["parts"] + 1)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Replace all stored rows for each key in `rows`, and remove the keys in `delete`.

        Only the changes are written, as a patch that is merged on read. Keys must be non-null and
        use the same columns on every call. Compacted or rewritten data is sorted by `order`
        (default: `keys`), which enables data skipping for selective reads on those columns.
        """
        order = order or keys
        if not self.exists():
            self._replace(rows, None, None, None, order)
            return
        state = self._state_for(rows)
        if state["patches"] and state["keys"] != list(keys):
            raise TableError(
                f"table '{self.path}' is keyed by {state['keys']}, not {list(keys)}"
            )
        patch_df = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(*keys, F.lit(True).alias("_deleted"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patch_entry = self._write_patch(
            patch_df.withColumn("_patch", F.lit(state["number"]))
        )
        state = {
            **state,
            "patches": [*state["patches"], patch_entry],
            "keys": list(keys),
        }

        patch_bytes = sum(size for _, size in state["patches"])
        if len(state["patches"]) <= MAX_PATCHES:
            self._commit(state, None)
        elif patch_bytes < REWRITE_THRESHOLD * self._files.size(
            self._folder(state["base"])
        ):
            self._commit(state, None, patches=self._merge_newest(state, order))
        else:
            self._replace(self._rows(state), state, state["label"], None, order)

    def unused_folders(self) -> list[str]:
        """Return the data folders left by superseded commits and uncommitted writes."""
        state = self._commits.latest()
        referenced = (
            {state["base"], *(name for name, _ in state["patches"])} if state else set()
        )
        folder_names = self._files.names(self._folder())
        return [self._folder(name) for name in folder_names if name not in referenced]

    def expire(self) -> list[str]:
        """Delete the unused folders written by this instance, including all their data.

        Returns the remaining unused folders. These were written by earlier runs and may still have
        active readers, so cleaning them up is left to the table's owner.
        """
        for folder in self.unused_folders():
            self._files.discard(folder)
        return self.unused_folders()

    def _replace(
        self,
        rows: DataFrame,
        state: TableState | None,
        label: str | None,
        batch: Batch | None,
        order: Sequence[str] = (),
    ) -> None:
        new_state = self._fresh(rows.schema)
        _write_sorted(rows, self._folder(new_state["base"], 0), order)
        self._commit(state, batch, **new_state | {"parts": 1, "label": label})

    def _fresh(self, schema: StructType) -> TableState:
        return {
            "schema": schema.jsonValue(),
            "base": self._new_name(),
            "parts": 0,
            "patches": [],
        }

    def _commit(
        self, state: TableState | None, batch: Batch | None, **changes: Any
    ) -> None:
        commit = {"batches": {}, **(state or {}), **changes}
        if batch:
            commit["batches"] = {**commit["batches"], batch.name: batch.number}
        self._commits.add(commit, state)

    def _merge_newest(
        self, state: TableState, order: Sequence[str]
    ) -> list[tuple[str, int]]:
        """Compact the latest patches, stopping at an older one larger than their combined size."""
        remaining = list(state["patches"])
        to_compact = [remaining.pop(), remaining.pop()]
        while remaining and remaining[-1][1] <= sum(size for _, size in to_compact):
            to_compact.append(remaining.pop())
        patches = self._patches({**state, "patches": to_compact})
        return [
            *remaining,
            self._write_patch(
                _filter_to_latest_patch(patches, patches, state["keys"]), order
            ),
        ]

    def _write_patch(
        self, rows: DataFrame, order: Sequence[str] = ()
    ) -> tuple[str, int]:
        name = self._new_name()
        _write_sorted(rows, self._folder(name, 0), order)
        return name, self._files.size(self._folder(name))

    def _new_name(self) -> str:
        self._files.make_folder(self.path)
        return self._files.new_folder(self._folder()).rpartition("/")[2]

    def _folder(self, *segments: str | int) -> str:
        return "/".join([self.path, "data", *map(str, segments)])

    def _state_for(self, rows: DataFrame) -> TableState:
        state = self._commits.latest()
        table_schema = StructType.fromJson(state["schema"])
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise TableError(
                f"table '{self.path}' takes rows of {table_schema.simpleString()}"
            )
        return state

    def _patches(self, state: TableState) -> DataFrame:
        patch_schema = StructType.fromJson(state["schema"]).add("_deleted", "boolean")
        folders = (self._folder(name, 0) for name, _ in state["patches"])
        return self.spark.read.schema(patch_schema.add("_patch", "integer")).parquet(
            *folders
        )

    def _rows(self, state: TableState) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        part_paths = (
            self._folder(state["base"], part) for part in range(state["parts"])
        )
        base_df = self.spark.read.schema(schema).parquet(*part_paths)
        if not state["patches"]:
            return base_df
        patches = self._patches(state)
        versions_df = base_df.unionByName(
            patches.filter(~F.col("_deleted")), allowMissingColumns=True
        )
        return _filter_to_latest_patch(versions_df, patches, state["keys"]).select(
            *schema.names
        )


def _filter_to_latest_patch(
    versions_df: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows from each key's latest patch, and the base rows of unpatched keys."""
    latest_patch_df = patches.groupBy(*keys).agg(F.max("_patch").alias("_newest"))
    joined_df = join_splittable(versions_df, latest_patch_df, keys, "left")
    return joined_df.filter(F.col("_patch").eqNullSafe(F.col("_newest"))).drop(
        "_newest"
    )


def _write_sorted(rows: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write Parquet sorted by `order`, with Bloom filters on those columns.

    Scans can then skip data using min/max statistics for ranges and Bloom filters for IN lists.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in order:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "10"
    (rows.orderBy(*order) if order else rows).write.options(**options).parquet(folder)


def overwrite_day_partitions(
    df: DataFrame, path: str, partition_column: str, days: Sequence[date]
) -> None:
    """Overwrite the given days of a date-partitioned dataset, leaving other partitions unchanged.

    Each day is written as one file. Partitions that no longer have rows are emptied, which dynamic
    partition overwrite alone would not do.
    """
    spark = df.sparkSession
    fs = FileSystemClient(spark)
    fs.make_folder(path)
    stale_partitions = set(fs.names(path)) & {
        f"{partition_column}={day}" for day in days
    }
    for partition in stale_partitions:
        fs.check_replaceable(f"{path}/{partition}", ".parquet")
    if stale_partitions:
        df = materialize(df)
        stale_partitions -= {
            f"{partition_column}={day}"
            for (day,) in df.select(partition_column).distinct().collect()
        }
    num_tasks = min(len(days), spark.sparkContext.defaultParallelism)
    writer = df.repartition(num_tasks, partition_column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
    for partition in sorted(stale_partitions):
        df.drop(partition_column).limit(0).write.parquet(
            f"{path}/{partition}", mode="overwrite"
        )
