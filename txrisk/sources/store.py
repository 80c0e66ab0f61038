"""A versioned table store with atomic multi-table commits.

Data is always written to new subdirectories. A small versioned manifest, written last, lists the current ones, so a
job that fails midway leaves the previous output complete and readable. Nothing is overwritten or deleted;
`TableStore.superseded` lists the directories that a retention job can remove.

Tables that are looked up by key are written with Spark's `partitionBy` on a hash bucket of that key, so lookups for a
small batch of keys benefit from partition pruning.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from txrisk.session import get_shuffle_partitions
from txrisk.sources import files, scratch
from txrisk.sources.tables import create_local_table

# Each append or upsert writes only its own rows, as a new delta part. Above MAX_PARTS parts, the deltas are compacted
# to keep reads cheap. The base (first) part is only rewritten once the deltas reach REWRITE_FRACTION of its size.
MAX_PARTS = 16
REWRITE_FRACTION = 0.25

# Tables get one bucket per shuffle partition, with this minimum. The count is recalculated on every full rewrite.
MIN_BUCKETS = 16

# Lookup keys up to this measured size are broadcast, which avoids shuffling the matching buckets.
MAX_BROADCAST_KEY_BYTES = 32 * 1024**2

_MANIFEST_DIR = "manifests"
_BUCKET_COLUMN = "key_bucket"
_TOMBSTONE_COLUMN = "_removed"


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int,
        entries: dict[str, dict[str, Any]],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.version = version
        self.entries = entries

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def paths(self, name: str) -> list[str]:
        """Return the directories of an entry's parts, oldest first."""
        return [f"{self.folder}/{part}" for part in self._entry(name)["parts"]]

    def location(self, name: str) -> str:
        """Return the current directory of a single-part entry, such as a model or a CSV export."""
        (path,) = self.paths(name)
        return path

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table, applying upserts to the base part at read time (merge-on-read)."""
        return self._overlay(name, lambda part_df: part_df)

    def read_matching(self, name: str, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `lookup_df` on all of its columns.

        The lookup columns must include the table's bucket columns, and upserts must never change their values. Only
        matching buckets are read and each part is filtered before merging, so the cost scales with `lookup_df`.
        """
        keys_df, bucket = lookup_df.distinct(), _hash_bucket(
            **self._entry(name)["layout"]
        )
        key_bytes_by_bucket = dict(
            lookup_df.groupBy(bucket)
            .agg(F.sum(octet_length(to_json(struct("*")))))
            .collect()
        )
        if sum(key_bytes_by_bucket.values()) <= MAX_BROADCAST_KEY_BYTES:
            keys_df = broadcast(keys_df)
        bucket_filter = (
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, key_bytes_by_bucket or [-1]))})"
        )
        return self._overlay(
            name,
            lambda part_df: part_df.filter(bucket_filter).join(
                keys_df, keys_df.columns, "left_semi"
            ),
        )

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise FileNotFoundError(f"{self.folder} holds no committed '{name}'")
        return self.entries[name]

    def _overlay(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        paths = self.paths(name)
        schema = self.schema(name)
        keys = self.entries[name].get("keys")
        if not paths:
            return create_local_table(self.spark, [], schema)
        if not keys:
            return filter_fn(self._scan(name, paths, schema)).select(schema.names)
        changes_df = self._later_parts(name, filter_fn)
        unchanged_df = (
            filter_fn(self._scan(name, paths[:1], schema))
            .join(changes_df, keys, "left_anti")
            .select(schema.names)
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )

    def _later_parts(
        self,
        name: str,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda part_df: part_df,
    ) -> DataFrame:
        """Read a table's delta parts: all appended rows, or the latest upsert or tombstone for each key."""
        paths = self.paths(name)[1:]
        schema = self.schema(name)
        keys = self.entries[name]["keys"]
        schema = schema.add(_TOMBSTONE_COLUMN, BooleanType()) if keys else schema
        delta_df = filter_fn(self._scan(name, paths, schema))
        if keys and len(paths) > 1:
            dedup_window = Window.partitionBy(*keys).orderBy(desc("_order"))
            delta_df = delta_df.withColumn(
                "_order", row_number().over(dedup_window)
            ).filter("_order = 1")
        return delta_df.select(schema.names)

    def _scan(self, name: str, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read and union the given parts, tagging each row with its part's index in `_order`."""
        storage_schema = (
            StructType(list(schema)).add(_BUCKET_COLUMN, LongType())
            if self.entries[name].get("layout")
            else schema
        )
        part_dfs = [
            self.spark.read.schema(storage_schema).parquet(path) for path in paths
        ]
        return reduce(
            DataFrame.union,
            [
                part_df.withColumn("_order", lit(index))
                for index, part_df in enumerate(part_dfs)
            ],
        )


class Commit(Snapshot):
    """A set of writes that become visible atomically. Reads through a commit include its pending writes."""

    def __init__(self, previous: Snapshot) -> None:
        super().__init__(
            previous.spark,
            previous.folder,
            previous.version + 1,
            dict(previous.entries),
        )
        self._previous = previous

    def new_location(self, name: str) -> str:
        """Return a new directory for the caller to write to, which supersedes the entry's previous directory."""
        self.entries[name] = {"parts": [self._new_part(name)]}
        return self.location(name)

    def replace(self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()) -> None:
        """Replace the table's contents with `df`."""
        entry = self._empty_table(df.schema, bucket_by)
        self.entries[name] = {
            **entry,
            "parts": [self._write(name, df, entry["layout"])],
        }

    def declare(
        self, name: str, schema: StructType, bucket_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.entries.setdefault(name, self._empty_table(schema, bucket_by))

    def pin(self, name: str, source: str) -> None:
        """Pin the current version of `source` under `name`, so it is retained when `source` is replaced."""
        self.entries[name] = self._entry(source)

    def revert(self, names: Iterable[str]) -> None:
        """Roll back the named entries to their state before this commit."""
        for name in names:
            self.entries.pop(name, None)
            if name in self._previous:
                self.entries[name] = self._previous.entries[name]

    def claim_batch(self, name: str, batch_id: int) -> bool:
        """Record `batch_id` as the table's latest micro-batch. Return False if the last commit already recorded it."""
        is_new = self.entries[name].get("batch") != batch_id
        self.entries[name] = {**self.entries[name], "batch": batch_id}
        return is_new

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to an existing table. The table must be append-only (never upserted)."""
        self._add_part(name, df, keys=[])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `df` into an existing table on `keys`, and delete the keys in `removed`.

        Keys must be non-null, and unique across `df` and `removed`.
        """
        if not self.paths(name):
            self._add_part(name, df, keys=[])
            return
        changes_df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*keys, lit(True).alias(_TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        self._add_part(name, changes_df, list(keys))

    def _empty_table(
        self, schema: StructType, bucket_by: Sequence[str]
    ) -> dict[str, Any]:
        layout = {
            "columns": list(bucket_by),
            "buckets": max(MIN_BUCKETS, get_shuffle_partitions(self.spark)),
        }
        return {
            "parts": [],
            "schema": schema.jsonValue(),
            "layout": layout if bucket_by else {},
        }

    def _add_part(self, name: str, df: DataFrame, keys: list[str]) -> None:
        entry = self.entries[name]
        parts = [*entry["parts"], self._write(name, df, entry["layout"])]
        self.entries[name] = {**entry, "parts": parts, "keys": keys}
        if len(parts) > MAX_PARTS:
            self._compact(name)

    def _compact(self, name: str) -> None:
        entry = self.entries[name]
        base_size, *delta_sizes = (
            files.get_total_bytes(self.spark, path) for path in self.paths(name)
        )
        if sum(delta_sizes) >= REWRITE_FRACTION * base_size:
            self.replace(name, self.read(name), entry["layout"].get("columns", ()))
            self.entries[name] = {**entry, **self.entries[name], "keys": []}
        else:
            compacted_part = self._write(name, self._later_parts(name), entry["layout"])
            self.entries[name] = {**entry, "parts": [entry["parts"][0], compacted_part]}

    def _write(self, name: str, df: DataFrame, layout: dict[str, Any]) -> str:
        """Write a new part. The rebalance hint limits files per bucket while splitting skewed buckets across tasks."""
        part, writer = self._new_part(name), df.write
        if layout:
            writer = (
                df.withColumn(_BUCKET_COLUMN, _hash_bucket(**layout))
                .hint("rebalance", _BUCKET_COLUMN)
                .write.partitionBy(_BUCKET_COLUMN)
            )
        writer.parquet(f"{self.folder}/{part}")
        return part

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """A job's output tables, stored in `folder` or, by default, a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else scratch.new_scratch_path(spark, "output")
        )
        manifest_names = files.list_directory(spark, f"{self.folder}/{_MANIFEST_DIR}")
        self._version = max(
            (
                int(name.removesuffix(".json"))
                for name in manifest_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Its tables are mutually consistent and isolated from later commits."""
        version = self._version
        while files.exists(self.spark, self._manifest(version + 1)):
            version += 1
        self._version = version
        entries = (
            json.loads(files.read_text(self.spark, self._manifest(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.folder, version, entries)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with `df` in a single commit and return the stored table."""
        with self.commit() as commit:
            commit.replace(name, df)
        return commit.read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Publish the block's writes atomically if it succeeds. If two writers conflict, the later one fails."""
        snapshot = self.snapshot()
        commit = Commit(snapshot)
        yield commit
        if commit.entries != snapshot.entries:
            files.create_text(
                self.spark, self._manifest(commit.version), json.dumps(commit.entries)
            )

    def superseded(self) -> list[str]:
        """List data directories that the latest commit no longer references, excluding those of in-progress commits."""
        snapshot = self.snapshot()
        referenced_parts = {
            part for entry in snapshot.entries.values() for part in entry["parts"]
        }
        return sorted(
            f"{self.folder}/{name}/{part}"
            for name in snapshot.entries
            for part in files.list_directory(self.spark, f"{self.folder}/{name}")
            if f"{name}/{part}" not in referenced_parts
            and part < f"{snapshot.version + 1:08d}"
        )

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/{_MANIFEST_DIR}/{version:08d}.json"


def _hash_bucket(columns: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*columns), lit(buckets))
