"""Parquet tables with atomic multi-table transactions.

Plain Parquet cannot be updated in place, and overwriting a directory exposes partial data to
readers. Each write therefore goes to a new directory, and a versioned JSON manifest lists the
current directories::

    <root>/<table>/<write id>/<period>/<bucket>/part-*.parquet
    <root>/manifests/00000007.json

Writing the next manifest atomically commits all writes in a transaction. A job that fails before
the commit leaves only unreferenced directories, which readers ignore.

An update rewrites only the affected partitions. A partition is one key bucket within one period,
named like '2024-03/5'. In a partition filter, '2024-03' selects every bucket in that period.
"""

from __future__ import annotations

import copy
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from floorcast.functions.dates import period_label
from floorcast.operators.execution import (
    map_concurrently,
    materialize,
    new_scratch_path,
)
from floorcast.operators.frames import create_small_dataframe, with_expressions
from floorcast.operators.keyed import last_per_key, replace_by_keys, anti_join
from floorcast.storage.files import FileSystemClient
from floorcast.storage.table import Table

Manifest = dict[str, Any]
Partitions = dict[str, list[str]]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

KEY_BUCKETS = 8
UNDATED_PARTITION = "undated"

_WHOLE_TABLE_PARTITION = "all"
_BUCKET_COLUMN = "key_bucket"
_COMMIT_LOCK = threading.Lock()


def get_partition_period(partition: str) -> str:
    return partition.partition("/")[0]


def _matches_partitions(partition: str, partition_filter: Set[str]) -> bool:
    return (
        partition in partition_filter
        or get_partition_period(partition) in partition_filter
    )


class MissingTableError(LookupError):
    """The table does not exist. Raised so that a missing table is not mistaken for an empty one."""


class ConflictError(RuntimeError):
    """A concurrent job committed changes to the same table first; retry the step."""


class Snapshot:
    """A view of the warehouse's tables and metadata at one version, isolated from later commits."""

    def __init__(self, warehouse: Warehouse, version: int, manifest: Manifest) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self.manifest = manifest

    def has(self, table: Table) -> bool:
        return table.name in self.manifest["tables"]

    def read(self, table: Table, partitions: Set[str] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally limited to `partitions`."""
        return self._scan(table.name, table.schema, partitions)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing (e.g. an unwritten log)."""
        if self.has(table):
            return self.read(table)
        return create_small_dataframe(self.spark, [], table.schema)

    def folders(self, table: Table) -> Partitions:
        """Return a table's directories by partition, or an empty dict if the table is missing.

        The result changes with every write.
        """
        return self._partitions(table.name) if self.has(table) else {}

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small JSON metadata value that was committed with the tables."""
        return self.manifest["notes"].get(name, default)

    def sql(self, text: str, /, **parameters: Any) -> DataFrame:
        """Run a SQL query against the stored tables. `:name` parameters bind values only.

        Date-partitioned tables also expose a period column, so a filter such as
        `bid_start_month = '2024-03'` prunes partitions. Temp views are registered in a separate
        session to avoid affecting the caller's views.
        """
        session = self.spark.newSession()
        for conf_key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(conf_key):
                session.conf.set(conf_key, value)
        for name, entry in self.manifest["tables"].items():
            paths, schema = self._paths(name), entry["schema"]
            if period_column := entry.get("period_column"):
                schema += f", {period_column} string"
            # Partitions span multiple write directories, which Spark rejects by default.
            reader = session.read.schema(schema).options(
                basePath=self.warehouse.path(name), ignoreInvalidPartitionPaths=True
            )
            df = (
                reader.parquet(*paths)
                if paths
                else create_small_dataframe(session, [], schema)
            )
            df.drop(_BUCKET_COLUMN).createTempView(name)
        return session.sql(text, args=parameters)

    def partitions_of(self, table: Table, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` belong to. The date range bounds the collected size."""
        if not table.dated_by:
            return {_WHOLE_TABLE_PARTITION}
        partitions = (
            rows.selectExpr(*self._partitioning(table).values()).distinct().collect()
        )
        return {"/".join(map(str, partition)) for partition in partitions}

    def period(self, table: Table) -> str:
        """Return the SQL expression for a row's period in a date-partitioned table."""
        return f"coalesce({period_label(table.dated_by, self._unit(table))}, '{UNDATED_PARTITION}')"

    def _unit(self, table: Table) -> str:
        return table.partition_unit or self.manifest["partition_unit"]

    def _partitioning(self, table: Table) -> dict[str, str]:
        """Map each partition column of a date-partitioned table to its SQL expression."""
        partition_exprs = {self._period_column(table): self.period(table)}
        if table.key and (num_buckets := self.manifest.get("key_buckets", 1)) > 1:
            bucket_key = f"CAST({table.key[0]} AS {table.columns[table.key[0]]})"
            partition_exprs[_BUCKET_COLUMN] = (
                f"pmod(xxhash64({bucket_key}), {num_buckets})"
            )
        return partition_exprs

    def _period_column(self, table: Table) -> str | None:
        return table.dated_by and f"{table.dated_by}_{self._unit(table)}"

    def _partitions(self, name: str) -> Partitions:
        if name not in self.manifest["tables"]:
            raise MissingTableError(
                f"there is no table {name} in {self.warehouse.root}"
            )
        return self.manifest["tables"][name]["partitions"]

    def _paths(self, name: str, partition_filter: Set[str] | None = None) -> list[str]:
        return [
            self.warehouse.path(folder)
            for partition, folders in self._partitions(name).items()
            if partition_filter is None
            or _matches_partitions(partition, partition_filter)
            for folder in folders
        ]

    def _scan(
        self, name: str, schema: str, partition_filter: Set[str] | None = None
    ) -> DataFrame:
        paths = self._paths(name, partition_filter)
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted changes with read-your-writes semantics.

    Multiple threads may write to different tables concurrently.
    """

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._set(table, {})

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. An empty DataFrame truncates it."""
        self._set(table, self._write(table, rows))

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables using concurrent jobs."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, table_dfs[table]), table_dfs
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        self.create(table)
        existing = self._partitions(table.name)
        written = self._write(table, rows)
        updated = {
            name: existing.get(name, []) + folders for name, folders in written.items()
        }
        self._set(table, {**existing, **updated})

    def replace_partitions(
        self, table: Table, partitions: Set[str], rows: DataFrame
    ) -> set[str]:
        """Overwrite the given partitions with `rows` and return all changed partitions."""
        self.create(table)
        existing = self._partitions(table.name)
        written = self._write(table, rows)
        retained = {
            name: folders
            for name, folders in existing.items()
            if not _matches_partitions(name, partitions)
        }
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"rows for {table.name} fall into other partitions: {conflicts}"
            )
        self._set(table, {**retained, **written})
        return {*partitions, *written}

    def merge(
        self, table: Table, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> set[str]:
        """Overwrite the partitions affected by `changes_df` with `merge_fn(existing, changes_df)`.

        Other partitions are neither read nor rewritten. Returns the rewritten partitions.
        """
        self.create(table)
        affected: set[str] = set()
        if self._partitions(table.name):
            changes_df = materialize(changes_df)
            affected = self.partitions_of(table, changes_df)
            if not affected:
                return affected
        return self.replace_partitions(
            table, affected, merge_fn(self.read(table, affected), changes_df)
        )

    def upsert(self, table: Table, rows: DataFrame) -> set[str]:
        """Replace existing rows that match `rows` on the table key and insert the rest."""
        return self.merge(
            table,
            table.conform(rows),
            lambda old, new: replace_by_keys(old, new, table.key),
        )

    def upsert_latest(
        self, table: Table, rows: DataFrame, order_by: Sequence[str]
    ) -> set[str]:
        """Upsert the last row per key by `order_by`, so late data cannot overwrite newer rows."""
        return self.merge(
            table,
            last_per_key(table.conform(rows), table.key, order_by),
            lambda old, new: last_per_key(old.unionByName(new), table.key, order_by),
        )

    def delete(self, table: Table, keys_df: DataFrame) -> set[str]:
        """Delete the rows that match `keys_df` on the table key."""
        return self.merge(
            table, keys_df, lambda old, deletes: anti_join(old, deletes, table.key)
        )

    def set_note(self, name: str, value: Any) -> None:
        self.manifest["notes"][name] = value

    def new_folder(self, parent: str) -> str:
        """Return a unique directory path relative to the warehouse root."""
        return f"{parent}/{uuid.uuid4().hex}"

    def run_resumably(
        self, job_name: str, steps: Sequence[Callable[[Transaction], None]]
    ) -> None:
        """Run steps in order, reusing the results of steps completed by an aborted attempt.

        Checkpoints are reused only if that attempt started from the same warehouse version.
        """
        for step_number, step in enumerate(steps, start=1):
            checkpoint_path = self.warehouse.path(
                f"progress/{self.version:08d}-{job_name}-{step_number}.json"
            )
            if self.warehouse.files.exists(checkpoint_path):
                self.manifest = self.warehouse.files.read_json(checkpoint_path)
            else:
                step(self)
                self.warehouse.files.write_json(checkpoint_path, self.manifest)

    def _set(self, table: Table, partitions: Partitions) -> None:
        self.manifest["tables"][table.name] = {
            "schema": table.schema,
            "period_column": self._period_column(table),
            "partitions": partitions,
        }

    def _write(self, table: Table, rows: DataFrame) -> Partitions:
        folder = self.new_folder(table.name)
        path = self.warehouse.path(folder)
        rows = table.conform(rows)
        if not table.dated_by:
            rows.write.parquet(path)
            return {_WHOLE_TABLE_PARTITION: [folder]}
        # Rebalance to avoid small files and split skewed partitions.
        partition_exprs = self._partitioning(table)
        (
            with_expressions(rows, **partition_exprs)
            .hint("rebalance", *partition_exprs)
            .sortWithinPartitions(*partition_exprs, *table.key)
            .write.partitionBy(*partition_exprs)
            .parquet(path)
        )
        return {
            re.sub("[^/=]+=", "", subpath): [f"{folder}/{subpath}"]
            for subpath in self.warehouse.files.paths_below(
                path, depth=len(partition_exprs)
            )
        }


class Warehouse:
    """The tables under one root directory. Only one application may write to them at a time.

    `partition_unit` and `key_buckets` apply only to a new warehouse; an existing one keeps its
    original layout. Choose `key_buckets` so that the largest table has files of a few hundred
    megabytes per period and bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_unit: str = "month",
        key_buckets: int = KEY_BUCKETS,
    ) -> None:
        if key_buckets < 1:
            raise ValueError("a period has at least one bucket")
        self.spark = spark
        self.root = root.rstrip("/")
        self._layout = {"partition_unit": partition_unit, "key_buckets": key_buckets}
        self.files = FileSystemClient(spark, self.root)
        manifest_files = self.files.names_in(self.path("manifests"))
        self._version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    @classmethod
    def scratch(cls, spark: SparkSession, key_buckets: int = 1) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory.

        It is partitioned by year: a one-off load covers the full history, so monthly partitions
        would only produce more small files.
        """
        return cls(spark, new_scratch_path(spark, "warehouse"), "year", key_buckets)

    def reopened(self) -> Warehouse:
        """Reopen this warehouse from storage, as a new process would."""
        return Warehouse(self.spark, self.root, **self._layout)

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        version = self._version
        while self.files.exists(self._manifest_path(version + 1)):
            version += 1
        self._version = version
        if not version:
            return Snapshot(self, version, {**self._layout, "tables": {}, "notes": {}})
        return Snapshot(
            self, version, self.files.read_json(self._manifest_path(version))
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in a single transaction."""
        with self.transaction() as transaction:
            transaction.replace_all(table_dfs)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        base = self.snapshot()
        transaction = Transaction(self, base.version, copy.deepcopy(base.manifest))
        yield transaction
        if transaction.manifest != base.manifest:
            self._publish(base.manifest, transaction.manifest)

    def unused_folders(self) -> list[str]:
        """List write directories unreferenced by the latest version, for a retention job to expire.

        This includes uncommitted writes of running jobs and directories read by open snapshots.
        """
        tables = self.snapshot().manifest["tables"]
        referenced = {
            "/".join(folder.split("/")[:2])
            for entry in tables.values()
            for folders in entry["partitions"].values()
            for folder in folders
        }
        written = {
            f"{name}/{write_id}"
            for name in tables
            for write_id in self.files.names_in(self.path(name))
        }
        return sorted(map(self.path, written - referenced))

    def _publish(self, base_manifest: Manifest, new_manifest: Manifest) -> None:
        with _COMMIT_LOCK:
            latest = self.snapshot()
            for section in ("tables", "notes"):
                for name, entry in new_manifest[section].items():
                    if entry == base_manifest[section].get(name):
                        continue
                    if latest.manifest[section].get(name) != base_manifest[section].get(
                        name
                    ):
                        raise ConflictError(
                            f"{name} changed while this step was running"
                        )
                    latest.manifest[section][name] = entry
            self.files.write_json(
                self._manifest_path(latest.version + 1), latest.manifest
            )

    def _manifest_path(self, version: int) -> str:
        return self.path(f"manifests/{version:08d}.json")
