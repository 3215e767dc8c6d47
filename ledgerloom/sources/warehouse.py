"""Partitioned Parquet tables with atomic multi-table commits.

An import has to update the ledger, the holdings and the audit log atomically, which plain Parquet
does not support. Spark therefore writes changed partitions to a new folder, and the job commits by
publishing a small JSON manifest that lists the current folders of each table. A job that fails midway
has no visible effect. Layout and pruning use Spark's native partitioning on the ``part`` column.

Only one application may write to a warehouse at a time; writes from its jobs and streams are serialized.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.spans import Span
from ledgerloom.operators.frames import anti_join, union_by_name, temporary_pins
from ledgerloom.session import parallelism, prepare
from ledgerloom.sources.files import FileSystem
from ledgerloom.tables import Table

PARTITION_COLUMN = "part"
NUMBERS_PER_PARTITION = 10_000_000

Partitions = frozenset[int]


class Snapshot:
    """The state of all tables as of a commit, plus the ``marks`` that jobs use to track progress."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = version
        self.marks: dict[str, int] = manifest.get("marks", {})
        # The bucket count is fixed by the first session that writes to the warehouse.
        self.buckets: int = manifest.get("buckets") or parallelism(spark)
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._adopted: dict[str, list[str]] = manifest.get("adopted", {})

    @property
    def all_buckets(self) -> Partitions:
        return frozenset(range(self.buckets))

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def is_adopted(self, table: Table) -> bool:
        """Return whether a table still references external data, in which case any delete rewrites the whole table."""
        return bool(self._adopted.get(table.name))

    def folders(self, table: Table) -> list[str]:
        """Return a table's external and managed data paths."""
        return [*self._adopted.get(table.name, []), *self._folders.get(table.name, [])]

    def partition_of(self, table: Table, value: Column | None = None) -> Column:
        """Build the partition ID expression: hash bucket for strings, day for dates and timestamps, range for numbers."""
        if table.partitioned_by is None:
            return F.lit(0)
        value = F.col(table.partitioned_by) if value is None else value
        match table.columns[table.partitioned_by]:
            case "string":
                return F.pmod(F.xxhash64(value), self.buckets)
            case "timestamp" | "date":
                return coalesce_zero(
                    F.year(value).cast("long") * 10_000
                    + F.month(value) * 100
                    + F.day(value)
                )
        return coalesce_zero(F.floor(value / NUMBERS_PER_PARTITION))

    def partitions(self, table: Table, df: DataFrame) -> Partitions:
        """Return the partitions of ``table`` that the rows of ``df`` map to."""
        return frozenset(
            df.agg(F.collect_set(self.partition_of(table))).collect()[0][0]
        )

    def stored_partitions(self, table: Table) -> Counter[int]:
        """Count the folders in each partition of a table."""
        return Counter(map(_parse_partition_id, self._folders.get(table.name, [])))

    def read(
        self, table: Table, partition_filter: Span | Partitions | str | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by partition IDs or by a range or string value of its partition key."""
        dfs = []
        if managed_paths := self._folders.get(table.name):
            reader = self.spark.read.schema(
                f"{table.ddl}, {PARTITION_COLUMN} bigint"
            ).option("basePath", self._home(table))
            dfs.append(reader.parquet(*managed_paths))
        if external_paths := self._adopted.get(table.name):
            dfs.append(
                self.spark.read.schema(table.ddl)
                .parquet(*external_paths)
                .withColumn(PARTITION_COLUMN, self.partition_of(table))
            )
        if not dfs:
            # This form lets the optimizer eliminate joins and unions with the empty table.
            null_exprs = ", ".join(
                f"cast(null as {dtype})" for dtype in table.columns.values()
            )
            return self.spark.sql(
                f"select * from values ({null_exprs}) as t({', '.join(table.columns)}) where false"
            )
        df = (
            union_by_name(*dfs)
            if partition_filter is None
            else union_by_name(*dfs).filter(self._selects(table, partition_filter))
        )
        return df.selectExpr(*table.columns)

    def read_folders(
        self,
        table: Table,
        folders: list[str],
        partition_filter: Partitions | None = None,
    ) -> DataFrame:
        """Read a subset of a table's managed folders."""
        manifest = {"buckets": self.buckets, "folders": {table.name: folders}}
        return Snapshot(self.spark, self.root, self.number, manifest).read(
            table, partition_filter
        )

    def listing(self) -> str:
        table_paths = {"folders": self._folders, "adopted": self._adopted}
        return json.dumps({"marks": self.marks, "buckets": self.buckets, **table_paths})

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _selects(
        self, table: Table, partition_filter: Span | Partitions | str
    ) -> Column:
        if isinstance(partition_filter, Span):
            in_partitions = partition_filter.contains(
                PARTITION_COLUMN, lambda bound: self.partition_of(table, bound)
            )
            return partition_filter.contains(table.partitioned_by) & in_partitions
        if isinstance(partition_filter, str):
            return (F.col(table.partitioned_by) == partition_filter) & (
                F.col(PARTITION_COLUMN)
                == self.partition_of(table, F.lit(partition_filter))
            )
        return (
            F.expr(f"{PARTITION_COLUMN} in ({', '.join(map(str, partition_filter))})")
            if partition_filter
            else F.lit(False)
        )


class Transaction(Snapshot):
    """An open transaction. Writes to different tables run concurrently and are visible to its own reads."""

    def __init__(self, base: Snapshot, fs: FileSystem, pool: ThreadPoolExecutor):
        super().__init__(
            base.spark, base.root, base.number + 1, json.loads(base.listing())
        )
        self._files, self._pool = fs, pool
        self._writes: list[tuple[Table, Future]] = []
        self._last_written: dict[Table, list[str]] = {}

    def has(self, table: Table) -> bool:
        return super().has(table) or any(target is table for target, _ in self._writes)

    def read(
        self, table: Table, partition_filter: Span | Partitions | str | None = None
    ) -> DataFrame:
        self.wait(table)
        return super().read(table, partition_filter)

    def last_written(self, table: Table) -> DataFrame:
        """Read back the rows last appended to a table, so downstream steps avoid recomputing them."""
        self.wait(table)
        return self.read_folders(table, self._last_written.get(table, []))

    def appended_since(self, table: Table, version: int) -> list[str] | None:
        """Return the folders appended to a table since ``version``, or None if the changes were not append-only."""
        self.wait(table)
        previous_folders = set(
            Warehouse(self.spark, self.root).version(version).folders(table)
        )
        new_folders = [
            folder
            for folder in self._folders.get(table.name, [])
            if folder not in previous_folders
        ]
        return (
            new_folders
            if previous_folders.union(new_folders) == set(self.folders(table))
            else None
        )

    def wait(self, table: Table | None = None) -> None:
        """Wait for pending writes to ``table`` (all tables by default) and propagate any failure."""
        for target, future in [
            entry for entry in self._writes if table in (None, entry[0])
        ]:
            self._last_written[target] = future.result()
            self._writes.remove((target, future))
            if future.result():
                self._folders.setdefault(target.name, []).extend(future.result())

    def adopt(self, table: Table, paths: list[str]) -> None:
        """Register external Parquet data as a table's contents. It is never modified, and only copied to remove rows."""
        self._folders[table.name] = []
        self._adopted[table.name] = [
            FileSystem(self.spark, path).absolute(path) for path in paths
        ]

    def append(self, table: Table, df: DataFrame, span: Span | None = None) -> None:
        """Append ``df``, which may be empty. Passing a ``span`` of at most a day that covers its rows avoids a shuffle."""
        folder = f"{self._home(table)}/write=v{self.number:08d}-{uuid.uuid4().hex}"
        df = conform_to_schema(table, df).withColumn(
            PARTITION_COLUMN, self.partition_of(table)
        )
        if table.partitioned_by and not (span and span.lasts_at_most_a_day):
            df = df.hint("rebalance", PARTITION_COLUMN)
        writer = df.sortWithinPartitions(
            PARTITION_COLUMN, *table.sorted_by
        ).write.partitionBy(PARTITION_COLUMN)

        def write_partitions() -> list[str]:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(folder)
            partition_folders = self._files.subfolders(folder)
            if not partition_folders:
                self._files.remove_folder(folder)
            return partition_folders

        self._writes.append(
            (
                table,
                self._pool.submit(
                    inheritable_thread_target(self.spark)(write_partitions)
                ),
            )
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite the table with ``df``, or only the given ``partitions``, which must cover all rows of ``df``."""
        self.wait(table)
        if partitions is not None and not partitions:
            return
        if partitions is not None and self.is_adopted(table):
            existing_rows = self.read(table).withColumn(
                PARTITION_COLUMN, self.partition_of(table)
            )
            df, partitions = (
                union_by_name(
                    df.select(*table.columns),
                    existing_rows.filter(~self._selects(table, partitions)),
                ),
                None,
            )
        existing_folders = self._folders.get(table.name, []) if partitions else []
        self._folders[table.name] = [
            folder
            for folder in existing_folders
            if _parse_partition_id(folder) not in partitions
        ]
        self._adopted.pop(table.name, None)
        self.append(table, df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        deleted: Column | None = None,
        partitions: Partitions | None = None,
    ) -> None:
        """Upsert rows by key, deleting the keys of rows that match the ``deleted`` condition.

        This rewrites the partitions touched by ``df``, which should be materialized. Pass ``partitions`` if they
        are known, or if a key may currently be stored in a different partition.
        """
        upserts = df if deleted is None else df.filter(~deleted)
        self.wait(table)
        if not self.folders(table):
            self.append(table, upserts)
            return
        partitions = self.partitions(table, df) if partitions is None else partitions
        partitions_cover_keys = (
            table.partitioned_by in (None, *table.key) or partitions == self.all_buckets
        )
        if partitions and self.is_adopted(table) and partitions_cover_keys:
            partitions = None
        unchanged_rows = anti_join(self.read(table, partitions), df, table.key)
        self.replace(
            table,
            union_by_name(unchanged_rows, upserts.select(*table.columns)),
            partitions,
        )

    def replace_span(
        self,
        table: Table,
        df: DataFrame,
        span: Span,
        only: Column | None = None,
        partitions: Partitions | None = None,
    ) -> None:
        """Overwrite the rows in ``span`` with ``df``, optionally limited to those matching the ``only`` condition.

        Pass the ``partitions`` of the outdated rows, if known, to avoid a scan.
        """
        if self.has(table):
            is_outdated = (
                span.contains(table.partitioned_by) & (True if only is None else only)
            ).eqNullSafe(True)
            if partitions is None:
                partitions = self.partitions(
                    table, self.read(table, span).filter(is_outdated)
                )
            if partitions:
                affected_partitions = None if self.is_adopted(table) else partitions
                self.replace(
                    table,
                    self.read(table, affected_partitions).filter(~is_outdated),
                    affected_partitions,
                )
        self.append(table, df, span)


class Warehouse:
    """The tables stored under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self._files = FileSystem(spark, str(root))
        self.root = self._files.absolute(str(root))
        self._turn = threading.RLock()
        self._open: Transaction | None = None

    def read(
        self, table: Table, partition_filter: Span | Partitions | str | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the returned DataFrame."""
        return self.version().read(table, partition_filter)

    def version(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given ``version``, or the latest one by default."""
        version = self._newest_number() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._listing_path(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, manifest)

    def unused_folders(self, table: Table) -> list[str]:
        """List a table's unreferenced partition folders, which still hold purged rows. Delete them once no job reads them."""
        with self._turn:
            write_folders = self._files.subfolders(f"{self.root}/{table.name}")
            partition_folders = {
                folder
                for write_folder in write_folders
                for folder in self._files.subfolders(write_folder)
            }
            return sorted(partition_folders.difference(self.version().folders(table)))

    @contextmanager
    def transaction(self, keep_pins: bool = False) -> Iterator[Transaction]:
        """Commit the changes made in the block, unless it raises. Nested blocks share the outer transaction.

        Data materialized in the block is released on exit. Set ``keep_pins`` if a result still depends on it.
        """
        with self._turn:
            if self._open:
                yield self._open
                return
            base = self.version()
            with (
                nullcontext() if keep_pins else temporary_pins(self.spark),
                ThreadPoolExecutor() as pool,
            ):
                self._open = txn = Transaction(base, self._files, pool)
                try:
                    yield txn
                    txn.wait()
                finally:
                    self._open = None
            if txn.listing() != base.listing():
                self._files.publish_text(self._listing_path(txn.number), txn.listing())

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so there is no need to list them."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._listing_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select a table's columns from ``df`` and cast them to their declared types."""
    return df.selectExpr(
        *(f"cast({name} as {dtype}) as {name}" for name, dtype in table.columns.items())
    )


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
