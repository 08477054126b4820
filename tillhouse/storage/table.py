"""Atomic appends and upserts on plain Parquet or CSV files.

Spark cannot merge into plain files, and overwriting them in place loses rows if the job fails
midway. Each write therefore creates new files under ``data/write=<id>/`` and then adds a record to
``_commits/`` listing the table's current files. Uncommitted files are not part of the table, and a
DataFrame read before a commit continues to see its original snapshot.

A table supports one writer at a time. Data files are never modified or deleted. Writes to a keyed
table are validated before commit, and a ``ConstraintViolation`` rejects the entire write.
"""

from collections.abc import Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.operators.sifting import (
    filter_by_fingerprints,
    find_new_fingerprints,
    bloom_prefilter,
)
from tillhouse.operators.versions import arrival_order, drop_superseded
from tillhouse.runtime import cached, staged
from tillhouse.sources.catalog import ARRIVAL_COLUMNS
from tillhouse.sources.csv_exports import CSV_DIALECT
from tillhouse.sources.raw import union_all
from tillhouse.storage.constraints import enforce_constraints, require_values
from tillhouse.storage.journal import Journal
from tillhouse.storage.schema import TableSpec

# The default codec, Snappy, does not compress random IDs.
_PARQUET_OPTIONS = {"compression": "zstd"}
# Row count at which a shuffle becomes more expensive than an extra small job or file.
_MANY_ROWS = 100_000
# Maximum number of replaced row positions to broadcast. Larger sets use a shuffle join.
_BROADCAST_PLACES = 2_000_000


class MissingTableError(FileNotFoundError):
    """Raised when a table is used before it has been created."""


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream. Tables track the last committed batch per stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: data files, their ``row_id`` ranges if known, and the last batch per stream."""

    number: int
    files: dict[str, list[int] | None]
    batches: dict[str, int]

    def includes(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class Table:
    """A file-backed table stored in its own directory."""

    def __init__(self, folder: Location, spec: TableSpec):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self._data = folder / "data"
        self._commits = Journal(folder / "_commits")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._commits.last_number() is not None

    def create(self) -> "Table":
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if not self.exists():
            self._commits.write(0, {"files": {}, "batches": {}})
        return self

    def version(self) -> int:
        """Return the number of commits since the table was created."""
        return self._current().number

    def has_taken(self, batch: BatchId) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._current().includes(batch)

    def read(self) -> DataFrame:
        """Read the declared columns from the current snapshot."""
        return self.read_stored().select(*self.spec.columns)

    def read_stored(self) -> DataFrame:
        """Like :meth:`read`, but include lineage columns and the partition columns used for pruning."""
        return self._scan(self._current().files).drop("write")

    def data_files(self) -> list[str]:
        """Return the current data file paths, for use by external readers."""
        return [f"{self._data.path}/{file}" for file in self._current().files]

    def retired_files(self) -> list[str]:
        """Return replaced or uncommitted file paths, for a retention job to delete while the table is idle."""
        if not self._data.exists():
            return []
        unreferenced_files = set(self._files_in(self._data)) - set(
            self._current().files
        )
        return [f"{self._data.path}/{file}" for file in sorted(unreferenced_files)]

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows to an unkeyed table. No-op if ``batch`` has already been committed."""
        self._require_log()
        snapshot = self._current()
        if not snapshot.includes(batch):
            self._commit(snapshot, added=self._write(rows, resize=True), batch=batch)

    def append_unseen(self, rows: DataFrame, *extra_keys: str) -> None:
        """Append new rows to an unkeyed table, deduplicating on ``batch_no``, ``row_id`` and ``extra_keys``.

        Only files whose ``row_id`` range overlaps the input are scanned, so no existing data is
        read when rows arrive in source order.
        """
        self._require_log()
        min_row_id, max_row_id = rows.agg(F.min("row_id"), F.max("row_id")).first()
        if min_row_id is None:
            return
        snapshot = self._current()
        overlapping_files = [
            file
            for file, row_ids in snapshot.files.items()
            if row_ids is None
            or (row_ids[0] <= max_row_id and min_row_id <= row_ids[1])
        ]
        dedup_keys = [*ARRIVAL_COLUMNS, *extra_keys]
        new_rows = rows.dropDuplicates(dedup_keys)
        if overlapping_files:
            new_rows = new_rows.join(
                self._scan(overlapping_files), dedup_keys, "left_anti"
            )
        self._commit(
            snapshot, added=self._write(new_rows), row_ids=[min_row_id, max_row_id]
        )

    def overwrite(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Replace all rows. No-op if ``batch`` has already been committed."""
        snapshot = self._current()
        if not snapshot.includes(batch):
            added = self._write(rows)
            if self.spec.key:
                enforce_constraints(self._scan(added), self.spec)
            self._commit(snapshot, added=added, removed=snapshot.files, batch=batch)

    def upsert(
        self, rows: DataFrame, keep_newer: bool = False, last_by: Sequence[str] = ()
    ) -> None:
        """Insert rows with new keys and fully replace rows with existing keys, across all partitions.

        Candidate files are found by scanning only the key and unique columns. Only those files are read in
        full, and only files with changed rows are rewritten. If nothing changes, nothing is written or
        committed. An incoming row also replaces any existing row with the same value in a unique column.

        Changes are detected with a 128-bit row fingerprint. Unchanged rows are copied directly to the new
        files, so only inserted and updated rows are shuffled in full.

        Args:
            rows: The incoming rows.
            keep_newer: Keep the existing row if it is later in source order than the incoming row.
            last_by: Ordering columns for deduplication. All rows are validated, then the highest-ranked row
                per key is kept, which reads the input several times. If omitted, duplicate keys are rejected.
        """
        snapshot = self._current()
        if last_by:
            require_values(self._conform(rows), self.spec)
            rows = drop_superseded(rows, *self.spec.key, last_by=last_by)
        with ExitStack() as stack:
            changes = stack.enter_context(cached(self._conform(rows)))
            # Validation materializes the cache, so later joins are planned with accurate size statistics.
            if not (count := enforce_constraints(changes, self.spec)):
                return
            if not (
                candidate_files := self._files_to_compare(
                    changes, count, snapshot.files
                )
            ):
                self._commit(
                    snapshot, added=self._write(changes, resize=count < _MANY_ROWS)
                )
                return
            existing = self._scan_by_place(candidate_files)
            if keep_newer:
                stale_keys = self._stage(self._outdated(changes, existing), stack)
                if stale_count := stale_keys.count():
                    changes, count = (
                        changes.join(stale_keys, list(self.spec.key), "left_anti"),
                        count - stale_count,
                    )
            fingerprints = self._stage(find_new_fingerprints(changes, existing), stack)
            if not (changed_count := fingerprints.count()):
                return
            if changed_count < count:
                changes = stack.enter_context(
                    cached(filter_by_fingerprints(changes, fingerprints))
                )
            self._merge(
                snapshot,
                changes,
                self._stage(self._displaced(changes, existing), stack),
            )

    def compact(self) -> None:
        """Compact the small files left by frequent writes into fewer, larger files."""
        snapshot = self._current()
        if snapshot.files:
            added = self._write(self._scan(snapshot.files), resize=True)
            self._commit(snapshot, added=added, removed=snapshot.files)

    def _require_log(self) -> None:
        if self.spec.key:
            raise TypeError(
                f"{self.spec.name} has a key, which appending could store twice: use upsert"
            )

    def _stage(self, rows: DataFrame, stack: ExitStack) -> DataFrame:
        return stack.enter_context(staged(rows, within=self.folder))

    def _files_to_compare(
        self, incoming: DataFrame, count: int, files: Collection[str]
    ) -> list[str]:
        """Return all files that may share a key or unique value with any of the ``count`` incoming rows."""
        if not files:
            return []
        existing = self._scan_by_place(files)
        if count >= _MANY_ROWS and 2 * count >= existing.count():
            return list(files)
        hash_exprs = (
            F.xxhash64(*key_columns).alias("_hash")
            for key_columns in self.spec.identifiers
        )
        matches = union_all(
            existing.select(expr, "_file").join(incoming.select(expr), "_hash")
            for expr in hash_exprs
        )
        return list(self._rows_by_file(matches, files))

    def _outdated(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the keys whose existing row is later in source order than the incoming row."""
        key = list(self.spec.key)
        existing_versions = bloom_prefilter(existing, incoming, *key).select(
            *key, arrival_order().alias("_stored")
        )
        return (
            incoming.join(existing_versions, key)
            .filter(arrival_order() < F.col("_stored"))
            .select(*key)
        )

    def _displaced(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the file ID and position of each existing row replaced by ``changes``."""
        return union_all(
            bloom_prefilter(existing, changes, *keys)
            .join(changes, keys, "left_semi")
            .select("_file", "_place")
            for keys in self.spec.identifiers
        )

    def _merge(
        self, snapshot: _Commit, changes: DataFrame, replaced: DataFrame
    ) -> None:
        """Write the changes, rewrite the affected files without the replaced rows, and commit."""
        affected_files = self._rows_by_file(replaced, snapshot.files)
        if not affected_files:
            added = self._write(changes, resize=True)
        elif sum(affected_files.values()) <= _BROADCAST_PLACES:
            unchanged = self._scan_by_place(affected_files).join(
                F.broadcast(replaced), replaced.columns, "left_anti"
            )
            added = self._save(
                self._with_folders(unchanged).unionByName(self._resized(changes))
            )
        else:
            unchanged = self._scan_by_place(affected_files).join(
                replaced, replaced.columns, "left_anti"
            )
            added = self._write(
                self._conform(unchanged).unionByName(changes), resize=True
            )
        self._commit(snapshot, added=added, removed=affected_files)

    def _rows_by_file(self, rows: DataFrame, files: Iterable[str]) -> dict[str, int]:
        """Count ``rows`` per file, omitting files with no matches."""
        path_array = F.split(F.lit("\n".join(files)), "\n")
        paths = self.spark.range(1, numPartitions=1).select(
            F.explode(path_array).alias("path")
        )
        counts = (
            rows.groupBy("_file")
            .count()
            .join(F.broadcast(paths), F.col("_file") == _file_id("path"))
        )
        return dict(counts.select("path", "count").collect())

    def _current(self) -> _Commit:
        version = self._commits.last_number()
        if version is None:
            raise MissingTableError(
                f"There is no table {self.spec.name} at {self.folder.path}"
            )
        return _Commit(version, **self._commits.read(version))

    def _commit(
        self,
        snapshot: _Commit,
        added: Iterable[str],
        removed: Iterable[str] = (),
        batch: BatchId | None = None,
        row_ids: list[int] | None = None,
    ) -> None:
        removed_files = set(removed)
        files = {
            file: row_id_range
            for file, row_id_range in snapshot.files.items()
            if file not in removed_files
        }
        files.update(dict.fromkeys(added, row_ids))
        batches = (
            {**snapshot.batches, batch.stream: batch.number}
            if batch
            else snapshot.batches
        )
        self._commits.write(snapshot.number + 1, {"files": files, "batches": batches})

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {sql_type}) AS `{name}`"
                for name, sql_type in self.spec.stored_columns.items()
            )
        )

    def _write(self, rows: DataFrame, resize: bool = False) -> list[str]:
        """Write new data files. Set ``resize`` to rebalance input not already balanced by a shuffle."""
        return self._save(
            self._resized(rows)
            if resize or self.spec.partitions
            else self._conform(rows)
        )

    def _with_folders(self, rows: DataFrame) -> DataFrame:
        return self._conform(rows).withColumns(
            {name: F.expr(expr) for name, expr in self.spec.partitions.items()}
        )

    def _resized(self, rows: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions and splits skewed ones, such as a high-volume month.
        return self._with_folders(rows).hint("rebalance", *self.spec.partitions)

    def _save(self, rows: DataFrame) -> list[str]:
        target = self._data / f"write={uuid4().hex}"
        if self.spec.key:
            # Sort so that key lookups can skip pages using min/max statistics.
            rows = rows.sortWithinPartitions(*self.spec.partitions, *self.spec.key)
        writer = rows.write.format(self.spec.file_format).options(
            **self._format_options()
        )
        writer.partitionBy(*self.spec.partitions).save(target.path)
        return self._files_in(target)

    def _scan(self, files: Iterable[str]) -> DataFrame:
        paths = [(self._data / file).pattern for file in files]
        if not paths:
            null_partition_columns = dict.fromkeys(
                self.spec.partitions, F.lit(None).cast("int")
            )
            return self._conform(self.spark.range(0).limit(0)).withColumns(
                null_partition_columns
            )
        return self._reader().option("basePath", self._data.path).load(paths)

    def _scan_by_place(self, files: Iterable[str]) -> DataFrame:
        """Read rows with their file ID (``_file``) and position (``_place``).

        Only Parquet exposes a row index, so other formats use the key as the position.
        """
        position = (
            F.col("_metadata.row_index")
            if self.spec.file_format == "parquet"
            else F.struct(*self.spec.key)
        )
        return self._scan(files).withColumns(
            {"_file": _file_id("_metadata.file_path"), "_place": position}
        )

    def _reader(self) -> DataFrameReader:
        partition_columns = {
            "write": "string",
            **dict.fromkeys(self.spec.partitions, "int"),
        }
        columns = {**self.spec.stored_columns, **partition_columns}
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        reader = self.spark.read.format(self.spec.file_format).schema(schema)
        return reader.options(**self._format_options())

    def _format_options(self) -> dict:
        return CSV_DIALECT if self.spec.file_format == "csv" else _PARQUET_OPTIONS

    def _files_in(self, folder: Location) -> list[str]:
        return sorted(
            map(_relative_path, self._reader().load(folder.pattern).inputFiles())
        )


def _file_id(path_column: str) -> Column:
    return F.xxhash64(F.substring_index(path_column, "write=", -1))


def _relative_path(file_path: str) -> str:
    return file_path[file_path.rindex("write=") :]
