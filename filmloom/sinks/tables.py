"""Append, upsert and counter tables on plain Parquet, where ``MERGE INTO`` is not available.

Each write adds a folder containing only the new rows, and reads merge the folders. A folder is
committed once Spark writes its ``_SUCCESS`` marker, so a failed write leaves the table unchanged.
Files are never overwritten, and a DataFrame read from a table stays valid for `KEPT_VERSIONS` more
writes. After that, each process deletes the superseded folders it wrote, so a service can run
indefinitely. Concurrent writers are not supported.

Versions are numbered from 0. A streaming job passes its batch number as ``version`` and computes
each write from the previous version. Rewriting a version supersedes the earlier attempt, so
replaying a batch is idempotent.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property, lru_cache, reduce
from operator import and_
from posixpath import basename
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import BooleanType, StructType

from filmloom import files
from filmloom.frames import empty_frame, null_safe_equals_sql, union_all
from filmloom.keys import anti_join
from filmloom.packed_keys import KEY_COLUMNS, pack_keys, unpack_keys
from filmloom.schemas import LONG, record
from filmloom.session import get_hash_partitions

# Number of similarly sized folders to merge. Keeps the folders per read logarithmic in the writes.
FAN_IN = 8

# Number of versions before the latest that remain readable.
KEPT_VERSIONS = 8

# A row group is read by a single task, so keep them small to read large files in parallel.
ROW_GROUP_BYTES = 4 << 20

# Table path -> folder written by this process -> last version that referenced the folder.
_own_folders: dict[str, dict[files.ManagedDirectory, int]] = defaultdict(dict)


class SchemaMismatchError(ValueError):
    """Raised when an existing table's schema differs from the requested schema."""


class _VersionFolder(NamedTuple):
    """A folder with the net changes of versions ``first`` to ``last``, ordered by ``serial``."""

    serial: int
    first: int
    last: int
    path: str

    @property
    def span(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class AppendTable:
    """A versioned table that retains every appended row.

    Rows can be partitioned by the low-cardinality ``partition_by`` columns and by a hash of the SQL
    expression ``hash_by``. Large partitions span multiple files, so a hot key is still split.
    A ``sharded`` table is written without a shuffle: every task writes a file to each partition,
    so the number of hash partitions is kept small.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    rows_per_file: int | None = None
    partition_by: Sequence[str] = ()
    hash_by: str | None = None
    sharded: bool = False

    def create(self) -> Self:
        """Create the table if it does not exist; otherwise check that its schema matches."""
        schema_path = f"{self.path}/_schema.json"
        if not files.exists(self.spark, schema_path):
            files.write_text(self.spark, schema_path, self.schema.json())
        elif (
            json.loads(files.read_text(self.spark, schema_path))
            != self.schema.jsonValue()
        ):
            raise SchemaMismatchError(
                f"{self.path} is not a table of {self.schema.simpleString()}"
            )
        return self

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written."""
        folders = self._folders()
        return folders[-1].last if folders else None

    def read(
        self, version: int | None = None, partitions: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot or a recent version, with an optional partition filter."""
        if version is not None and version < (self.version() or 0) - KEPT_VERSIONS:
            raise LookupError(f"Version {version} of {self.path} has expired.")
        return self._visible(self._combine(self._folders(version), partitions))

    def partitions_of(self, keys_df: DataFrame) -> Column | None:
        """Build a filter for `read` that selects the partitions that may contain the given keys.

        ``keys_df`` must include the columns used by ``hash_by``. Only partition values are
        collected to the driver, so it can be arbitrarily large.
        """
        if self.hash_by:
            keys_df = keys_df.withColumn("_part", self._hash_partition)
        if not (
            columns := [
                name for name in self._partition_columns if name in keys_df.columns
            ]
        ):
            return None
        value_sets = keys_df.agg(*map(collect_set, columns)).first()
        return reduce(
            and_, (col(name).isin(values) for name, values in zip(columns, value_sets))
        )

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return only those rows, read back from storage."""
        version = self._next_version() if version is None else version
        self._merge_recent(version - 1)
        return self._visible(self._write(rows, version, version))

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, 0, self._next_version())

    def compact(self) -> None:
        """Compact the table into a single folder, so reads need no merge."""
        if len(folders := self._folders()) > 1:
            self._write(self.read(), 0, folders[-1].last)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. Those from earlier runs need manual cleanup."""
        active_paths = {folder.path for folder in self._folders()}
        return sorted(
            set(files.glob_paths(self.spark, self.path, "[0-9]*")) - active_paths
        )

    def _file_schema(self) -> StructType:
        return self.schema

    @property
    def _partition_columns(self) -> list[str]:
        return [*self.partition_by, *(["_part"] if self.hash_by else [])]

    @cached_property
    def _hash_partition(self) -> Column:
        """The hash partition expression. The partition count is fixed on the table's first use."""
        metadata_path = f"{self.path}/_partitions"
        if not files.exists(self.spark, metadata_path):
            num_partitions = get_hash_partitions(self.spark, self.sharded)
            files.write_text(self.spark, metadata_path, str(num_partitions))
        num_partitions = int(files.read_text(self.spark, metadata_path))
        return expr(f"pmod(xxhash64({self.hash_by}), {num_partitions})")

    @cached_property
    def _open_partitioned(self) -> Callable[[str], DataFrame]:
        """A cached folder reader. Committed folders are immutable, so file listings are reused."""
        schema = StructType([*self._file_schema(), *record(_part=LONG)])
        return lru_cache(4 * FAN_IN)(
            lambda path: self.spark.read.schema(schema).parquet(path)
        )

    def _combine(
        self, folders: list[_VersionFolder], partitions: Column | None = None
    ) -> DataFrame:
        return self._scan([folder.path for folder in folders], partitions)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, paths: list[str], partitions: Column | None = None) -> DataFrame:
        schema = self._file_schema()
        if not paths:
            return empty_frame(self.spark, schema)
        if not self.partition_by and partitions is None:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        df = union_all(map(self._open_partitioned, paths))
        return (df if partitions is None else df.filter(partitions)).selectExpr(
            *schema.names
        )

    def _next_version(self) -> int:
        latest = self.version()
        return 0 if latest is None else latest + 1

    def _folders(self, version: int | None = None) -> list[_VersionFolder]:
        """Return the committed folders that make up a version, oldest first."""
        committed = []
        for marker in files.glob_paths(self.spark, self.path, "[0-9]*/_SUCCESS"):
            path = marker.rpartition("/")[0]
            committed.append(
                _VersionFolder(*map(int, basename(path).split("-")[:3]), path)
            )
        selected = []
        max_version = float("inf") if version is None else version
        for folder in sorted(committed, reverse=True):
            if folder.last <= max_version:
                selected.append(folder)
                max_version = folder.first - 1
        return selected[::-1]

    def _merge_recent(self, version: int) -> None:
        """Compact recent folders up to ``version``, skipping the first (usually the largest)."""
        while len(recent := self._folders(version)[1:][-FAN_IN:]) == FAN_IN:
            if recent[0].span >= FAN_IN * recent[-1].span:
                break
            self._write(self._combine(recent), recent[0].first, recent[-1].last)

    def _write(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        serial = max((folder.serial + 1 for folder in self._folders()), default=0)
        folder = files.ManagedDirectory(
            self.spark, self.path, f"{serial:08d}-{first}-{last}"
        )
        _own_folders[self.path][folder] = last
        rows = rows.withColumn("_version", lit(last)).to(self._file_schema())
        if self.hash_by:
            rows = rows.withColumn("_part", self._hash_partition)
        if (partition_cols := self._partition_columns) and not self.sharded:
            key_cols = [name for name in KEY_COLUMNS if (name, "string") in rows.dtypes]
            rows = unpack_keys(
                pack_keys(rows, key_cols).hint("rebalance", *partition_cols), key_cols
            )
        (
            rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("maxRecordsPerFile", self.rows_per_file or 0)
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .parquet(folder.path, partitionBy=partition_cols or None)
        )
        self._expire(last)
        return self._scan([folder.path])

    def _expire(self, version: int) -> None:
        owned = _own_folders[self.path]
        active = {basename(folder.path) for folder in self._folders()}
        for folder in list(owned):
            if basename(folder.path) in active:
                owned[folder] = version
            elif owned[folder] < version - KEPT_VERSIONS:
                folder.remove()
                del owned[folder]


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A table that supports upserts by ``key``. A key may have multiple rows.

    ``hash_by`` normally depends only on the key. If it does not, set ``keys_span_partitions``.
    Set ``wide`` to identify superseded rows from their keys before shuffling any full rows.
    """

    key: Sequence[str]
    keys_span_partitions: bool = False
    wide: bool = False

    def upsert(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key and return only those rows, read back from storage.

        Existing rows for the keys in ``replacing`` are also removed, so those keys are deleted
        unless they appear in ``rows``.
        """
        if replacing is not None:
            rows = union_all(
                [rows, replacing.selectExpr(*self.key, "true AS _deleted")]
            )
        return self.append(rows, version)

    def upsert_newer(self, rows: DataFrame, sequence_col: str) -> None:
        """Upsert rows whose key is new or whose ``sequence_col`` exceeds the stored value."""
        same_key = null_safe_equals_sql("offered", "held", self.key)
        is_stale = expr(f"{same_key} AND offered.{sequence_col} <= held.{sequence_col}")
        existing_df = self.read(partitions=self.partitions_of(rows))
        self.upsert(
            rows.alias("offered").join(existing_df.alias("held"), is_stale, "left_anti")
        )

    def _file_schema(self) -> StructType:
        return StructType(
            [*self.schema, *record(_deleted=BooleanType(), _version=LONG)]
        )

    def _combine(
        self, folders: list[_VersionFolder], partitions: Column | None = None
    ) -> DataFrame:
        """Drop rows whose key has a later version, with minimal shuffling of the other rows."""
        scan = super()._combine
        if len(folders) < 2:
            return scan(folders, partitions)
        updates_df = scan(
            folders[1:], None if self.keys_span_partitions else partitions
        )
        max_versions_df = updates_df.groupBy(*self.key).agg(
            expr("max(_version) AS latest")
        )
        older_df = scan(folders[:-1], partitions)
        retained_df = anti_join(
            older_df, max_versions_df, self.key, "_version < latest", self.wide
        )
        return retained_df.union(scan(folders[-1:], partitions))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter("_deleted IS NULL").drop("_deleted", "_version")


@dataclass(frozen=True)
class CounterTable(AppendTable):
    """A table of counts per ``key``, updated incrementally from deltas.

    Every non-key column is a count. A key is dropped when all of its counts reach zero.
    """

    key: Sequence[str]

    def add(self, deltas_df: DataFrame, version: int | None = None) -> None:
        """Apply count deltas, given one row per key. Omitted counts are unchanged."""
        self.append(
            self._nonzero(deltas_df.to(self.schema).fillna(0, self._counts())), version
        )

    def _counts(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]

    def _nonzero(self, rows: DataFrame) -> DataFrame:
        return rows.filter(" OR ".join(f"{name} != 0" for name in self._counts()))

    def _combine(
        self, folders: list[_VersionFolder], partitions: Column | None = None
    ) -> DataFrame:
        deltas_df = super()._combine(folders, partitions)
        if len(folders) < 2:
            return deltas_df
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in self._counts()]
        return self._nonzero(deltas_df.groupBy(*self.key).agg(*sum_exprs))
