"""Parquet tables with atomic multi-table transactions.

Every write goes to a new directory. A small versioned manifest then lists each table's paths, so
readers never see partial writes and a failed job leaves the previous snapshot intact. Files are
never overwritten or deleted, and only one job may write at a time.
"""

import copy
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from riskloom.operators.joins import anti_join, push_down_batch_keys
from riskloom.operators.selection import union_by_name
from riskloom.schemas import PRIMARY_KEYS, SCHEMAS
from riskloom.sources.files import FileSystemClient, Journal
from riskloom.sources.workspace import generate_output_path

# Parquet prunes row groups using min/max statistics on ids. URLs have no useful sort order, so
# they use Bloom filters instead.
_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#url_source": "true",
    "parquet.bloom.filter.fpp#url_source": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# ``rows`` and ``last_id`` are None while a table contains files without write-time statistics.
_EMPTY_TABLE_METADATA = {"schema": None, "paths": [], "rows": 0, "last_id": None}


@dataclass(frozen=True)
class WriteResult:
    """The result of one write: stored rows, row count, output path and maximum id."""

    rows: DataFrame
    count: int
    path: str
    last_id: int | None


class ConcurrentModificationError(RuntimeError):
    """Another job committed during this transaction. No changes were applied; retry the job."""


class _TransactionState(threading.local):
    """The current thread's uncommitted manifest, if a transaction is open."""

    draft: dict | None = None


class Warehouse:
    """Tables stored under ``root``, which defaults to a new, empty directory in shared storage.

    Rows written to a table in ``SCHEMAS`` are projected to its declared columns. Any ``extra``
    columns are also written and returned, so that a job can report on what it stored.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._files = FileSystemClient(spark)
        self.root = self._files.absolute(
            root or generate_output_path(spark, "warehouse")
        )
        self._manifests = Journal(spark, f"{self.root}/manifests")
        self._open = _TransactionState()

    def tables(self) -> list[str]:
        return list(self._manifest()["tables"])

    def read(self, table: str) -> DataFrame:
        """Read a table's current snapshot. A declared table that was never written is empty."""
        return self._scan(table, *self._entry(table)["paths"])

    def count(self, table: str) -> int:
        row_count = self._entry(table)["rows"]
        return self.read(table).count() if row_count is None else row_count

    def next_id(self, table: str) -> int:
        """Return the table's maximum primary key plus one."""
        metadata = self._entry(table)
        if metadata["rows"] is None:
            return 1 + (
                self.read(table).agg(F.max(PRIMARY_KEYS[table])).first()[0] or 0
            )
        return 1 + (metadata["last_id"] or 0)

    def unseen(self, df: DataFrame, key: str, *tables: str) -> DataFrame:
        """Return the rows whose ``key`` does not exist in any of the given tables."""
        key_dfs = [
            self.read(table).select(key) for table in tables if table in self.tables()
        ]
        return anti_join(df, union_by_name(key_dfs), key) if key_dfs else df

    def progress(self, name: str) -> int:
        """Return the last offset stored under ``name`` by ``set_progress``, or -1 if none."""
        return self._manifest()["progress"].get(name, -1)

    def superseded_paths(self) -> list[str]:
        """List files left by old versions and failed jobs. Delete only while no job is running."""
        if not self._files.exists(tables_dir := f"{self.root}/tables"):
            return []
        all_files = self.spark.read.load(
            tables_dir, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        active_files = (
            file for table in self.tables() for file in self.read(table).inputFiles()
        )
        return sorted(map(unquote, set(all_files).difference(active_files)))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll back if it raises.

        Reads inside the block see its uncommitted writes. Nested blocks join the outer transaction.
        """
        if self._open.draft is not None:
            yield
            return
        version = self._manifests.last_number()
        base_manifest = self._load(version)
        pending_manifest = self._open.draft = copy.deepcopy(base_manifest)
        try:
            yield
        finally:
            self._open.draft = None
        try:
            if pending_manifest != base_manifest:
                self._manifests.write(version + 1, pending_manifest)
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"Another job changed {self.root} meanwhile."
            ) from error

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet files as a table's data without copying or modifying them."""
        self._change(table, paths=[self._files.absolute(path)], rows=None, last_id=None)

    def append(
        self, table: str, df: DataFrame, extra: Sequence[str] = ()
    ) -> WriteResult:
        with self.transaction():
            result = self._write(table, df, extra)
            metadata = self._entry(table)
            if table not in SCHEMAS:
                self._change(table, schema=result.rows.drop(*extra).schema.toDDL())
            if result.count or not metadata["paths"]:
                self._change(table, paths=[*metadata["paths"], result.path])
            if metadata["rows"] is not None:
                max_id = max(
                    {metadata["last_id"], result.last_id} - {None}, default=None
                )
                self._change(
                    table, rows=metadata["rows"] + result.count, last_id=max_id
                )
        return result

    def replace(
        self, table: str, df: DataFrame, extra: Sequence[str] = ()
    ) -> WriteResult:
        with self.transaction():
            self._change(table, **_EMPTY_TABLE_METADATA)
            return self.append(table, df, extra)

    def update(
        self,
        table: str,
        df: DataFrame,
        extra: Sequence[str] = (),
        key: str | None = None,
    ) -> WriteResult:
        """Upsert rows on ``key``, which defaults to the primary key.

        Only files containing a matching key are rewritten.
        """
        key = key or PRIMARY_KEYS[table]
        with self.transaction():
            paths = self._entry(table)["paths"]
            result = self.append(table, df, extra)
            if not (paths and result.count):
                return result
            existing = self._scan(table, *paths).select(key, "_metadata.file_path")
            matched = push_down_batch_keys(result.rows, existing, key).join(
                result.rows, key, "left_semi"
            )
            files = matched.select("file_path").distinct().toLocalIterator()
            if files_to_rewrite := {
                self._files.absolute(unquote(file)) for (file,) in files
            }:
                self._change(
                    table,
                    paths=[*self._without(table, paths, files_to_rewrite), result.path],
                )
                self._change(table, rows=None, last_id=None)
                self.append(
                    table,
                    anti_join(self._scan(table, *files_to_rewrite), result.rows, key),
                )
        return result

    def remove(
        self, table: str, df: DataFrame, delete_flag: str, *return_columns: str
    ) -> DataFrame:
        """Overwrite a table with the unflagged rows; return ``return_columns`` of the deleted rows.

        Both come from a single pass over ``df``. Other columns of deleted rows are written as null.
        """
        is_deleted = col(delete_flag).eqNullSafe(True)
        path = self._new_path(table)
        columns = (
            when(~is_deleted | lit(name in return_columns), col(name)).alias(name)
            for name in self.read(table).columns
        )
        masked = df.select(*columns, is_deleted.alias("removed"))
        masked.write.partitionBy("removed").parquet(path)
        if self._files.exists(retained_path := f"{path}/removed=false"):
            self.adopt(table, retained_path)
        else:
            self.clear(table)
        return (
            self.spark.read.schema(masked.schema)
            .parquet(path)
            .filter("removed")
            .select(*return_columns)
        )

    def clear(self, table: str) -> None:
        """Truncate a table, preserving its schema."""
        self.replace(table, self._scan(table))

    def set_progress(self, name: str, offset: int) -> None:
        """Record an incremental job's offset in the same transaction as its table writes."""
        with self.transaction():
            self._open.draft["progress"][name] = offset

    def _without(
        self, table: str, paths: Sequence[str], excluded_files: set[str]
    ) -> Iterator[str]:
        """Yield ``paths`` minus ``excluded_files``, expanding affected directories into files."""
        affected_dirs = {file[: file.rindex("/") + 1] for file in excluded_files}
        for path in paths:
            if any(directory.startswith(f"{path}/") for directory in affected_dirs):
                data_files = (
                    unquote(file) for file in self._scan(table, path).inputFiles()
                )
                yield from sorted(
                    set(map(self._files.absolute, data_files)) - excluded_files
                )
            elif path not in excluded_files:
                yield path

    def _scan(self, table: str, *paths: str) -> DataFrame:
        schema = self._entry(table)["schema"] or SCHEMAS[table]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(
        self, table: str, df: DataFrame, extra: Sequence[str] = ()
    ) -> WriteResult:
        if table in SCHEMAS:
            fields = StructType.fromDDL(SCHEMAS[table]).fields
            casts = (
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
            df = df.selectExpr(*casts, *extra)
        path = self._new_path(table)
        observation = Observation()
        max_id = F.max(PRIMARY_KEYS.get(table, lit(0))).alias("last_id")
        observed = df.observe(observation, F.count("*").alias("rows"), max_id)
        observed.write.options(**_WRITE_OPTIONS).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        return WriteResult(
            stored, observation.get["rows"], path, observation.get["last_id"]
        )

    def _new_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}/{uuid.uuid4().hex}"

    def _entry(self, table: str) -> dict:
        return self._manifest()["tables"].get(table, _EMPTY_TABLE_METADATA)

    def _change(self, table: str, **fields) -> None:
        with self.transaction():
            self._open.draft["tables"][table] = self._entry(table) | fields

    def _manifest(self) -> dict:
        return self._open.draft or self._load(self._manifests.last_number())

    def _load(self, version: int) -> dict:
        return (
            self._manifests.read(version) if version else {"tables": {}, "progress": {}}
        )
