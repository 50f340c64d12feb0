"""Versioned Parquet tables under one root folder.

Every write goes to a fresh version folder, so the previous contents stay
untouched until a *commit* names the new version. A commit is one small
manifest written by a single Spark job; file output becomes visible only
when the job commits, so readers see all tables of a commit, of whatever
layer, switch at once or none of them. A failed or killed refresh leaves at most an
unreferenced version folder behind, never an empty or partial table.

Layout::

    {root}/{layer}/{table}/v={version}/part-*.parquet
    {root}/_commits/commit={version}/part-*.json
    {root}/_audit/part-*.parquet

Rows added to a table are written to a folder of their own. The version then names all
its folders in braces, a pattern that Spark's readers expand, so no stored row is copied.

Commits sort by time, and the current version of a table is the one that its
newest commit names. The catalog (``{layer}.{table}``) is repointed after
every commit for SQL readers within a session.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.sinks.files import exists, remove_own

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("layer_seconds", T.DoubleType()),  # of the whole layer, repeated for each of its tables
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def new_version() -> str:
    """A version id that sorts by creation time and is unique across drivers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside the block at its end, not some time later."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


@dataclass(frozen=True)
class Written:
    """A version written but not yet committed."""

    layer: str
    table: str
    version: str
    rows: int

    @property
    def folders(self) -> list[str]:
        """Ids of the folders that make up this version."""
        return self.version.strip("{}").split(",")


class TableStore:
    """Versioned tables of the warehouse layers under ``root`` (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: list[tuple[str, str, str]] = []  # layer, table and version of all that this store has begun to write

    # -- paths ----------------------------------------------------------------
    def version_path(self, layer: str, table: str, version: str) -> str:
        return f"{self.root}/{layer}/{table}/v={version}"

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    # -- writing --------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        version: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Written:
        """Write ``df`` as a new, uncommitted version and return its row count.

        The count is observed during the write itself, so the data is read once.
        """
        version = version or new_version()
        self._own.append((layer, table, version))
        observation = Observation(f"rows_{layer}_{table}_{version}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_removed(self.spark):
            writer.parquet(self.version_path(layer, table, version))
        return Written(layer, table, version, int(observation.get["rows"]))

    def add(self, df: DataFrame, layer: str, table: str, version: str | None = None) -> Written:
        """Write ``df`` beside the current rows of a table; both make up the new, uncommitted version."""
        new = self.write(df, layer, table, version)
        current = self.current_versions(layer).get(table)
        if current is None:
            return new
        return Written(layer, table, f"{{{','.join([*current.folders, new.version])}}}", current.rows + new.rows)

    def commit(self, written: Sequence[Written]) -> str | None:
        """Make the given versions, of one or more layers, current together, in one manifest file."""
        if not written:
            return None
        commit_id = new_version()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(w.layer, w.table, w.version, w.rows, now) for w in written]
        manifest = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        manifest.write.mode("errorifexists").json(f"{self._commits}/commit={commit_id}")
        self._repoint_catalog(written)
        return commit_id

    def full_refresh(self, df: DataFrame, layer: str, table: str) -> Written:
        """Replace one table's contents: write a new version and commit it alone."""
        written = self.write(df, layer, table)
        self.commit([written])
        return written

    def purge(self) -> int:
        """Remove the versions that this store has written and no table reads any more; returns how many.

        Those of stopped and failed writes are among them. Versions written by others, such as
        an earlier application, stay; :meth:`superseded` lists them. Tables read before a later commit
        must not be used afterwards.
        """
        current = {(layer, table, folder) for layer in {x[0] for x in self._own} for table, w in self.current_versions(layer).items() for folder in w.folders}
        superseded = [x for x in self._own if x not in current]
        self._own = [x for x in self._own if x in current]
        return sum(remove_own(self.spark, self.version_path(*x)) for x in superseded)

    def superseded(self) -> list[str]:
        """Folders in storage that were once committed and that no table reads any more, whoever wrote them."""
        ever = {(r.layer, r.table_name, r.version) for r in self._manifests().select("layer", "table_name", "version").distinct().collect()}
        folders = {(layer, table, f) for layer, table, version in ever for f in Written(layer, table, version, 0).folders}
        current = {(layer, table, f) for layer in {x[0] for x in ever} for table, w in self.current_versions(layer).items() for f in w.folders}
        return sorted(path for path in (self.version_path(*x) for x in folders - current) if exists(self.spark, path))

    # -- reading --------------------------------------------------------------
    def _manifests(self) -> DataFrame:
        """All commits, one row for each version that they made current."""
        schema = T.StructType([*MANIFEST_SCHEMA, T.StructField("commit", T.StringType())])
        if not exists(self.spark, self._commits):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self._commits)

    def current_versions(self, layer: str) -> dict[str, Written]:
        """The committed version of every table of a layer (small metadata read)."""
        latest = (
            self._manifests()
            .where(F.col("layer") == layer)
            .groupBy("table_name")
            .agg(F.max_by(F.struct("version", "rows"), "commit").alias("v"))
            .select("table_name", "v.version", "v.rows")
        )
        return {r.table_name: Written(layer, r.table_name, r.version, r.rows) for r in latest.collect()}

    def read(self, layer: str, table: str) -> DataFrame:
        """The committed contents of one table."""
        current = self.current_versions(layer)
        if table not in current:
            raise KeyError(f"{layer}.{table} has never been committed under {self.root}")
        return self.spark.read.parquet(self.version_path(layer, table, current[table].version))

    def read_layer(self, layer: str, tables: Sequence[str]) -> dict[str, DataFrame]:
        current = self.current_versions(layer)
        missing = [t for t in tables if t not in current]
        if missing:
            raise KeyError(f"{layer} has no committed version of {missing} under {self.root}")
        return {t: self.spark.read.parquet(self.version_path(layer, t, current[t].version)) for t in tables}

    # -- catalog --------------------------------------------------------------
    def ensure_databases(self, layers: Sequence[str]) -> None:
        """Create one catalog database per layer if it is missing."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def ensure_tables(self, layer: str, schemas: Mapping[str, T.StructType]) -> None:
        """Declare a layer's tables in the catalog if missing (empty until the first commit)."""
        for table, schema in schemas.items():
            if not self.spark.catalog.tableExists(f"{layer}.{table}"):
                self.spark.catalog.createTable(
                    f"{layer}.{table}", path=f"{self.root}/{layer}/{table}/empty", source="parquet", schema=schema
                )

    def _repoint_catalog(self, written: Sequence[Written]) -> None:
        for w in written:
            name = f"{w.layer}.{w.table}"
            path = self.version_path(w.layer, w.table, w.version)
            if not (self.spark.catalog.databaseExists(w.layer) and self.spark.catalog.tableExists(name)):
                continue
            is_view = self.spark.catalog.getTable(name).tableType == "VIEW"
            if is_view or len(w.folders) > 1:
                columns = self.spark.table(name).columns
                if not is_view:  # a catalog table has one folder; only its name goes, as its files are external
                    self.spark.sql(f"DROP TABLE {name}")
                self._view_columns(name, path, columns)
            else:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)

    def _view_columns(self, name: str, path: str, columns: Sequence[str]) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path}`")

    def publish_columns(self, layer: str, table: str, columns: Sequence[str]) -> None:
        """Name the current version in the catalog as a view of these columns, leaving out storage partitions."""
        path = self.version_path(layer, table, self.current_versions(layer)[table].version)
        self._view_columns(f"{layer}.{table}", path, columns)

    # -- audit ----------------------------------------------------------------
    def append_audit(self, rows: Sequence[tuple]) -> None:
        """Append audit rows (``AUDIT_SCHEMA``); each append is one atomic job."""
        if rows:
            self.spark.createDataFrame(list(rows), AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def read_audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
