"""Tables in layers (raw, silver, gold) over Parquet folders.

Each refresh writes a table into a new version folder, validates what was
written, and only then points the catalog's view of it there. A failed check
or a stopped run therefore leaves the previous version published. Databases
are named after their layer. Append-only histories are tables of their own.

The root folder comes from the session: ``salesflow.lake.root`` when set,
otherwise a ``lake`` folder inside ``spark.checkpoint.dir``. On a cluster
that setting names shared storage; a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import atexit
import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets its own."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="salesflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


#: Spark's setting that deletes a query's shuffle files as soon as the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Keep the shuffle files of the queries run inside only until each has ended.

    Without this they stay until the garbage collector finds the plan unused, so a job
    that stores its result in many steps holds the files of all steps at once.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Lake:
    """Where the layered tables live and how they are named."""

    spark: SparkSession
    root: str
    prefix: str = ""
    #: Version folders written through this object and not published yet.
    unpublished: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, prefix: str = "") -> Lake:
        root = spark.conf.get("salesflow.lake.root", None)
        if not root:
            root = checkpoint_dir(spark) + "/lake"
        return cls(spark, root.rstrip("/"), prefix)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def new_version(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.folder(layer, name)}/version={run_id}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def history(self, layer: str, name: str) -> DataFrame | None:
        """An append-only table, from the catalog or, in a new session, from its folder."""
        if self.exists(layer, name):
            return self.table(layer, name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder(layer, name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path) and any(
            s.getPath().getName().endswith(".parquet") for s in fs.listStatus(path)
        ):
            return self.spark.read.parquet(self.folder(layer, name))
        return None


def new_run_id() -> str:
    """A sortable, unique name for one run's version folders."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Staged:
    """A table written to its version folder but not yet published."""

    lake: Lake
    layer: str
    name: str
    path: str
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        return self.lake.spark.read.parquet(self.path)


def stage(
    lake: Lake,
    df: DataFrame,
    layer: str,
    name: str,
    run_id: str,
    partition_by: Sequence[str] = (),
) -> Staged:
    """Write ``df`` to a new version folder of ``layer.name``."""
    path = lake.new_version(layer, name, run_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    lake.unpublished.add(path)
    with brief_shuffles(lake.spark):
        writer.parquet(path)
    return Staged(lake, layer, name, path, tuple(partition_by))


@contextmanager
def discarded_if_stopped(lake: Lake) -> Iterator[None]:
    """If an error ends the work inside, delete the version folders it wrote and didn't publish."""
    before = set(lake.unpublished)
    try:
        yield
    except Exception:
        for path in lake.unpublished - before:
            delete_folder(lake.spark, path)
        lake.unpublished.intersection_update(before)
        raise


def delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def delete_at_exit(lake: Lake, path: str) -> None:
    """Delete a folder that this process has written when it ends, if the session still runs then."""

    def delete() -> None:
        context = lake.spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            delete_folder(lake.spark, path)

    atexit.register(delete)


def register(
    staged: Staged,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Let ``layer.name`` show the staged folder, with its descriptions.

    The name is a view of one version's files, so readers see the old version or the
    new one and a stop in between never leaves the name without a table.
    """
    rows = f"SELECT {', '.join(f'`{c}`' for c in staged.read().columns)} FROM parquet.`{staged.path}`"
    staged.lake.unpublished.discard(staged.path)
    return register_rows(staged.lake, staged.layer, staged.name, rows, comment, column_comments)


def register_rows(
    lake: Lake,
    layer: str,
    name: str,
    rows: str,
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Let ``layer.name`` show what the statement ``rows`` selects from stored files."""
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)}")
    full = lake.table_name(layer, name)
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        spark.sql(f"DROP TABLE {full}")
    comments = column_comments or {}
    described = [f"`{c}`" + (f" COMMENT {quoted(comments[c])}" if comments.get(c) else "") for c in spark.sql(rows).columns]
    spark.sql(
        f"CREATE OR REPLACE VIEW {full} ({', '.join(described)}) "
        + (f"COMMENT {quoted(comment)} " if comment else "")
        + f"AS {rows}"
    )
    return spark.table(full)


def replace_table(
    lake: Lake,
    df: DataFrame,
    layer: str,
    name: str,
    run_id: str | None = None,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full refresh of data and schema: stage, then publish."""
    staged = stage(lake, df, layer, name, run_id or new_run_id(), partition_by)
    return register(staged, comment, column_comments)


def ensure_table(
    lake: Lake, layer: str, name: str, schema_ddl: str, comment: str | None = None
) -> DataFrame:
    """Create an empty append-only table once; later calls keep its rows."""
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)}")
    full = lake.table_name(layer, name)
    if not spark.catalog.tableExists(full):
        ddl = (
            f"CREATE TABLE IF NOT EXISTS {full} ({schema_ddl}) USING parquet "
            f"LOCATION {quoted(lake.folder(layer, name))}"
        )
        if comment:
            ddl += f" COMMENT {quoted(comment)}"
        spark.sql(ddl)
    return spark.table(full)


def append_history(lake: Lake, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Append rows by column name, adding any new columns to the table first."""
    spark = lake.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)}")
    full = lake.table_name(layer, name)
    if not spark.catalog.tableExists(full):
        df.write.mode("append").option("path", lake.folder(layer, name)).format(
            "parquet"
        ).saveAsTable(full)
        return spark.table(full)
    current = spark.table(full).schema
    have = {f.name for f in current.fields}
    extra = [f for f in df.schema.fields if f.name not in have]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
        current = spark.table(full).schema
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in current.fields
        ]
    )
    aligned.write.mode("append").insertInto(full)
    spark.catalog.refreshTable(full)
    return spark.table(full)
