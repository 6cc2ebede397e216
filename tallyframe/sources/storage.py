"""Where jobs write, and how they replace a table without exposing half a write.

Jobs that persist results write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and the driver can reach it), never
under a machine-local temporary folder.

Parquet datasets have no transactions. ``VersionedTable`` gives the one
guarantee the jobs need, an atomic switch from the old contents to the new:
every write goes to a fresh numbered directory, Spark's output committer
writes ``_SUCCESS`` only after all files are in place, and readers take the
newest directory that has it. A job that dies half way leaves an incomplete
directory that readers ignore; the next run simply writes a newer one.
A lakehouse format (Delta Lake, Apache Iceberg) offers the same through
``MERGE INTO``; the jobs keep to plain Parquet so they run on any cluster.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, or from the SparkContext's checkpoint
    directory when one was set at runtime. A session without either has no
    place every executor can reach, so the caller must configure one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the driver and all executors"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/tallyframe/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (``_SUCCESS`` exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def input_mark(source: DataFrame, *parameters: object) -> str:
    """A short name for what a job reads: the source's files and the parameters.

    Outputs written once go to a folder of this name, so a rerun finds its
    finished work, while other files or parameters get work of their own. A
    file replaced in place is another file: its length and time count too.
    """
    wanted = {unquote(urlsplit(f).path) for f in source.inputFiles()}
    described = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in source.inputFiles()}):  # one listing for all files of a folder
        fs, path = _fs(source.sparkSession, unquote(folder))
        for status in fs.listStatus(path):
            if status.getPath().toUri().getPath() in wanted:
                described.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    described = "\n".join([*sorted(described), *map(repr, parameters)])
    return hashlib.sha256(described.encode()).hexdigest()[:16]


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    Returns True when it wrote. A half-finished earlier write is replaced, so
    a restarted job produces each output exactly once.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    df.write.mode("overwrite").format(fmt).save(path)
    return True


class VersionedTable:
    """A Parquet table whose contents are replaced atomically, version by version."""

    PREFIX = "version-"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _numbers(self) -> list[int]:
        """Numbers of all version directories, complete or not, ascending."""
        return sorted(
            int(n[len(self.PREFIX):]) for n in list_children(self.spark, self.root) if n.startswith(self.PREFIX)
        )

    def versions(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        return [v for v in self._numbers() if is_complete(self.spark, self._path(v))]

    def _path(self, version: int) -> str:
        return f"{self.root}/{self.PREFIX}{version:010d}"

    def current_path(self) -> str | None:
        """The newest committed version; checks versions newest first and stops at the first."""
        for version in reversed(self._numbers()):
            if is_complete(self.spark, self._path(version)):
                return self._path(version)
        return None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        """The newest committed contents; an empty frame when nothing was written."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path.

        ``df`` may read the current version: the new files go to a different
        directory, so Spark never overwrites a path it is reading.
        """
        found = self._numbers()
        path = self._path((found[-1] + 1) if found else 1)
        df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.mode(
            "error"
        ).parquet(path)
        return path

    def register(self, table: str) -> None:
        """Point catalog table ``table`` at the current version (atomic switch)."""
        path = self.current_path()
        if path is None:
            return
        spark = self.spark
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {table}")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'")
