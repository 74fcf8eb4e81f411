"""Versioned Parquet tables with an atomic commit marker.

A table location holds immutable version folders ``v-<n>`` and a ``_commits``
folder with one small marker per committed version. A writer first writes the
whole version, then renames a finished marker into place without overwriting,
which is one step on HDFS; readers take the highest marker. So readers never see a half-written table, and two writers racing for
the same version number cannot both commit. Old versions stay readable.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.session import checkpoint_dir

_COMMITS = "_commits"
# Readers of a version skip folders that start with an underscore.
_COMPANION = "_companion"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def current_version(spark: SparkSession, location: str) -> int | None:
    fs, jvm = _fs(spark, location)
    commits = jvm.org.apache.hadoop.fs.Path(f"{location}/{_COMMITS}")
    if not fs.exists(commits):
        return None
    versions = [int(s.getPath().getName()) for s in fs.listStatus(commits)
                if s.getPath().getName().isdigit()]
    return max(versions) if versions else None


def version_path(location: str, version: int) -> str:
    return f"{location}/v-{version:010d}"


def commit(spark: SparkSession, df: DataFrame, location: str, sort_by: list[str] | None = None,
           expected: int | None = -1, companion: DataFrame | None = None, tasks: int = 1) -> int:
    """Write ``df`` as the next version and commit it; returns the version number.

    ``sort_by`` range-partitions and sorts the files, so each file covers one
    key range and Parquet statistics let a key lookup skip the rest.
    ``expected`` guards against a concurrent writer: the commit fails when the
    current version is no longer the one the new data was derived from.
    ``companion`` rows become visible in the same step; see ``read_companion``.
    ``tasks`` asks for at least so many tasks to sort the rows, for data that needs more than usual.
    """
    current = current_version(spark, location)
    if expected != -1 and expected != current:
        raise RuntimeError(f"{location} moved from version {expected} to {current}")
    version = 0 if current is None else current + 1
    out = df
    if sort_by:
        n = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        out = df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    # A fresh folder for each attempt: what a failed write left behind is in nobody's way.
    attempt = f"{version_path(location, version)}/attempt={uuid.uuid4().hex}"
    out.write.mode("errorifexists").parquet(attempt)
    if companion is not None:
        companion.write.mode("errorifexists").parquet(f"{attempt}/{_COMPANION}")
    if not _create_marker(spark, _marker_path(location, f"{version:010d}"), attempt):
        raise RuntimeError(f"another writer committed version {version} of {location}")
    return version


def commit_manifest(spark: SparkSession, location: str, text: str, expected: int | None) -> int:
    """Make ``text`` the next version's marker, unless the current version is no longer ``expected``."""
    version = 0 if expected is None else expected + 1
    if current_version(spark, location) != expected or not _create_marker(spark, _marker_path(location, f"{version:010d}"), text):
        raise RuntimeError(f"another writer committed to {location} after version {expected}")
    return version


def read_manifest(spark: SparkSession, location: str) -> tuple[int | None, str | None]:
    """The current version and its marker's text; None for both if nothing is committed."""
    version = current_version(spark, location)
    return version, None if version is None else _read_text(spark, _marker_path(location, f"{version:010d}"))


def read_current(spark: SparkSession, location: str, schema=None) -> DataFrame:
    version = current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed version under {location}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(_read_text(spark, _marker_path(location, f"{version:010d}")))


def read_companion(spark: SparkSession, location: str) -> DataFrame | None:
    """The rows committed beside the current version, or None if it has none."""
    version = current_version(spark, location)
    if version is None:
        return None
    path = f"{_read_text(spark, _marker_path(location, f'{version:010d}'))}/{_COMPANION}"
    return spark.read.parquet(path) if exists(spark, path) else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/termweave-{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read back from a fresh folder under the shared checkpoint folder.

    Columns are stored compressed, so this takes a fraction of the space of a checkpoint.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marker_path(folder: str, name) -> str:
    return f"{folder}/_commits/{name}"


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jvm = _fs(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a marker file; False when it already exists (someone committed first).

    The text is written under another name first, so a marker is there in whole or
    not at all, whenever its writer stops.
    """
    fs, jvm = _fs(spark, path)
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    if fs.exists(target):
        return False
    draft = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), no_overwriting)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _require_own_output(spark: SparkSession, folder: str) -> None:
    """Tie ``folder`` to the streaming query that first wrote it; refuse any other.

    Parts are named by micro-batch, and a new checkpoint counts these from 0
    again, so its first batches would pass for ones already written.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        return
    owner = f"{folder}/_query"
    _create_marker(spark, owner, query)
    if _read_text(spark, owner) != query:
        raise RuntimeError(f"{folder} was written by another streaming query; start it with its own "
                           "checkpoint, or use a new location with a new checkpoint")


def write_once(spark: SparkSession, df: DataFrame, folder: str, name, column: str) -> str:
    """Commit ``df`` as part ``name`` of ``folder`` unless that part is already committed.

    The rows go to a fresh ``<column>=<name>/attempt=<uuid>`` folder, which
    becomes visible when the part's marker is created; a replay of the same
    part finds the marker and writes nothing. Nothing is ever overwritten or
    removed. Returns the committed folder.
    """
    _require_own_output(spark, folder)
    marker = _marker_path(folder, name)
    if exists(spark, marker):
        # Still run the input: a stateful micro-batch must process every
        # partition before its state can commit.
        df.write.format("noop").mode("overwrite").save()
        return _read_text(spark, marker)
    attempt = f"{folder}/{column}={name}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(attempt)
    if _create_marker(spark, marker, attempt):
        return attempt
    return _read_text(spark, marker)


def committed_parts(spark: SparkSession, folder: str, parts=None) -> dict[str, str]:
    """Committed part name -> folder, for a folder written with ``write_once``.

    Only the markers of the named ``parts`` are read, when given.
    """
    if parts is not None:
        markers = {str(p): _marker_path(folder, p) for p in parts}
        return {name: _read_text(spark, marker) for name, marker in markers.items() if exists(spark, marker)}
    fs, jvm = _fs(spark, folder)
    commits = jvm.org.apache.hadoop.fs.Path(f"{folder}/_commits")
    if not fs.exists(commits):
        return {}
    return {s.getPath().getName(): _read_text(spark, s.getPath().toString())
            for s in fs.listStatus(commits) if not s.getPath().getName().startswith(".")}


def read_committed(spark: SparkSession, folder: str, schema=None, parts=None) -> DataFrame:
    """Rows of the committed parts (all, or the named ones), with the part column.

    With a ``schema``, a folder without committed parts has no rows; their parts are micro-batches.
    Named parts must be there.
    """
    committed = committed_parts(spark, folder, parts)
    if not committed:
        if schema is None or parts is not None:
            raise FileNotFoundError(f"nothing committed under {folder}")
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    reader = spark.read.option("basePath", folder)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*sorted(committed.values())).drop("attempt")
