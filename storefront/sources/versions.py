"""Versioned table publishing: every table of a version becomes visible together or not at all.

Parquet files cannot be updated in place, so each batch job writes a whole new
version of the tables it changes. A version lives under
``<root>/v=<number>/`` and each attempt writes into its own
``attempt=<id>`` folder. After every table is complete, the version is published
by renaming a finished marker file, which names the attempt, into its place.
Readers only look at committed versions, so a stopped job leaves nothing
half-visible, and re-running a committed version is a no-op, which makes
replays idempotent. Nothing is ever deleted or overwritten.

A version can also continue tables of an earlier one: it then holds only the
rows it adds, or none, and its marker names the version that has the others.
"""

from __future__ import annotations

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storefront.session import together

MARKER = "_COMMITTED.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def _manifest(spark: SparkSession, root: str, version: int) -> dict | None:
    marker = f"{version_path(root, version)}/{MARKER}"
    if not exists(spark, marker):
        return None
    fs, p = _fs(spark, marker)
    stream = fs.open(p)
    try:
        written = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(written)


def committed_attempt(spark: SparkSession, root: str, version: int) -> str | None:
    """The folder holding a committed version's tables, or None when it is not committed."""
    manifest = _manifest(spark, root, version)
    return None if manifest is None else f"{version_path(root, version)}/attempt={manifest['attempt']}"


def table_folders(spark: SparkSession, root: str, version: int, table: str) -> list[str]:
    """The folders that together hold one table of a committed version, those of continued versions included."""
    folders = []
    while version is not None:
        manifest = _manifest(spark, root, version)
        if manifest is None:
            raise FileNotFoundError(f"version {version} under {root} is not committed")
        if table in manifest["tables"]:
            folders.append(f"{version_path(root, version)}/attempt={manifest['attempt']}/{table}.parquet")
        version = manifest.get("continues", {}).get(table)
    return folders


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: int,
            partition_by: dict[str, list[str]] | None = None, continues: dict[str, int] | None = None) -> str:
    """Write ``tables`` as version ``version`` under ``root`` and commit it; returns its folder.

    ``continues`` names the tables that go on from an earlier version, so that
    only added rows, if any, are in ``tables``; ``table_folders`` finds the rest.
    Already committed: nothing is written and the committed folder is returned.
    """
    done = committed_attempt(spark, root, version)
    if done is not None:
        return done
    attempt = uuid.uuid4().hex
    folder = f"{version_path(root, version)}/attempt={attempt}"

    def write(name: str, df: DataFrame) -> None:
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{folder}/{name}.parquet")

    together(*[partial(write, name, df) for name, df in tables.items()])
    manifest = json.dumps({"attempt": attempt, "version": version, "tables": sorted(tables), "continues": continues or {}})
    fs, finished = _fs(spark, f"{folder}/{MARKER}")
    stream = fs.create(finished)
    try:
        stream.write(manifest.encode())
    finally:
        stream.close()
    fs.rename(finished, _fs(spark, f"{version_path(root, version)}/{MARKER}")[1])
    return committed_attempt(spark, root, version)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``."""
    found = committed_folders(spark, root)
    return found[-1][0] if found else None


def committed_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder) of every committed version under ``root``, in version order."""
    if not exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v="):
            v = int(name[2:])
            folder = committed_attempt(spark, root, v)
            if folder is not None:
                out.append((v, folder))
    return sorted(out)


def read_committed(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """One table across every committed version under ``root`` (empty when none)."""
    folders = [f"{folder}/{table}.parquet" for _, folder in committed_folders(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
