"""Publishing tables so that readers never see a half-written version.

Each publish writes a complete new version folder ``<root>/<name>/v-<id>``
and only then commits it by creating an empty marker file
``<root>/<name>/_commits/<sequence>-v-<id>`` (a single atomic create on HDFS,
object stores and local disks). Readers open the version named by the
highest committed marker, so a publish replaces the previous version
atomically and a crashed publish is simply never committed. Old versions stay
on disk for readers still holding them; nothing is deleted.

Paths go through the Hadoop FileSystem API, so any Spark-supported filesystem works.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file atomically; False if it already existed."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    fs.mkdirs(p.getParent())
    return bool(fs.createNewFile(p))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    commits = list_names(spark, f"{root}/{name}/_commits")
    if not commits:
        return None
    return commits[-1].split("-", 1)[1]


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", sort_within: list[str] | None = None) -> str:
    """Write df as a new version of table ``name`` under ``root`` and commit it; returns the version folder."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{root}/{name}/{version}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    touch(spark, f"{root}/{name}/_commits/{time.time_ns():020d}-{version}")
    return path


def read_published(spark: SparkSession, root: str, name: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The committed current version of a published table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(f"{root}/{name}/{version}")
    return reader.format(fmt).load(f"{root}/{name}/{version}")


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder beside the session's checkpoints for a job's outputs."""
    from ..session import checkpoint_dir

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"
