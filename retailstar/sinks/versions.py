"""Tables that are published together, as numbered versions of a whole set.

``<root>/version=<n>/<table>`` holds the tables of version ``n``. The empty file
``<root>/published/<n>`` appears after all of them are written, and creating it is
the one step that publishes them: readers look for the largest number there, so
they always find tables of one load. A load that stops midway leaves a folder that
nobody reads. Earlier versions stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _path(spark: SparkSession, *parts: str):
    """A path and its file system, which may be any that Spark can write to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([parts[0].rstrip("/"), *parts[1:]]))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, *parts: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    path, fs = _path(spark, *parts)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def create_file(spark: SparkSession, *parts: str) -> bool:
    """Create an empty file; false if it exists."""
    path, fs = _path(spark, *parts)
    return fs.createNewFile(path)


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    return sorted(int(name) for name in children(spark, root, "published") if name.isdigit())


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> int:
    """Write ``tables`` as a new version, publish them at once, and return its number."""
    number = 1 + max((int(name) for name in children(spark, root, "started") if name.isdigit()), default=0)
    while True:
        # Another load may take the same number at this moment; only one of them creates the file.
        if create_file(spark, root, "started", str(number)):
            break
        number += 1
    for name, df in tables.items():
        df.write.parquet("/".join([root.rstrip("/"), f"version={number}", name]))
    create_file(spark, root, "published", str(number))
    return number


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of a published version, by default of the latest; none if nothing is published yet."""
    versions = published_versions(spark, root)
    if version is None:
        if not versions:
            return {}
        version = versions[-1]
    elif version not in versions:
        raise ValueError(f"version {version} is not published in {root}")
    folder = "/".join([root.rstrip("/"), f"version={version}"])
    return {name: spark.read.parquet(f"{folder}/{name}") for name in sorted(children(spark, root, f"version={version}"))}


def register_version(spark: SparkSession, root: str, version: int | None = None) -> list[str]:
    """Make the tables of one version available to SQL in this session, under their own names."""
    tables = read_version(spark, root, version)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def _digest(schema: StructType) -> Column:
    """A 64-bit hash of a row in the types of ``schema``. NULLs leave a hash as it is, so their places are hashed too."""
    values = [F.col(f.name).try_cast(f.dataType) for f in schema]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per table of ``after``: its rows, and the keys that were added, changed and removed since ``before``.

    Keys must be unique and not NULL. A table that ``before`` lacks counts as empty there.
    Only keys and hashes of the rows move; two rows of one key are equal if their hashes are.
    """
    parts = []
    for name, new in after.items():
        key, old = keys[name], before.get(name, new.limit(0))
        sides = [df.select(F.col(key).alias("key"), _digest(new.schema).alias(side)) for side, df in (("old", old), ("new", new))]
        joined = sides[0].join(sides[1], "key", "full")
        was, is_ = F.col("old").isNotNull(), F.col("new").isNotNull()
        counts = {"row_count": is_, "added": is_ & ~was, "changed": is_ & was & (F.col("old") != F.col("new")),
                  "removed": was & ~is_}
        parts.append(joined.agg(*[F.count_if(c).alias(n) for n, c in counts.items()]).select(
            F.lit(name).alias("table_name"), *counts))
    return reduce(DataFrame.unionByName, parts)
