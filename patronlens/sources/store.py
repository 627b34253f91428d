"""Versioned Parquet tables that are overwritten by adding a version, never by deleting.

A table at ``path`` resolves to the latest directory ``path/v000001``, ``path/v000002``, ... that
contains Spark's ``_SUCCESS`` marker. Partial writes are therefore never visible, readers see the
previous version until commit, and reruns cannot duplicate data. Assumes a single writer per table.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronlens.session import run_concurrently

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_GLOB = "v[0-9]*"


def _glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``base_dir``."""
    escaped_dir = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in base_dir
    )
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_dir}/{pattern}")
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    depth = pattern.count("/") + 1
    return [
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    ]


def get_version_path(path: str, version: int) -> str:
    """Return the directory of the given table version."""
    return f"{path}/v{version:06d}"


def list_committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the committed version numbers in ascending order."""
    markers = _glob_relative_paths(spark, path, f"{_VERSION_GLOB}/{SUCCESS_MARKER}")
    return sorted(int(marker.split("/")[0][1:]) for marker in markers)


def get_next_version(spark: SparkSession, *paths: str) -> int:
    """Return one more than the highest version, committed or not, across the given tables."""
    versions = (
        int(name[1:])
        for path in paths
        for name in _glob_relative_paths(spark, path, _VERSION_GLOB)
    )
    return max(versions, default=0) + 1


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing has been completely written to {path}.")
    return get_version_path(path, versions[-1])


def commit_version(spark: SparkSession, version_path: str) -> None:
    """Add the success marker to a version that was not written by a DataFrame writer."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version_path}/{SUCCESS_MARKER}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def write_table(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new table version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    version_path = get_version_path(path, version or get_next_version(spark, path))
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(version_path)
    return spark.read.schema(df.schema).parquet(version_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table."""
    return spark.read.parquet(get_latest_version_path(spark, path))


def publish_parquet(df: DataFrame, output_dir: str, archive_path: str) -> DataFrame:
    """Replace ``output_dir`` with ``df`` as plain Parquet, for tools that are not version-aware.

    The data is fully staged before it is moved into place. Any previous contents become the next
    version of the table at ``archive_path``.
    """
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        fs.mkdirs(hadoop_path(target).getParent())
        if not fs.rename(hadoop_path(source), hadoop_path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    staging_dir = f"{archive_path}/staged-{uuid.uuid4().hex}"
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
    if fs.exists(hadoop_path(output_dir)):
        move(
            output_dir,
            get_version_path(archive_path, get_next_version(spark, archive_path)),
        )
    move(staging_dir, output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<output_dir>/<name>``."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_dir}/{name}")

    written_dfs = run_concurrently(
        spark, *(partial(build_and_write, name) for name in builders)
    )
    return dict(zip(builders, written_dfs))


def write_part_once(
    spark: SparkSession, path: str, part: str, build: Callable[[], DataFrame]
) -> None:
    """Write a named partition, such as a month or a micro-batch, unless it is already committed."""
    if not list_committed_versions(spark, f"{path}/{part}"):
        write_table(build(), f"{path}/{part}")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    keep: Callable[[str], bool] = lambda part: True,
) -> DataFrame:
    """Read the committed partitions of a table written with :func:`write_part_once`."""
    markers = sorted(
        _glob_relative_paths(spark, path, f"*/{_VERSION_GLOB}/{SUCCESS_MARKER}")
    )
    latest_versions = dict(marker.split("/")[:2] for marker in markers)
    version_paths = [
        f"{path}/{part}/{version}"
        for part, version in latest_versions.items()
        if keep(part)
    ]
    return spark.read.schema(schema).parquet(*version_paths)
