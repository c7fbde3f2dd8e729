"""A versioned Parquet table: writing a new version replaces the current one.

Readers always see the newest complete version; nothing is deleted, and a
failed write leaves the previous version current (a version counts only
once Spark's ``_SUCCESS`` marker is present).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files of a table are replaced, added or removed."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return "missing"
    summary = fs.getContentSummary(p)
    return f"{fs.getFileStatus(p).getModificationTime()}-{summary.getLength()}-{summary.getFileCount()}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables below ``path`` that were written to the end."""
    fs, p = _fs(spark, path)
    statuses = fs.listStatus(p) if fs.exists(p) else []
    return sorted(st.getPath().getName() for st in statuses if fs.exists(st.getPath().suffix("/_SUCCESS")))


def _next_version(spark: SparkSession, root: str) -> int:
    """One more than the highest version present, complete or not, so a failed write blocks nothing."""
    fs, p = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n[8:]) for n in names if n.startswith("version=") and n[8:].isdigit()), default=-1) + 1


def _versions(spark: SparkSession, root: str) -> list[int]:
    names = complete_folders(spark, root)
    return sorted(int(n[8:]) for n in names if n.startswith("version=") and n[8:].isdigit())


def current_version(spark: SparkSession, root: str) -> int | None:
    v = _versions(spark, root)
    return v[-1] if v else None


def write_version(df: DataFrame, root: str, source: str | None = None) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    ``source`` is a short text about the input that the version comes from;
    ``version_source`` tells it later.
    """
    spark = df.sparkSession
    n = _next_version(spark, root)
    if source is not None:
        note = spark.createDataFrame([(source,)], "source string")
        note.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/sources/{n}")
    path = f"{root.rstrip('/')}/version={n}"
    df.write.mode("errorifexists").parquet(path)
    return path


def version_source(spark: SparkSession, root: str) -> str | None:
    """What ``write_version`` was told about the current version's input."""
    path = f"{root.rstrip('/')}/sources/{current_version(spark, root)}"
    return spark.read.schema("source string").json(path).first()["source"] if path_exists(spark, path) else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    cur = current_version(spark, root)
    if cur is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={cur}")
