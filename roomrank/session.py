"""Session helpers: table loading, the shared checkpoint folder and run folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; it is
    read from the session and registered with the SparkContext. Only a
    ``local`` master without the setting gets a private scratch folder, so
    that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running rating jobs"
            )
        configured = tempfile.mkdtemp(prefix="roomrank-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's written tables, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/roomrank-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so what is built on it doesn't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_versions(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """Path, size and change time of every file of the named tables: equal as long as the tables are."""
    found = []
    for name in names:
        jpath, fs = _fs_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(jpath, True) if fs.exists(jpath) else None
        while files is not None and files.hasNext():
            status = files.next()
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return tuple(sorted(found))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jpath, fs = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; its appearance is the commit point of a versioned write."""
    jpath, fs = _fs_path(spark, path)
    fs.create(jpath, True).close()
