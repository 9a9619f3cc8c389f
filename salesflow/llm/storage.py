"""Intermediate tables of one job, written to the storage that all executors share.

A written table cuts the lineage: a stage that loses an executor rereads files
instead of repeating the work before them. The tables lie in a folder of their
own below the session's checkpoint folder and go when the process ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesflow.sources.lake import brief_shuffles, checkpoint_dir

_folders: dict[str, str] = {}


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete the folder this process made; nothing happens once the JVM is gone."""
    try:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    except Exception as gone:  # the session has ended: its storage is cleaned with it
        del gone


def work_folder(spark: SparkSession) -> str:
    """This process's own folder for intermediate tables."""
    base = checkpoint_dir(spark)
    if base not in _folders:
        _folders[base] = f"{base}/corpus-{uuid.uuid4().hex}"
        atexit.register(_remove, spark, _folders[base])
    return _folders[base]


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet and read back."""
    spark = df.sparkSession
    path = f"{work_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    with brief_shuffles(spark):
        df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
