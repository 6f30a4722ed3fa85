"""Materialise a DataFrame as Parquet in the cluster's shared checkpoint folder.

Staging cuts the lineage (a lost executor re-reads files instead of re-running
the plan) and lets several actions read one computed result. The folder is
``spark.checkpoint.dir`` as the session names it; jobs never fall back to a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; raise when none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return folder.rstrip("/")


class Stage:
    """A run-scoped staging area under the shared checkpoint folder.

    Every folder it writes is created by this run under a fresh unique name,
    and ``drop()`` removes only that run folder.
    """

    def __init__(self, spark: SparkSession, label: str = "stage"):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/tunestar-{label}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return it read back."""
        target = self.path(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def drop(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(conf).delete(path, True)
