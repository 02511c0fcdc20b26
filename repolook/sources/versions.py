"""Tables kept as versions in one folder, so that readers never see a half-written one.

Every save makes a folder of its own, whose success marker is written last.  Readers take the
newest version with a marker; older versions stay until someone removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def save_version(df: DataFrame, root: str) -> str:
    """Write `df` as the newest version below `root`; returns its path."""
    path = f"{root.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The path of the newest complete version below `root`, or None."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    done = [str(s.getPath()) for s in fs.listStatus(folder) if fs.exists(hadoop.Path(s.getPath(), "_SUCCESS"))]
    return max(done, key=lambda p: p.rsplit("/", 1)[-1], default=None)
