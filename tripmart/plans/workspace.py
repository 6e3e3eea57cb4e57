"""Where jobs put the folders and tables they create.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so any executor can read what another wrote. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a new local folder only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A path for one run that nothing else uses yet."""
    return f"{shared_root(spark)}/tripmart/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog name no other run uses."""
    return f"{re.sub(r'[^0-9a-zA-Z_]', '_', prefix)}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back.

    Later queries then scan the stored columns they need instead of recomputing
    ``df``'s lineage; the folder is on shared storage, so losing an executor
    loses nothing.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
