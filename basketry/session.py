"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where jobs cut lineage.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    does the job fall back to a folder under the session's warehouse, which is
    shared storage wherever managed tables live.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where later steps must see one fixed partitioning and row order
    (global numbering), and to make a long lineage survive lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet beside the checkpoints and continue from the written copy.

    For large intermediates that several steps read: each then reads only the columns it needs, and repeated texts take little room.
    Unlike :func:`materialize`, it keeps neither partitioning nor row order.
    The copy stays until retention removes it, since results may be read from it at any later time.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
