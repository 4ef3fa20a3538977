"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 16 * 2**20


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path that all executors can access."""
    return f"{_get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in a reliable checkpoint.

    This truncates lineage. The result's partitions and row order survive executor loss.
    """
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage the DataFrame as Parquet in the shared folder and read it back.

    Like :func:`pin`, this truncates lineage, but it also allows column pruning downstream.
    """
    staging_path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)
