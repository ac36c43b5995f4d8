"""Session helpers: UTC time zone and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All dates in this package are UTC dates; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints.

    ``spark.checkpoint.dir`` names it, or else the context's checkpoint folder.
    Where neither is set, it lies in the session's warehouse, which a cluster
    shares as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/satstack/{name}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value for Python workers.

    Pandas UDFs defined in this package then run on executors that do not
    have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def reliable_checkpoint(df):
    """Materialises ``df`` under the shared checkpoint folder and cuts its lineage.

    Used where one expensive intermediate result feeds several branches of a
    plan; a lost executor then rereads the files instead of recomputing.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
