"""Stored-table access by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from satstack.session import ensure_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy, cached-by-name access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = ensure_utc(spark)
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text, without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)
