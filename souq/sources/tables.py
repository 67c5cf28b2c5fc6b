"""Typed scans of the shop tables.

Every table is a folder or file of Parquet named after the table inside one
data folder.  Scans use the declared schema, so Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souq import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


# Partition column of tables written partitioned (orders by month of creation).
PARTITIONS = {"shop_orders": "created_month string"}


def _is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` is a folder holding ``column=...`` sub-folders."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder) or not fs.getFileStatus(folder).isDirectory():
        return False
    return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(folder))


def scan_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one shop table from Parquet with its declared schema.

    A table written partitioned (orders by ``created_month``) keeps its
    partition column, so period filters can prune whole folders.
    """
    ddl = schemas.ddl(name)
    part = PARTITIONS.get(name)
    if part and _is_partitioned(spark, path, part.split()[0]):
        ddl = f"{ddl}, {part}"
    return spark.read.schema(ddl).parquet(path)


class Tables:
    """The shop's tables in one data folder, scanned lazily by attribute name.

    ``Tables(spark, "/data/shop").shop_orders`` is a typed, lazy DataFrame; a
    table is scanned only when a job uses it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(
                self.spark, name, table_path(self.data_dir, name)
            )
        return self._cache[name]


class CatalogTables(Tables):
    """The shop's tables in one catalog database, such as the bucketed ones that a writer keeps."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLE_NAMES:
            raise AttributeError(name)
        return self.spark.table(f"{self.data_dir}.{name}")


def scan_database_table(spark: SparkSession, url: str, name: str, properties: dict[str, str]) -> DataFrame:
    """Read one shop table from a live database over JDBC, typed as declared.

    ``properties`` carries the driver class and credentials.  The declared
    schema is applied with ``customSchema`` so money stays ``decimal(10,2)``;
    for large tables pass ``partitionColumn``, ``lowerBound``, ``upperBound``
    and ``numPartitions`` in ``properties`` to read in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    reader = reader.option("customSchema", schemas.ddl(name).replace("timestamp_ntz", "timestamp"))
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
