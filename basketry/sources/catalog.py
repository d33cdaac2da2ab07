"""Publishing results as managed catalog tables.

Each layer of the warehouse is a catalog database (``raw``, ``clean``,
``summary``, ``report``). A publication is written to a new folder first; then
the table is pointed at it in one step. Jobs that are reading the
table keep the files they started with, and jobs that publish the same table at the
same time never write into each other's folders: the last one to finish is what the table shows.

Folders of earlier publications stay until the warehouse's own retention removes them, or, where data must not
outlive its erasure, until :func:`remove_earlier_copies`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Where this process has published tables, by database and table. Nothing else is ever removed.
_published_here: dict[tuple[str, str], list[str]] = {}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a layer database unless it exists; an existing one is kept."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def _new_folder(spark: SparkSession, database: str, name: str) -> str:
    """A folder beside the table's own that no other publication uses."""
    rows = spark.sql(f"DESCRIBE DATABASE {_quote(database)}").collect()
    location = next(r[1] for r in rows if r[0].lower() == "location").rstrip("/")
    return f"{location}/{name.lower()}.{uuid.uuid4().hex}"


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema]


def _point_table_at(df: DataFrame, database: str, name: str, folder: str, fmt: str, partition_by: list[str]) -> None:
    """Make ``database.name`` a managed table with the columns of ``df`` whose files are in ``folder``."""
    spark, full = df.sparkSession, f"{_quote(database)}.{_quote(name)}"
    columns = [c for c in _columns(df) if c[0] not in partition_by] + [c for c in _columns(df) if c[0] in partition_by]
    if spark.catalog.tableExists(full) and _columns(spark.table(full)) != columns:
        # dropping a managed table deletes its folder, so it is first pointed at one that holds nothing
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{_new_folder(spark, database, name)}'")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    if not spark.catalog.tableExists(full):
        # partitions are found from the folder, so that pointing the table at it is all there is to do
        managed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        fields = ", ".join(f"{_quote(c)} {kind}" for c, kind in columns)
        parts = f" PARTITIONED BY ({', '.join(map(_quote, partition_by))})" if partition_by else ""
        try:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({fields}) USING {fmt}{parts}")
        except AnalysisException as error:
            if "ALREADY_EXISTS" not in (error.getCondition() or ""):
                raise  # otherwise a job that runs beside this one has just created it
        finally:
            spark.conf.set("spark.sql.hive.manageFilesourcePartitions", managed)
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")


def _publish(df: DataFrame, rows: DataFrame, database: str, name: str, fmt: str, partition_by: list[str]) -> DataFrame:
    spark = df.sparkSession
    ensure_database(spark, database)
    folder = _new_folder(spark, database, name)
    rows.write.format(fmt).partitionBy(*partition_by).save(folder)
    _published_here.setdefault((database, name.lower()), []).append(folder)
    _point_table_at(df, database, name, folder, fmt, partition_by)
    return spark.read.schema(df.schema).format(fmt).load(folder).select(*df.columns)


def publish_table(df: DataFrame, database: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``database.name`` with ``df`` and return this publication, read back from its files.

    Tables are written by many tasks; adaptive execution merges the output of small ones.
    """
    return _publish(df, df, database, name, fmt, [])


def publish_partitioned(df: DataFrame, database: str, name: str, partition_by: list[str],
                        fmt: str = "parquet", rebalance: bool = True) -> DataFrame:
    """Replace ``database.name`` partitioned by ``partition_by``; return this publication read back.

    Rows are first rebalanced on the partition columns, so each partition
    directory is written by few tasks and readers of one period skip the
    others. Without ``rebalance`` each task writes its rows where they belong, which
    saves a shuffle where there are only a few partitions. Rows whose partition values are NULL land in the default
    partition and read back as NULL.
    """
    rows = df.hint("rebalance", *partition_by) if rebalance else df
    return _publish(df, rows, database, name, fmt, partition_by)


def remove_earlier_copies(spark: SparkSession, database: str, name: str) -> list[str]:
    """Remove the folders of earlier publications of a table that this process wrote; return those of other runs, which stay.

    For erasures only: jobs that still read an earlier publication fail.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(name)}").where("col_name = 'Location'")
    current = described.first()["data_type"].rstrip("/").rsplit("/", 1)[1]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def files(folder: str):
        path = hadoop.Path(folder)
        return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    own = _published_here.get((database, name.lower()), [])
    for folder in [f for f in own if not f.endswith(f"/{current}")]:
        path, system = files(folder)
        system.delete(path, True)
        own.remove(folder)
    pattern, system = files(_new_folder(spark, database, name).rsplit(".", 1)[0] + ".*")
    return [str(found.getPath()) for found in system.globStatus(pattern) or [] if found.getPath().getName() != current]


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A published table, by name."""
    return spark.table(f"{_quote(database)}.{_quote(name)}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the permanent tables of a database; temporary views are skipped."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


# Names the tables that readers of a database's release get, and where they are.
RELEASE_TABLE = "current_release"


class Release:
    """Several tables of a database that readers get together, or not at all.

    Tables are written one by one to a folder that no reader knows. :meth:`switch` then points the release table at a list of
    them, in one step of the catalog. A release that is never switched to changes nothing.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        ensure_database(spark, database)
        self.spark, self.database, self.folder = spark, database, _new_folder(spark, database, "release")
        self._schemas: dict[str, StructType] = {}

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write one table of the release and return it read back."""
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        rows.write.partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
        self._schemas[name] = df.schema
        return _released(self.spark, f"{self.folder}/{name}", df.schema)

    def switch(self) -> None:
        """Make this release the one that readers get."""
        rows = [(name, f"{self.folder}/{name}", schema.json()) for name, schema in self._schemas.items()]
        listed = self.spark.createDataFrame(rows, "table_name string, folder string, columns string")
        publish_table(listed, self.database, RELEASE_TABLE)


def _released(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def read_release(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """All tables of the current release, by name; they stay those of one release whatever is published later."""
    spark.catalog.refreshTable(f"{_quote(database)}.{RELEASE_TABLE}")
    return {r["table_name"]: _released(spark, r["folder"], StructType.fromJson(json.loads(r["columns"])))
            for r in read_table(spark, database, RELEASE_TABLE).collect()}
