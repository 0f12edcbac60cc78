"""The warehouse on storage: Parquet tables by layer, registered in the session catalog.

Every write of a table goes to a new folder ``<root>/<layer>/<table>/<version>``,
and the newest complete version is the table. A table can therefore be read
while it is replaced, and a failed write changes nothing. Old versions stay
until the deployment's own clean-up removes them.

The table is registered as ``<layer>.<table>``, so suites and ad-hoc SQL address
it by its qualified name. Registered tables carry a property that says so; a
table of the same name without it belongs to someone else and is never dropped
or replaced.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import DECLARED
from marquee.session import lasting_root, scratch_root

OWNED = "marquee.warehouse"

# Ends the folder name of a version that holds the text of a query instead of rows.
VIEW = "-view"


def require_schema(df: DataFrame, schema: T.StructType | None, name: str) -> None:
    """Raise ``ValueError`` unless ``df`` has exactly the declared columns, order and types; no schema allows any."""
    def columns(of: T.StructType) -> list[str]:
        return [f"{f.name} {f.dataType.simpleString()}" for f in of]

    if schema is not None and columns(df.schema) != columns(schema):
        raise ValueError(f"{name} is declared as ({', '.join(columns(schema))}), not ({', '.join(columns(df.schema))})")


class Warehouse:
    """A warehouse rooted at a shared folder; without a root, at a new one."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_root(spark)).rstrip("/")
        self._layers: set[str] = set()

    @classmethod
    def of_source(cls, spark: SparkSession, source_dir: str) -> Warehouse:
        """The lasting warehouse of a source folder, with what earlier runs left in it."""
        return cls(spark, lasting_root(spark, source_dir))

    def new_folder(self, name: str) -> str:
        """A folder name below ``name`` that no other write uses; later ones sort last."""
        return f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _version(self, layer: str, table: str) -> str | None:
        """Folder of the table's newest complete version."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{table}/*/_SUCCESS")
        done = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return max((status.getPath().getParent().toString() for status in done), default=None)

    def has(self, layer: str, table: str) -> bool:
        return self._version(layer, table) is not None

    def _ensure_free(self, layer: str, table: str) -> None:
        """Create the layer if needed; raise if the table's name belongs to someone else."""
        if layer not in self._layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
            self._layers.add(layer)
        if self.spark.catalog.tableExists(f"{layer}.{table}"):
            properties = {r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {layer}.{table}").collect()}
            if OWNED not in properties:
                raise RuntimeError(f"{layer}.{table} exists and isn't a table of this warehouse; it was left as it is")

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's contents (``mode='append'``: add to them) and return the table as stored.

        Reading back cuts the lineage: later steps start from the files. Columns
        that differ from the table's declared ones raise before anything is written.
        """
        require_schema(df, DECLARED.get((layer, table)), f"{layer}.{table}")
        self._ensure_free(layer, table)
        version = self._version(layer, table) if mode == "append" else None
        location = version or self.new_folder(f"{layer}/{table}")
        df.write.mode("append" if version else "errorifexists").partitionBy(*partition_by or []).parquet(location)
        self._drop(layer, table)
        self.spark.sql(f"CREATE TABLE {layer}.{table} USING parquet LOCATION '{location}' TBLPROPERTIES ('{OWNED}' = 'true')")
        return self.spark.read.parquet(location)

    def write_view(self, query: str, layer: str, table: str) -> DataFrame:
        """Make ``query`` over files that are stored already the table's newest version, and return its rows."""
        self._ensure_free(layer, table)
        location = self.new_folder(f"{layer}/{table}") + VIEW
        self.spark.createDataFrame([(query,)], "value string").coalesce(1).write.text(location)
        self._drop(layer, table)
        self.spark.sql(f"CREATE VIEW {layer}.{table} TBLPROPERTIES ('{OWNED}' = 'true') AS {query}")
        return self._read(location)

    def files(self, layer: str, table: str) -> str:
        """The newest version's files as a relation for ``write_view``; they stay when the table is written again."""
        return f"parquet.`{self._version(layer, table)}`"

    def _drop(self, layer: str, table: str) -> None:
        """Take the name, known to be this warehouse's, out of the session catalog; files stay."""
        if self.spark.catalog.tableExists(f"{layer}.{table}"):
            kind = "VIEW" if self.spark.catalog.getTable(f"{layer}.{table}").tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {layer}.{table}")

    def _read(self, version: str) -> DataFrame:
        if version.endswith(VIEW):
            return self.spark.sql(self.spark.read.text(version, wholetext=True).first()[0])
        return self.spark.read.parquet(version)

    def table(self, layer: str, table: str) -> DataFrame:
        version = self._version(layer, table)
        if version is None:
            raise LookupError(f"{layer}.{table} is not in the warehouse {self.root}")
        return self._read(version)


def describe_table(stored: DataFrame, layer: str, table: str) -> DataFrame:
    """One row per column of a stored table: its place, name, type, and how many rows there are and have it NULL.

    One pass counts all columns; an empty table lists them with zeros.
    """
    fields = list(enumerate(stored.schema, 1))
    counts = stored.agg(F.count("*").alias("row_count"), *(F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"nulls_{at}") for at, f in fields))
    columns = F.array(*(F.struct(F.lit(at).alias("position"), F.lit(f.name.lower()).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col("row_count"), F.col(f"nulls_{at}").alias("null_count")) for at, f in fields))
    return counts.select(F.lit(layer).alias("schema_name"), F.lit(table).alias("table_name"), F.inline(columns))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table, split into ranges of ``partition_column`` when given.

    Without a partition column the table is read by a single task, which only
    suits small tables.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Replace a database table's rows, keeping its definition (truncate, then batched inserts)."""
    props = dict(properties or {}, truncate="true", batchsize=str(batch_size))
    df.write.mode("overwrite").jdbc(url, table, properties=props)
