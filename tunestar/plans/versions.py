"""Tables of a namespace that change together, in one catalog step.

Rows are written in *parts*: every load adds parts of its own to the tables of a
second namespace, ``<namespace>_parts``, where no reader sees them. The view
``published`` there lists, for each table, the parts that count, and the tables of
``<namespace>`` are views over exactly those. Replacing the one view ``published``
therefore shows a load in all tables at once, and showing an earlier list again
undoes it. A load that stops before that step has changed nothing.

A DataFrame keeps the parts it was made from, so rows can be computed from a table
and written to it without a copy in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import ddl

#: Which parts each table consists of.
Published = dict[str, list[str]]


class VersionedTables:
    """``tables`` are shown as views in ``namespace``; ``hidden`` ones are kept beside them."""

    def __init__(self, spark: SparkSession, namespace: str, tables: Mapping[str, T.StructType],
                 hidden: Mapping[str, T.StructType], location: str | None = None):
        self.spark, self.namespace, self.location = spark, namespace, location
        self.shown, self.schemas = list(tables), {**tables, **hidden}

    def _part_table(self, table: str) -> str:
        return f"`{self.namespace}_parts`.`{table}`"

    def create(self) -> None:
        """Create what is missing; existing tables keep their rows."""
        for suffix in ("", "_parts"):
            where = f" LOCATION '{self.location}{suffix}'" if self.location else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}{suffix}`{where}")
        for table, schema in self.schemas.items():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._part_table(table)} ({ddl(schema)}, part string) USING parquet PARTITIONED BY (part)")
        pointer = self._part_table("published")
        if not self.spark.catalog.tableExists(pointer):
            self.spark.sql(f"CREATE VIEW {pointer} AS {self._listing({})}")
        for table in self.shown:
            columns = ", ".join(f"`{c}`" for c in self.schemas[table].fieldNames())
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{self.namespace}`.`{table}` AS SELECT {columns} FROM {self._part_table(table)} "
                f"WHERE array_contains((SELECT `{table}` FROM {pointer}), part)")

    def drop(self, everything: bool = False) -> None:
        """Drop these tables with all their parts; ``everything`` drops any other table of the namespace too."""
        if self.spark.catalog.databaseExists(self.namespace):
            for found in self.spark.catalog.listTables(self.namespace):
                if not found.isTemporary and (everything or found.name in self.shown):
                    kind = "VIEW" if found.tableType == "VIEW" else "TABLE"
                    self.spark.sql(f"DROP {kind} IF EXISTS `{self.namespace}`.`{found.name}`")
        if self.spark.catalog.databaseExists(f"{self.namespace}_parts"):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._part_table('published')}")
            for table in self.schemas:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._part_table(table)}")

    def _listing(self, parts: Published) -> str:
        lists = (", ".join(f"'{p}'" for p in parts.get(table, [])) for table in self.schemas)
        return "SELECT " + ", ".join(f"CAST(array({names}) AS array<string>) AS `{table}`" for names, table in zip(lists, self.schemas))

    def published(self) -> Published:
        """The parts that readers see now."""
        return self.spark.table(self._part_table("published")).first().asDict()

    def publish(self, parts: Published) -> None:
        """Show these parts, in all tables at once; tables not named keep theirs."""
        self.spark.sql(f"ALTER VIEW {self._part_table('published')} AS {self._listing(self.published() | parts)}")

    def write(self, table: str, rows: DataFrame, within: Column | None = None) -> str:
        """Write ``rows`` as a new part that nobody sees yet, and return its name.

        ``within`` splits it further: its value, as text, is added to the name.
        """
        name = uuid.uuid4().hex[:16]
        part = F.lit(name) if within is None else F.concat(F.lit(f"{name}-"), within.cast("string"))
        rows.select(*self.schemas[table].fieldNames(), part.alias("part")).write.insertInto(self._part_table(table))
        self.spark.catalog.refreshTable(self._part_table(table))
        return name

    def read(self, table: str, parts: list[str]) -> DataFrame:
        """The rows of some parts, published or not."""
        return self.spark.table(self._part_table(table)).where(F.col("part").isin(parts)).drop("part")

    def discard(self, table: str, name: str) -> None:
        """Delete the files of a part that this run wrote and did not publish."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._part_table(table)}")
        folder = described.where("col_name = 'Location'").first()["data_type"]
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        files = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(conf)
        for found in files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/part={name}*")):
            files.delete(found.getPath(), True)
        self.spark.catalog.refreshTable(self._part_table(table))
