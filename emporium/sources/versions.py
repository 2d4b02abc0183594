"""Several tables published at once.

A run writes its tables into a folder of its own and then one small version
file, which names the folders that make up every table.  Readers follow the
newest version file, so they see all tables of a run or none, and a run that
stops in between changes nothing.  A table grows by folders: appending rows
rewrites no earlier file, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import _fs, list_names


class TableVersions:
    """The published tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def tables(self) -> dict[str, list[str]]:
        """The folders of each table in the newest version; empty before the first.

        A version file that was cut short holds no whole JSON and is passed over.
        """
        for name in reversed(list_names(self.spark, f"{self.root}/versions")):
            lines = self.spark.read.text(f"{self.root}/versions/{name}", wholetext=True).collect()
            try:
                return json.loads(lines[0][0])
            except (IndexError, ValueError):
                continue
        return {}

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.tables()[table])

    def document(self, name: str) -> str:
        """The text of a published one-row document, such as a JSON report."""
        return self.spark.read.text(self.tables()[name]).first()[0]

    def draft(self) -> Draft:
        return Draft(self)


class Draft:
    """The next version in the making: tables are written at once and can be read back here, but nobody else sees them yet."""

    def __init__(self, versions: TableVersions):
        self.versions, self.spark = versions, versions.spark
        self.number = len(list_names(self.spark, f"{versions.root}/versions"))
        self.tables = versions.tables()
        self.folder = f"{versions.root}/data/{uuid.uuid4().hex}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.tables[table])

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the whole table; return the table."""
        path = f"{self.folder}/{table}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        self.tables[table] = [path]
        return self.read(table)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` behind those that the table has, if any, in its column types; return the table."""
        before = self.tables.get(table, [])
        if before:
            rows = rows.select([rows[f.name].cast(f.dataType).alias(f.name) for f in self.read(table).schema])
        added = self.replace(table, rows)
        if before:
            self.tables[table] = before if added.isEmpty() else before + self.tables[table]
        return self.read(table)

    def write_document(self, name: str, document: DataFrame) -> None:
        """Write a one-row ``value`` document as text."""
        path = f"{self.folder}/{name}"
        document.coalesce(1).write.text(path)
        self.tables[name] = [path]

    def publish(self) -> None:
        """Make all tables of the draft current together.

        Fails if another run has published since the draft was begun.
        """
        fs, path = _fs(self.spark, f"{self.versions.root}/versions/{self.number:012d}.json")
        out = fs.create(path, False)
        out.write(bytearray(json.dumps(self.tables), "utf-8"))
        out.close()
