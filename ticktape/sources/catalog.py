"""Built tables that readers see change together.

A build writes its tables into folders of its own and then publishes them all
with one small file, which names the folders that every table consists of.
Readers take the newest such file, so they never see a table of an unfinished
build, nor tables of different builds side by side::

    <rows>/build=<id>/    rows that a build wrote, for one table or for several
    published/<number>    tables, their folders and columns, as JSON
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticktape.sources import storage


class Catalog:
    """The published tables under a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def numbers(self) -> list[int]:
        """Published states, the oldest first."""
        return sorted(int(n) for n in storage.list_files(self.spark, f"{self.root}/published") if n.isdigit())

    def state(self, number: int) -> dict[str, dict]:
        return json.loads(storage.read_text_file(self.spark, f"{self.root}/published/{number}"))

    def tables(self) -> dict[str, dict]:
        """Folders and schema of each table that readers see now."""
        numbers = self.numbers()
        return self.state(numbers[-1]) if numbers else {}

    def read(self, name: str) -> DataFrame:
        """The current state of a table; later builds do not change what the result reads."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"no build under {self.root} has published {name!r}")
        return _read(self.spark, tables[name])

    def start(self) -> Build:
        return Build(self)

    def expired(self, keep: int = 2) -> list[str]:
        """Folders that only states before the last ``keep`` use, for a clean-up job to delete."""
        used = [{f for table in self.state(n).values() for f in table["folders"]} for n in self.numbers()]
        return sorted(set().union(*used[:-keep]) - set().union(*used[-keep:]))


def _read(spark: SparkSession, table: dict) -> DataFrame:
    schema = T.StructType.fromJson(table["schema"])
    return spark.read.schema(schema).option("basePath", table["base"]).parquet(*table["folders"]).select(*schema.names)


class Build:
    """Tables on their way to be published."""

    def __init__(self, catalog: Catalog):
        self.catalog, self.spark, self.id = catalog, catalog.spark, uuid.uuid4().hex[:12]
        self.seen = catalog.numbers()[-1:] or [0]
        self.tables = catalog.tables()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a table that replaces the published one, and reads it back for further steps of the build."""
        self.write_rows(name, df)
        return self.place(name, name, df.schema)

    def write_rows(self, rows: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Writes rows that ``place`` then deals to tables by their first partition column."""
        df.write.partitionBy(*partition_by).parquet(f"{self.catalog.root}/{rows}/build={self.id}")

    def place(self, name: str, rows: str, schema: T.StructType, part: str = "", append: bool = False) -> DataFrame:
        """Makes the rows of this build, or a ``part`` of them such as ``kept=true``, the table ``name``, or adds them to it.

        All that is added to a table must be written under the same name and with the same partition columns.
        """
        base = f"{self.catalog.root}/{rows}"
        folder = f"{base}/build={self.id}/{part}".rstrip("/")
        storage.make_dir(self.spark, folder)
        before = self.tables[name]["folders"] if append and name in self.tables else []
        self.tables[name] = {"base": base, "folders": [*before, folder], "schema": schema.jsonValue()}
        return _read(self.spark, self.tables[name] | {"folders": [folder]})

    def publish(self) -> int:
        """Shows readers all tables of the build at once; fails if another build came first."""
        number = self.seen[0] + 1
        storage.write_text_file(self.spark, f"{self.catalog.root}/published/{number}", json.dumps(self.tables), replace=False)
        return number
