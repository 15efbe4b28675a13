"""Stored tables whose live folders one short list names.

Data is written to new folders, which never change. A version of the store names the
folders of each table and month, and the batches that were added. A change writes its
folders first, then the next version, in one step. So a reader sees a change whole or
not at all, even if it touches several tables, and a run that stops half-way leaves
everything as it was. If two writers change the store at once, the later one applies its
change to the list of the other.

Folders that no version after a change needs aren't deleted, since readers may still use
them; ``unused_folders`` lists them for the storage's own clean-up rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickbeam.sources.files import Files

# Folders of a table by partition, such as {"event_month=202601": ["part=1f/event_month=202601"]}.
Folders = dict[str, list[str]]


class Store:
    """A folder of tables that change together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), Files(spark)

    def version(self) -> dict:
        """The newest version: its ``number``, ``tables``, ``schemas`` and ``batches``."""
        known = [name for name in self.files.names(f"{self.root}/_versions") if name.endswith(".json")]
        if not known:
            return {"number": 0, "tables": {}, "schemas": {}, "batches": {}}
        return json.loads(self.files.read_text(f"{self.root}/_versions/{known[-1]}"))

    def folders(self, table: str) -> Folders:
        return self.version()["tables"].get(table, {})

    def read(self, table: str, folders: Folders | None = None) -> DataFrame:
        """A table as it is now, or some folders of it."""
        version = self.version()
        chosen = version["tables"].get(table, {}) if folders is None else folders
        return self.read_new(table, T.StructType.fromJson(version["schemas"][table]), chosen)

    def read_new(self, table: str, schema: T.StructType, chosen: Folders) -> DataFrame:
        """Folders of a table that no version may name yet."""
        paths = [f"{self.root}/{table}/{folder}" for part in chosen.values() for folder in part]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", f"{self.root}/{table}").schema(schema).parquet(*paths).select(*schema.names)

    def write(self, rows: DataFrame, table: str, partition: str, options: dict[str, str] | None = None) -> Folders:
        """Write rows to a new folder, which no version names yet."""
        part = f"part={uuid.uuid4().hex[:16]}"
        rows.write.partitionBy(partition).options(**(options or {})).parquet(f"{self.root}/{table}/{part}")
        return {name: [f"{part}/{name}"] for name in self.files.names(f"{self.root}/{table}/{part}") if "=" in name}

    def commit(self, change: Callable[[dict], None]) -> int:
        """Make ``change`` to the newest version and publish the result as the next one."""
        while True:
            version = self.version()
            change(version)
            version["number"] += 1
            if self.files.create_text(f"{self.root}/_versions/{version['number']:012}.json", json.dumps(version)):
                return version["number"]

    def unused_folders(self) -> list[str]:
        """Written folders that the newest version doesn't name, those of running writers included."""
        tables = self.version()["tables"]
        found = []
        for table, live in tables.items():
            used = {folder for folders in live.values() for folder in folders}
            for part in self.files.names(f"{self.root}/{table}"):
                found += [f"{self.root}/{table}/{part}/{name}" for name in self.files.names(f"{self.root}/{table}/{part}") if "=" in name and f"{part}/{name}" not in used]
        return found


def add_folders(version: dict, table: str, schema: T.StructType, new: Folders) -> None:
    """Name new folders of a table."""
    version["schemas"][table] = schema.jsonValue()
    live = version["tables"].setdefault(table, {})
    for name, folders in new.items():
        live[name] = live.get(name, []) + folders


def replace_folders(version: dict, table: str, old: Folders, new: Folders) -> None:
    """Name new folders in place of old ones; folders added since stay."""
    live = version["tables"][table]
    for name, folders in old.items():
        if not set(folders) <= set(live.get(name, [])):
            raise RuntimeError(f"{table} {name} was rewritten by another run meanwhile; run this change again")
        live[name] = [folder for folder in live[name] if folder not in folders]
    for name, folders in new.items():
        live[name] = live.get(name, []) + folders
    version["tables"][table] = {name: folders for name, folders in live.items() if folders}
