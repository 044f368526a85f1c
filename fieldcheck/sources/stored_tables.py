"""Tables that change by whole partitions, several of them in one step.

Every write goes to a fresh folder ``<table>/batch=<id>``, partitioned by the
table's columns.  What counts is the list of partition folders in the newest
complete version, a small file below ``versions``.  A job may add, replace and drop
partitions of several tables and then publishes one new version:

- a stop before that leaves all tables as they were, so a restarted run starts
  from a sound state, and readers never see half a change;
- dropping or replacing a partition touches no file of any other;
- the partitions whose rows changed, vanished ones included, are the difference
  between two lists, without reading a row.

One job changes a folder of tables at a time.  Folders that no version lists any
more stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldcheck.sinks.tables import write_partitioned

_LISTED = "name string, batch string, folder string, live boolean"


def folder_values(folder: str) -> dict[str, str | None]:
    """Partition values that a folder such as ``site=A/test_date=2026-03-01`` stands for."""
    pairs = (part.split("=", 1) for part in folder.split("/") if part)
    return {name: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value) for name, value in pairs}


def covering_paths(live: set[str], written: set[str], above: str = "") -> list[str]:
    """The fewest folders that hold all of ``live`` and nothing else of ``written``."""
    if live == written or not live:
        return [above] if live else []
    depth = above.count("/") + 1 if above else 0
    if any(folder.count("/") < depth for folder in written):
        return sorted(live)
    groups: dict[str, tuple[set[str], set[str]]] = {}
    for folder in written:
        mine, all_of_them = groups.setdefault("/".join(folder.split("/")[: depth + 1]), (set(), set()))
        all_of_them.add(folder)
        if folder in live:
            mine.add(folder)
    return [path for prefix, (mine, rest) in sorted(groups.items()) for path in covering_paths(mine, rest, prefix)]


class StoredTables:
    """The newest version of a folder of tables, and changes to it that aren't published yet.

    ``layouts`` gives each table's schema and partition columns.
    """

    def __init__(self, spark: SparkSession, path: str, layouts: dict[str, tuple[StructType, list[str]]]) -> None:
        self.spark, self.path, self.layouts = spark, path.rstrip("/"), layouts
        # All folders of each batch that is in use, to read it by as few paths as possible.
        self.written: dict[tuple[str, str], set[str]] = {}
        self.published = self._newest()
        self.parts = {name: set(parts) for name, parts in self.published.items()}

    @property
    def is_new(self) -> bool:
        """Whether nothing has been published yet."""
        return not any(self.published.values())

    def _list(self, pattern: str) -> list[tuple[str, bool]]:
        """Path below the tables' folder, and whether it is a folder, of all that match."""
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = path_of(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        start = len(fs.makeQualified(root).toString()) + 1
        return [(f.getPath().toString()[start:], f.isDirectory()) for f in fs.globStatus(path_of(root, pattern)) or []]

    def _newest(self) -> dict[str, set[tuple[str, str]]]:
        parts: dict[str, set[tuple[str, str]]] = {name: set() for name in self.layouts}
        complete = [int(p.split("/")[1]) for p, _ in self._list("versions/*/_SUCCESS")]
        if complete:
            for row in self.spark.read.schema(_LISTED).json(f"{self.path}/versions/{max(complete):08d}").collect():
                self.written.setdefault((row.name, row.batch), set()).add(row.folder)
                if row.live:
                    parts[row.name].add((row.batch, row.folder))
        return parts

    def folders(self, name: str, where: Callable[[dict[str, str | None]], bool] = lambda values: True) -> set[str]:
        """Partition folders of a table whose values satisfy ``where``."""
        return {folder for _, folder in self.parts[name] if where(folder_values(folder))}

    def read(self, name: str, folders: Iterable[str] | None = None) -> DataFrame:
        """A table with the changes made so far, or only the given partitions of it."""
        wanted = None if folders is None else set(folders)
        return self.read_parts(name, {p for p in self.parts[name] if wanted is None or p[1] in wanted})

    def read_parts(self, name: str, parts: set[tuple[str, str]]) -> DataFrame:
        schema, _ = self.layouts[name]
        if not parts:
            return self.spark.createDataFrame([], schema)
        root = f"{self.path}/{name}"
        live: dict[str, set[str]] = {}
        for batch, folder in parts:
            live.setdefault(batch, set()).add(folder)
        paths = [f"{root}/batch={b}/{path}".rstrip("/") for b in sorted(live) for path in covering_paths(live[b], self.written[name, b])]
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())

    def add(self, name: str, rows: DataFrame) -> set[tuple[str, str]]:
        """Write rows beside those a table has; returns the folders that now hold them."""
        schema, keys = self.layouts[name]
        batch = uuid.uuid4().hex[:12]
        target = f"{self.path}/{name}/batch={batch}"
        rows = rows.select(*schema.fieldNames())
        if keys:
            write_partitioned(rows, target, keys, dynamic=False)
        else:
            rows.write.parquet(target)
        found = self._list("/".join([name, f"batch={batch}", *("*" for _ in keys)]))
        added = {(batch, "/".join(path.split("/")[2:])) for path, is_folder in found if is_folder}
        self.written[name, batch] = {folder for _, folder in added}
        self.parts[name] |= added
        return added

    def drop(self, name: str, folders: Iterable[str]) -> None:
        """Take partitions out of a table."""
        gone = set(folders)
        self.parts[name] = {p for p in self.parts[name] if p[1] not in gone}

    def replace(self, name: str, rows: DataFrame, folders: Iterable[str]) -> None:
        """Put rows in the place of whole partitions, whose old rows they may be made from."""
        old = {p for p in self.parts[name] if p[1] in set(folders)}
        self.add(name, rows)
        self.parts[name] -= old

    def changed(self, name: str) -> set[str]:
        """Partitions with other rows than in the published version, new and vanished ones included."""
        return {folder for _, folder in self.published[name] ^ self.parts[name]}

    def publish(self) -> None:
        """Make all changes visible at once; without changes, nothing is written."""
        if self.parts == self.published:
            return
        version = 1 + max((int(p.split("/")[1]) for p, _ in self._list("versions/*")), default=0)
        in_use = {(name, batch) for name, parts in self.parts.items() for batch, _ in parts}
        rows = [(*key, folder, (key[1], folder) in self.parts[key[0]]) for key in sorted(in_use) for folder in sorted(self.written[key])]
        self.spark.createDataFrame(rows, _LISTED).coalesce(1).write.json(f"{self.path}/versions/{version:08d}")
        self.published = {name: set(parts) for name, parts in self.parts.items()}
