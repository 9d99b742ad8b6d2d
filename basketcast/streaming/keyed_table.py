"""A Parquet table that takes batches by appending and merges them when read.

``upsert`` writes the rows of its batch and nothing else, so its cost grows
with the batch, whatever the size of the table. ``read`` adds up the rows of
one key. ``compact`` merges what was appended since the last compaction into
the partitions it touches; run it now and then, between batches, to keep reads
cheap. One process at a time may change a table; any number may read it.

Files lie under ``root``:

* ``data/version=<v>/rows=batch-<b>``: a batch applied after compaction ``v``;
* ``data/version=<v>/rows=merged``: the partitions that compaction ``v`` merged;
* ``ledger/batch-<b>`` and ``ledger/version-<v>``: empty marks, set last. Files
  without their mark don't count, and the next attempt replaces them.

So a stop at any point loses no batch and counts none twice. No file changes
once it counts, so a reader keeps the state it started with. Files that a
compaction made superfluous stay where they are; ``superseded`` lists them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class KeyedTable:
    """A table with unique ``keys``; ``merge`` combines the rows of one key.

    ``merge`` maps each value column to an aggregate expression over these rows
    (for example ``sum``, ``min``, ``max``), which must give the same result
    whatever the order and grouping of batches. ``partition_by`` names one of
    the keys.
    """

    def __init__(self, spark: SparkSession, root: str, struct: StructType, keys: Sequence[str],
                 merge: dict[str, Column], partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.struct = struct
        self.keys = list(keys)
        self.merge = merge
        self.partition_by = partition_by

    def _path(self, name: str):
        """(file system, path) of a name under the table's folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _mark(self, name: str) -> None:
        fs, path = self._path(f"ledger/{name}")
        fs.create(path, True).close()

    def _version(self) -> int:
        """The number of finished compactions."""
        return max((int(n.split("-")[1]) for n in self._names("ledger") if n.startswith("version-")), default=0)

    def _parts(self, folder: str) -> dict[str, str]:
        """The folders of data files in ``folder``, by partition."""
        names = self._names(folder)
        if not self.partition_by:
            return {"": folder} if names else {}
        return {n: f"{folder}/{n}" for n in names if n.startswith(f"{self.partition_by}=")}

    def _merged_parts(self, version: int) -> dict[str, str]:
        """The newest merged files of each partition."""
        parts: dict[str, str] = {}
        for v in range(1, version + 1):
            parts |= self._parts(f"data/version={v}/rows=merged")
        return parts

    def _appended_parts(self, version: int) -> list[dict[str, str]]:
        """The files of each batch applied since compaction ``version``."""
        applied = set(self._names("ledger"))
        return [self._parts(f"data/version={version}/{n}") for n in self._names(f"data/version={version}")
                if n.removeprefix("rows=") in applied]

    def _touched_folders(self, merged: dict[str, str], appended: list[dict[str, str]]) -> list[str]:
        """All files of the partitions that have appended rows."""
        touched = {p for parts in appended for p in parts}
        return [f for parts in [merged, *appended] for p, f in parts.items() if p in touched]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.struct)
        return (self.spark.read.schema(self.struct).option("basePath", f"{self.root}/data")
                .parquet(*[f"{self.root}/{f}" for f in folders]).select(*self.struct.names))

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [self.merge[c].alias(c) for c in self.struct.names if c not in self.keys]
        return rows.groupBy(*self.keys).agg(*values).select(*self.struct.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.partition_by:
            # Few files for small partitions, several for a large one.
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(self.partition_by) if self.partition_by else writer).parquet(f"{self.root}/{folder}")

    def applied(self, batch_id: int) -> bool:
        fs, path = self._path(f"ledger/batch-{int(batch_id)}")
        return bool(fs.exists(path))

    def read(self) -> DataFrame:
        """The table with all batches applied so far; later ones don't show."""
        version = self._version()
        merged, appended = self._merged_parts(version), self._appended_parts(version)
        touched = {p for parts in appended for p in parts}
        settled = [f for p, f in merged.items() if p not in touched]
        if not touched:
            return self._rows(settled)
        rows = self._merge(self._rows(self._touched_folders(merged, appended)))
        return rows.unionByName(self._rows(settled)) if settled else rows

    def upsert(self, batch: DataFrame, batch_id: int, unique: bool = False) -> bool:
        """Append ``batch`` once; returns False for a batch that was applied before.

        ``unique`` says that no key occurs twice in ``batch``: its rows are then
        written as they are, without being grouped a second time.
        """
        if self.applied(batch_id):
            return False
        name = f"batch-{int(batch_id)}"
        rows = batch.select(*self.struct.names) if unique else self._merge(batch)
        self._write(rows, f"data/version={self._version()}/rows={name}")
        self._mark(name)
        return True

    def compact(self) -> bool:
        """Merge the appended batches into the partitions they touch; False if there are none."""
        version = self._version()
        folders = self._touched_folders(self._merged_parts(version), self._appended_parts(version))
        if not folders:
            return False
        self._write(self._merge(self._rows(folders)), f"data/version={version + 1}/rows=merged")
        self._mark(f"version-{version + 1}")
        return True

    def superseded(self) -> list[str]:
        """Folders that no new reader needs; remove them once no older reader is left."""
        version = self._version()
        live = set(self._merged_parts(version).values())
        old = [f for v in range(version) for n in self._names(f"data/version={v}")
               for f in self._parts(f"data/version={v}/{n}").values()]
        return [f"{self.root}/{f}" for f in old if f not in live]
