"""State tables that runs update in part, with one pointer to their newest version.

A table is split by a hash of its key. A commit writes new files only for the parts
that hold changed keys, and then one small manifest that names the current files of
every part of every table. Readers follow the newest manifest, so a run that fails
changes nothing, and all tables of a commit appear together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwelltide.operators.state import replace_by_key

MANIFEST = "table string, part int, path string"


@dataclass
class VersionedTables:
    """Tables under the folder ``root``. ``keys`` names each table and its key column;
    ``schemas`` has the schema of each. ``parts`` must stay what it was at first."""

    spark: SparkSession
    root: str
    keys: dict[str, str]
    schemas: dict[str, T.StructType]
    parts: int = 64

    def version(self) -> int:
        """Number of the newest commit, 0 if there is none."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests/v=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(f.getPath().getParent().getName()[2:]) for f in found), default=0)

    def _paths(self, version: int) -> dict[tuple[str, int], str]:
        if not version:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/v={version:09d}").collect()
        return {(r.table, r.part): r.path for r in rows}

    def read(self, table: str, version: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """Rows of ``table`` in the newest or the given version, of all or some parts."""
        files = self._paths(self.version() if version is None else version)
        chosen = [path for (name, part), path in sorted(files.items())
                  if name == table and (parts is None or part in parts)]
        reader = self.spark.read.schema(self.schemas[table])
        return reader.parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schemas[table])

    def commit(self, changes: dict[str, DataFrame], removed: dict[str, DataFrame] | None = None) -> int:
        """Insert or replace whole rows by key in several tables at once.

        ``removed`` names, for tables in ``changes``, rows to take out, by their key column.
        Keys must be unique within a change. Two runs that start from the same version
        can't both commit: the second fails and leaves the tables as they are.
        """
        before = self.version()
        files = self._paths(before)
        run = uuid.uuid4().hex[:12]
        for table, rows in changes.items():
            part = F.pmod(F.xxhash64(self.keys[table]), F.lit(self.parts)).cast("int")
            folder = f"{self.root}/{table}/{run}"
            new = rows.select(*self.schemas[table].names).withColumn("part", part)
            new.write.parquet(f"{folder}/changes")
            new = self.spark.read.schema(new.schema).parquet(f"{folder}/changes")
            gone = (removed or {}).get(table)
            changed = new.select("part") if gone is None else new.select("part").union(gone.select(part))
            touched = sorted(r.part for r in changed.distinct().collect())
            old = self.read(table, before, touched).withColumn("part", part)
            if gone is not None:
                old = old.join(gone.select(self.keys[table]), self.keys[table], "left_anti")
            replace_by_key(old, new, self.keys[table]).repartition("part") \
                .write.partitionBy("part").parquet(f"{folder}/parts")
            filled = touched if gone is None else \
                [r.part for r in self.spark.read.schema(new.schema).parquet(f"{folder}/parts").select("part").distinct().collect()]
            files = {at: path for at, path in files.items() if at[0] != table or at[1] not in touched} \
                | {(table, n): f"{folder}/parts/part={n}" for n in filled}
        self.spark.createDataFrame([(t, n, path) for (t, n), path in files.items()], MANIFEST).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{self.root}/manifests/v={before + 1:09d}")
        return before + 1
