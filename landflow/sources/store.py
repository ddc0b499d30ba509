"""A folder of versioned Parquet tables with atomic replace and append.

Parquet overwrite is not atomic: a failed overwrite can leave a table half written.
Here every write goes to a fresh version folder, and a table only changes when a
row naming that folder is added to the store's manifest (an append-only set of
small Parquet folders, one per commit, so concurrent jobs never share an output
folder). A failed write or a failed check before
the commit leaves the previous version readable; several tables can be committed
together in one manifest file, so readers never see one without the other.

The store assumes one writer at a time; readers may run concurrently.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landflow.sources.shared import shared_folder

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)


@dataclass(frozen=True)
class PendingWrite:
    """A version folder written but not yet committed."""

    table_name: str
    version: str
    mode: str
    schema_json: str
    tag: str | None = None


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Shared folder for tables: the argument, else the session's shared folder."""
    return explicit.rstrip("/") if explicit else shared_folder(spark)


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: dict[str, list] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> list:
        """All commits. They never change, so each is read once, and only names are listed again."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.manifest_path}/*/part-*")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        new = [path for path in (f.getPath().toString() for f in found) if path not in self._commits]
        if new:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(*new).select("*", F.col("_metadata.file_name").alias("file")).collect()
            for path in new:
                self._commits[path] = [r for r in rows if r.file == path.rsplit("/", 1)[1]]
        return [row for commit in list(self._commits.values()) for row in commit]

    def _live(self, table_names: Iterable[str]) -> dict[str, list]:
        """Commits of each table since its last replacement, oldest first."""
        live = {name: [] for name in table_names}
        for row in sorted(self._manifest(), key=lambda r: (r.seq, r.version)):
            if row.table_name in live:
                live[row.table_name] = [row] if row.mode == "overwrite" else [*live[row.table_name], row]
        return live

    def _entries(self, table_name: str) -> list:
        return self._live([table_name])[table_name]

    def has_tag(self, tag: str) -> bool:
        """Whether a commit carries ``tag``; makes replayed batches idempotent."""
        return any(row.tag == tag for row in self._manifest())

    def has(self, table_name: str) -> bool:
        return bool(self._entries(table_name))

    def version(self) -> int:
        """A number that grows with every commit; 0 before the first."""
        return max((row.seq for row in self._manifest()), default=0)

    def relations(self, table_names: Iterable[str]) -> dict[str, str]:
        """The current files of each table, as a relation that SQL can read."""
        return {name: f"parquet.`{self.root}/{name}/{{{','.join(e.version for e in live)}}}`"
                for name, live in self._live(table_names).items()}

    def stage(self, table_name: str, df: DataFrame, mode: str = "overwrite", tag: str | None = None) -> PendingWrite:
        """Write ``df`` to a fresh version folder; nothing changes until :meth:`commit`."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{table_name}/{version}")
        return PendingWrite(table_name, version, mode, df.schema.json(), tag)

    def read_pending(self, pending: PendingWrite) -> DataFrame:
        """Read a staged version before it is committed, for checks."""
        schema = T.StructType.fromJson(json.loads(pending.schema_json))
        return self.spark.read.schema(schema).parquet(f"{self.root}/{pending.table_name}/{pending.version}")

    def commit(self, pending: Iterable[PendingWrite]) -> None:
        """Make staged versions current, all in one manifest file (atomic together)."""
        rows = []
        base = time.time_ns()
        for i, p in enumerate(pending):
            rows.append((p.table_name, p.version, p.mode, base + i, p.schema_json, p.tag))
        if not rows:
            return
        entries = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        folder = f"{self.manifest_path}/{base:020d}-{uuid.uuid4().hex[:12]}"
        entries.coalesce(1).write.mode("errorifexists").parquet(folder)

    def overwrite(self, table_name: str, df: DataFrame, tag: str | None = None) -> None:
        """Replace a table atomically."""
        self.commit([self.stage(table_name, df, "overwrite", tag)])

    def append(self, table_name: str, df: DataFrame, tag: str | None = None) -> None:
        """Append rows to a table atomically."""
        self.commit([self.stage(table_name, df, "append", tag)])

    def compact(self, *table_names: str, beyond: int = 1) -> None:
        """Rewrite tables that consist of more than ``beyond`` versions as one, after many small appends."""
        self.commit([self.stage(name, self._read(name, live, None)) for name, live in self._live(table_names).items() if len(live) > beyond])

    def read(self, table_name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current rows of a table: its last replacement plus later appends."""
        return self._read(table_name, self._entries(table_name), schema)

    def read_all(self, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
        """Several tables at once; those never written are empty."""
        return {name: self._read(name, live, schemas[name]) for name, live in self._live(schemas).items()}

    def _read(self, table_name: str, live: list, schema: T.StructType | None) -> DataFrame:
        if not live:
            if schema is None:
                raise KeyError(f"table {table_name!r} has no committed version in {self.root}")
            return self.spark.createDataFrame([], schema)
        table_schema = T.StructType.fromJson(json.loads(live[-1].schema_json))
        return self.spark.read.schema(table_schema).parquet(*[f"{self.root}/{table_name}/{e.version}" for e in live])
