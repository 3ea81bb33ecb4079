"""A set of tables that changes together.

Plain Parquet folders have no transactions. A ``TableSet`` keeps, in a small
manifest table, which Parquet paths make up each table. Changes are staged by
writing new files to fresh paths (nothing that is being read is ever
overwritten) and become visible only when ``commit`` writes the next manifest
version, so readers see either all of a job's changes or none of them. An
append adds a path; a rewrite replaces a table's paths. A job stopped before
its commit leaves only unreferenced files behind, and rerunning it starts
again from the last committed version.

The manifest is itself a Parquet table partitioned by ``version``; each commit
writes a new partition and never overwrites an existing one. One job writes a set at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billweave.sources.tables import SCHEMAS, conform, path_exists, table_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


class TableSet:
    """Tables under ``root`` whose changes are published together."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(SCHEMAS)
        self.schemas.update(schemas or {})
        self._manifest_path = f"{self.root}/_manifest"
        self._pending: dict[str, list[str]] = {}
        self._notes: list[str] = []
        self.version, self._paths = self._load()

    # -- opening -------------------------------------------------------------
    @classmethod
    def open_from(cls, spark: SparkSession, root: str, data_dir: str, names: list[str], schemas: dict | None = None) -> "TableSet":
        """Open the set at ``root``; on first use, start it from the tables of ``data_dir``.

        The input files are referenced, not copied, and are never written.
        """
        ts = cls(spark, root, schemas)
        if ts.version == 0:
            for name in names:
                ts._pending[name] = [table_path(data_dir, name)]
            ts.commit("opened from input tables")
        return ts

    def _load(self):
        if not path_exists(self.spark, self._manifest_path):
            return 0, {}
        manifest = self.spark.read.parquet(self._manifest_path)
        latest = manifest.agg(F.max("version")).first()[0]
        if latest is None:
            return 0, {}
        rows = manifest.where((F.col("version") == latest) & (F.col("table_name") != "_note")).select("table_name", "path").collect()
        paths: dict[str, list[str]] = {}
        for r in rows:
            if r["path"] is not None:
                paths.setdefault(r["table_name"], []).append(r["path"])
            else:
                paths.setdefault(r["table_name"], [])
        return int(latest), paths

    # -- reading ---------------------------------------------------------------
    def names(self) -> list[str]:
        return sorted(set(self._paths) | set(self._pending))

    def read(self, name: str, committed: bool = False) -> DataFrame:
        """Current content of ``name``: committed paths, plus staged changes unless ``committed``."""
        paths = self._paths.get(name, []) if committed else self._pending.get(name, self._paths.get(name, []))
        schema = self.schemas[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- staging changes -------------------------------------------------------
    def _fresh_path(self, name: str, partition: str | None = None) -> str:
        folder = f"{self.root}/{name}" if partition is None else f"{self.root}/{name}/{partition}"
        return f"{folder}/{uuid.uuid4().hex}"

    def has_partition(self, name: str, partition: str) -> bool:
        """True when ``name`` holds rows appended under ``partition``; looks at paths only."""
        paths = self._pending.get(name, self._paths.get(name, []))
        return any(p.startswith(f"{self.root}/{name}/{partition}/") for p in paths)

    def create_missing(self, names: list[str]) -> None:
        """Stage an empty table for every name that the set does not hold; others stay as they are."""
        for name in names:
            if name not in self.names():
                self.append(name, self.spark.createDataFrame([], self.schemas[name]))

    def append(self, name: str, rows: DataFrame, defaults: dict | None = None, partition: str | None = None) -> str:
        """Stage new rows of ``name`` (columns conformed to its schema); returns the written path.

        ``partition`` names the folder of the table that takes them, such as ``run_id=r1``.
        """
        path = self._fresh_path(name, partition)
        conform(rows, self.schemas[name], defaults).write.mode("errorifexists").parquet(path)
        current = self._pending.get(name, list(self._paths.get(name, [])))
        self._pending[name] = current + [path]
        return path

    def replace(self, name: str, content: DataFrame) -> str:
        """Stage a full new version of ``name``."""
        path = self._fresh_path(name)
        conform(content, self.schemas[name]).write.mode("errorifexists").parquet(path)
        self._pending[name] = [path]
        return path

    def note(self, text: str) -> None:
        """Record a fact in the next manifest version (for example, a one-off correction that ran)."""
        self._notes.append(text)

    def notes(self) -> list[str]:
        if not path_exists(self.spark, self._manifest_path):
            return []
        rows = self.spark.read.parquet(self._manifest_path).where("table_name = '_note' and note is not null").select("note").distinct().collect()
        return [r[0] for r in rows]

    # -- publishing ------------------------------------------------------------
    def commit(self, note: str | None = None) -> int:
        """Publish every staged change at once by writing the next manifest version."""
        paths = {k: list(v) for k, v in self._paths.items()}
        paths.update(self._pending)
        rows = []
        for name, ps in paths.items():
            if ps:
                rows.extend((name, p, None) for p in ps)
            else:
                rows.append((name, None, None))
        for text in self.notes() + self._notes + ([note] if note else []):
            rows.append(("_note", None, text))
        version = self.version + 1
        while True:
            df = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).withColumn("version", F.lit(version))
            try:
                df.coalesce(1).write.mode("errorifexists").parquet(f"{self._manifest_path}/version={version}")
                break
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                version += 1  # a run that stopped while publishing left an unfinished version behind
        self.version, self._paths, self._pending, self._notes = version, paths, {}, []
        return version
