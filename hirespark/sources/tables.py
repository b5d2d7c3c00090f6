"""Tables as Parquet files named by a manifest.

``read_input`` reads a table from a folder of inputs laid out as
``<root>/<table>.parquet`` (a file or folder).  ``TableStore`` holds writable
tables and logs under ``<root>/migration_tables/``.  Every load writes its
files to a folder of its own and then commits: one small manifest file names
the files of all tables that the load changed.  Readers open only files that
the manifest names.  A load that dies half-way therefore changes nothing, and
running it again gives the same tables as one clean run: a load committed
twice under one name counts once, with its later rows.

One process may write to a store at a time; any number may read it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS, NAMESPACE
from hirespark.session import folder_exists, made_folder, remove_folders
from hirespark.sources.rejects import REJECT_SCHEMA, REJECTS, read_rejects, write_rejects

#: One row per load and table.  ``restarts``: earlier loads of the table no longer count;
#: ``on_base``: the input table below it still does.
MANIFEST_SCHEMA = ("table_name STRING, load STRING, restarts BOOLEAN, on_base BOOLEAN, rows BIGINT, "
                   "folder STRING, files ARRAY<STRING>, commit BIGINT")
SMALL_LOADS = 32
SMALL_ROWS = 1_000_000


def read_input(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stream_path(root: str, name: str) -> str:
    """Path pattern under which a stream finds an input table, be it one file or a folder of files.

    The file stream refuses the plain path of a single file, but not a pattern.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


class TableStore:
    """Writable tables and logs under one root folder (shared storage on a cluster).

    With ``base``, a folder of input tables (``<base>/<table>.parquet``), each
    table starts as that input plus the loads written here, so a job can
    append to a large table without copying it.  Once a table is replaced, the
    base is no longer part of it.

    Names without a table contract are logs: rows that loads leave beside
    their tables, such as outcomes and rejects.  Their readers give the schema.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self._written: dict[str, tuple] = {}  # folders that this object wrote
        self._unused: list[tuple] = []  # those that a merge replaced

    # --- the manifest ------------------------------------------------------------------

    def _commits(self) -> list[Row]:
        """All manifest rows in order of their commits: one per load and changed table."""
        path = f"{self.root}/{NAMESPACE}/manifest"
        if not folder_exists(self.spark, path):
            return []
        return sorted(self.spark.read.schema(MANIFEST_SCHEMA).parquet(path).collect(), key=lambda r: r.commit)

    def loads(self, name: str, commits: list[Row] | None = None) -> list[Row]:
        """The manifest rows of the loads that make up the table now, oldest first."""
        rows = [r for r in (self._commits() if commits is None else commits) if r.table_name == name]
        start = max((r.commit for r in rows if r.restarts), default=0)
        return list({r.load: r for r in rows if r.commit >= start}.values())

    def _publish(self, rows: list[dict], commit: int) -> None:
        """Write one manifest file, which appears whole or not at all."""
        path = f"{self.root}/{NAMESPACE}/manifest/commit={commit}"
        self._written[path] = made_folder(self.spark, path)
        schema = MANIFEST_SCHEMA.removesuffix(", commit BIGINT")
        columns = [c.split()[0] for c in schema.split(", ")]
        self.spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).coalesce(1) \
            .write.mode("append").parquet(path)

    def _write(self, name: str, df: DataFrame) -> dict:
        """Write ``df`` to a folder of its own; returns where its files are and how many rows they hold."""
        folder = f"{name}/attempt=a{uuid.uuid4().hex}"
        path = f"{self.root}/{NAMESPACE}/{folder}"
        self._written[folder] = made_folder(self.spark, path)
        counted = Observation()
        df = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        if name == REJECTS:
            write_rejects(df, path)
            files = self.spark.read.schema(REJECT_SCHEMA).json(path).inputFiles()
        else:
            df.write.parquet(path)
            files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        rows = counted.get["rows"]
        if not rows:
            remove_folders([self._written.pop(folder)])
        return {"table_name": name, "folder": folder, "rows": rows,
                "files": [f.partition(f"/{folder}/")[2] for f in files] if rows else []}

    # --- reading ---------------------------------------------------------------------------

    def _rows_of(self, name: str, loads: list[Row], schema) -> DataFrame:
        home = f"{self.root}/{NAMESPACE}"
        files = [f"{home}/{r.folder}/{f}" for r in loads for f in r.files]
        if not files:
            return self.spark.createDataFrame([], schema)
        if name == REJECTS:
            return read_rejects(self.spark, f"{home}/{REJECTS}", files)
        return self.spark.read.schema(schema).parquet(*files)

    def read(self, name: str, exclude_loads: list[str] | None = None, schema: str | None = None) -> DataFrame:
        """The table, or the log ``name`` with columns ``schema``, without the loads named in ``exclude_loads``."""
        contract = CONTRACTS.get(name)
        loads = self.loads(name)
        parts = []
        if contract and self.base and all(r.on_base for r in loads):
            parts.append(read_input(self.spark, self.base, name, contract.column_names))
        loads = [r for r in loads if r.load not in (exclude_loads or ())]
        if loads or not parts:
            parts.append(self._rows_of(name, loads, contract.schema if contract else schema))
        return reduce(DataFrame.unionByName, parts)

    def read_load(self, name: str, load: str, schema: str | None = None) -> DataFrame:
        """The rows written by one load of the table or log."""
        contract = CONTRACTS.get(name)
        return self._rows_of(name, [r for r in self.loads(name) if r.load == load], contract.schema if contract else schema)

    def count(self, name: str) -> int:
        """Rows of the table: those of its loads are in the manifest, those of its base in the file footers."""
        loads = self.loads(name)
        below = read_input(self.spark, self.base, name).count() if self.base and all(r.on_base for r in loads) else 0
        return below + sum(r.rows for r in loads)

    # --- writing --------------------------------------------------------------------------

    def commit(self, changes: dict[str, DataFrame], load: str, restarts: bool = False) -> None:
        """Write ``changes`` as load ``load`` of all their tables and logs at once, or change none of them.

        An earlier load of the same name no longer counts.  With ``restarts``
        the rows replace everything the tables held.
        """
        with ThreadPoolExecutor(len(changes)) as pool:  # small tables need not wait for large ones
            write = inheritable_thread_target(self.spark)(self._write)
            written = list(pool.map(write, changes, changes.values()))
        commits = self._commits()
        on_base = {name: not restarts and all(r.on_base for r in self.loads(name, commits)) for name in changes}
        self._publish([w | {"load": load, "restarts": restarts, "on_base": on_base[w["table_name"]]} for w in written],
                      commits[-1].commit + 1 if commits else 1)

    def write_load(self, name: str, df: DataFrame, load: str) -> None:
        """Write ``df`` as load ``load`` of the table, replacing only that load."""
        self.commit({name: df}, load)

    def replace(self, name: str, df: DataFrame, load: str) -> None:
        """Replace the whole table with ``df``, or leave it as it is if the write fails."""
        self.commit({name: df}, load, restarts=True)

    def replace_all(self, tables: dict[str, DataFrame], load: str) -> None:
        """Replace several whole tables together, or leave all of them as they are if a write fails."""
        self.commit(tables, load, restarts=True)

    def merge_small_loads(self, schemas: dict[str, str], keep: str | None = None) -> None:
        """Join the small loads of every table and log once they number over ``SMALL_LOADS``.

        For streams, whose every micro-batch leaves small files.  ``schemas``
        gives the columns of the logs.  The load ``keep`` stays apart, so it
        can still be written again.  The merged rows and the whole state of the
        store go into one commit, after which older manifest files are no
        longer needed.  Files that this object wrote and the merge before this
        one replaced are deleted; those of other processes stay.
        """
        commits = self._commits()
        state = {name: self.loads(name, commits) for name in {r.table_name for r in commits}}
        merged = False
        for name, loads in state.items():
            small = [r for r in loads if r.rows < SMALL_ROWS and r.load != keep]
            if len(small) <= SMALL_LOADS:
                continue
            schema = CONTRACTS[name].schema if name in CONTRACTS else REJECT_SCHEMA if name == REJECTS else schemas[name]
            rows = sum(r.rows for r in small)
            files = max(1, rows // SMALL_ROWS)
            joined = self._write(name, self._rows_of(name, small, schema).coalesce(files))
            first = small[0].asDict() | joined | {"load": f"{small[0].load}..{small[-1].load}"}
            state[name] = [Row(**first)] + [r for r in loads if r not in small]
            merged = True
        if not merged:
            return
        number = commits[-1].commit + 1
        self._publish([r.asDict() | {"restarts": True} for loads in state.values() for r in loads], number)
        remove_folders(self._unused)
        used = {r.folder for loads in state.values() for r in loads} | {f"{self.root}/{NAMESPACE}/manifest/commit={number}"}
        self._unused = [self._written.pop(folder) for folder in set(self._written) - used]

    def seed(self, name: str, df: DataFrame) -> None:
        self.replace(name, df, "seed")

    def seed_from(self, input_root: str, names: list[str]) -> "TableStore":
        for name in names:
            self.seed(name, read_input(self.spark, input_root, name))
        return self
