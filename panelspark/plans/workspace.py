"""A workspace binds raw extracts in one folder to the stage tables built from them.

Each stage is built once per session and input folder, written as Parquet to
the shared stage root and read back.  Reading back cuts the lineage (so a lost
executor recomputes from the written table, not from the raw extracts), lets
every later job prune columns and push filters into the scan, and shares work
between the jobs that read the same stage.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import stage_root
from panelspark.sources.raw import load_stage, read_table, save_stage

StageBuilder = Callable[["Workspace"], DataFrame]

_BUILDERS: dict[str, StageBuilder] = {}
_WORKSPACES: dict[tuple[int, str], "Workspace"] = {}
_LOCK = threading.Lock()


# Modules whose stage builders register themselves on import.
_PLAN_MODULES = ["dimensions", "loans", "banks", "risk", "panel", "adoption", "quality", "supply", "bank_years", "credit"]


def _builder(name: str) -> StageBuilder:
    if name not in _BUILDERS:
        import importlib
        import importlib.util

        for mod in _PLAN_MODULES:
            full = f"panelspark.plans.{mod}"
            if importlib.util.find_spec(full) is not None:
                importlib.import_module(full)
    return _BUILDERS[name]


def stage(name: str) -> Callable[[StageBuilder], StageBuilder]:
    """Registers the builder of a written stage table."""

    def deco(fn: StageBuilder) -> StageBuilder:
        _BUILDERS[name] = fn
        return fn

    return deco


class Workspace:
    """Raw extracts under ``root`` and the stage tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, state: str = ""):
        self.spark = spark
        self.state = state
        self.root = root
        self._stages: dict[str, str] = {}
        self._raw: dict[str, DataFrame] = {}
        self.memo: dict[str, object] = {}
        self._held: list[DataFrame] = []
        digest = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:10]
        self.stage_dir = os.path.join(stage_root(spark), f"{digest}-{state}")

    def hold(self, df: DataFrame) -> DataFrame:
        """Persists an intermediate result that several later steps of a stage read.

        Held results are released once the stage that needed them is written.
        """
        from pyspark import StorageLevel

        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def raw(self, name: str) -> DataFrame:
        """A raw extract (``<root>/<name>.parquet``)."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def stage(self, name: str) -> DataFrame:
        """A stage table: built and written on first use, then read from its written copy."""
        path = self._stages.get(name)
        if path is None:
            builder = _builder(name)
            df = builder(self)
            path = os.path.join(self.stage_dir, name)
            save_stage(df, path)
            self._stages[name] = path
            while self._held:
                self._held.pop().unpersist()
        return load_stage(self.spark, path)

    def stage_path(self, name: str) -> str:
        self.stage(name)
        return self._stages[name]


def _state(spark: SparkSession, root: str) -> str:
    """Digest of the names, sizes and times of the tables in ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    tables = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in listed)
    return hashlib.sha1(repr(tables).encode()).hexdigest()[:10]


def workspace(spark: SparkSession, root: str) -> Workspace:
    """The session's workspace for ``root``: one as long as the tables in the folder stay as they are.

    New or changed deliveries lead to a new workspace, so stages and reports are built anew.
    """
    key, state = (id(spark), os.path.abspath(root)), _state(spark, root)
    with _LOCK:
        ws = _WORKSPACES.get(key)
        if ws is None or ws.spark is not spark or ws.state != state:
            ws = Workspace(spark, root, state)
            _WORKSPACES[key] = ws
    return ws
