"""Spark session helpers and the shared folder where stage tables are written.

Stage tables and checkpoints go to the folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).  Only a
local session without that setting gets a fresh private folder, so that tests
and single-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STAGE_DIR_CONF = "spark.panelspark.stageDir"


def build_session(master: str | None = None, app: str = "panelspark", shuffle_partitions: int | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution is on so joins can switch strategy at run time and skewed
    shuffle partitions are split; timestamps are handled in UTC.  A local
    session runs every task inside the driver, so it gets ``driver_memory``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext, then from ``spark.checkpoint.dir``.  A local
    session without one gets a private folder; a cluster session without one is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running panelspark jobs")
        root = tempfile.mkdtemp(prefix="panelspark-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


_RUN_TOKEN = uuid.uuid4().hex[:12]


def stage_root(spark: SparkSession) -> str:
    """Folder for written stage tables of this process.

    ``spark.panelspark.stageDir`` wins when set; otherwise a per-process folder
    under the checkpoint root, so concurrent runs never overwrite each other.
    """
    explicit = spark.conf.get(STAGE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return os.path.join(checkpoint_root(spark).rstrip("/"), "panelspark-stages", _RUN_TOKEN)


def _files(spark: SparkSession, source: str) -> tuple[str, dict[str, list[int]]]:
    """``source`` as its store names it in full, and the size and time of every file in it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, listed = {}, store.listFiles(place, True)
    while listed.hasNext():
        file = listed.next()
        if file.getPath().getName()[0] not in "._":
            found[file.getPath().toString()] = [file.getLen(), file.getModificationTime()]
    return store.makeQualified(place).toString(), found


def stream_dir(spark: SparkSession, source: str, job: str) -> str:
    """Folder for the target and the progress of a streaming job over the table ``source``.

    It is the same in every process that shares ``spark.checkpoint.dir`` (or
    ``spark.panelspark.stageDir``), so a restarted job resumes where it stopped, also
    when files have been added.  If a file that an earlier run knew has changed or is
    gone, its rows can't be taken back, so the job begins anew in another folder.
    """
    shared = spark.conf.get(STAGE_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    full, files = _files(spark, source)
    home = f"{shared.rstrip('/')}/panelspark-streams/{hashlib.sha1(full.encode()).hexdigest()[:10]}/{job}"
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(f"{home}/inputs")
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted(f.getPath().getName() for f in store.listStatus(place)) if store.exists(place) else []
    start = 0
    if runs:
        file = store.open(jvm.org.apache.hadoop.fs.Path(place, runs[-1]))
        known = json.loads(jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        file.close()
        start = known["start"] if all(files.get(name) == facts for name, facts in known["files"].items()) else len(runs)
        if known["files"] == files and known["start"] == start:
            return f"{home}/{start}"
    file = store.create(jvm.org.apache.hadoop.fs.Path(place, f"{len(runs):09d}"))
    file.write(json.dumps({"start": start, "files": files}).encode())
    file.close()
    return f"{home}/{start}"
