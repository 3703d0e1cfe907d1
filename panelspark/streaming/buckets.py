"""Tables that streams keep up to date, in hash buckets."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "__bucket"


class BucketedTable:
    """A table in hash buckets of its ``keys``; an update rewrites only the buckets that it touches.

    Update ``n`` writes these buckets to a folder of its own and then a list that
    names the newest folder of every bucket.  It starts from the list before ``n``,
    so an update that is repeated after a failure gives the same table again, and one
    that stops midway leaves no trace in the table.

    Folders that an update has replaced are deleted when the next one begins, because
    no restart needs them by then; only folders written by this object go.  Read the
    table again after an update instead of holding on to an earlier result.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), keys, buckets
        self.made: set[str] = set()
        self.replaced: list[str] = []
        self.last = -1

    def _store(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        store, place = self._store(path)
        return sorted(f.getPath().getName() for f in store.listStatus(place)) if store.exists(place) else []

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The newest folder of every bucket, as of now or before update ``before``."""
        lists = [name for name in self._names(f"{self.path}/lists")
                 if name[0].isdigit() and (before is None or int(name.split("-")[0]) < before)]
        if not lists:
            return {}
        store, place = self._store(f"{self.path}/lists/{lists[-1]}")
        file = store.open(place)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        file.close()
        return {int(bucket): folder for bucket, folder in json.loads(text).items()}

    def _publish(self, name: str, folders: dict[int, str]) -> None:
        store, draft = self._store(f"{self.path}/lists/_{name}")
        file = store.create(draft)
        file.write(json.dumps(folders).encode())
        file.close()
        store.rename(draft, self._store(f"{self.path}/lists/{name}")[1])

    def read(self) -> DataFrame | None:
        """The whole table, or None before its first update."""
        folders = self.folders()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def update(self, rows: DataFrame, n: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replaces every bucket that ``rows`` touch by ``merge`` of what it holds and the new rows.

        ``merge`` gets and returns rows with the table's columns.  It may only combine
        rows that agree in the table's keys.
        """
        if n > self.last:  # the update before this one won't be repeated any more
            for folder in self.replaced:
                store, place = self._store(folder)
                store.delete(place, True)
            self.replaced, self.last = [], n
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = rows.persist()
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # at most one number for each bucket
        folders, name = self.folders(n), f"{n:012d}-{uuid.uuid4().hex}"
        held = [folders[b] for b in touched if b in folders]
        if touched:
            both = self.spark.read.parquet(*held).unionByName(rows) if held else rows
            merged = merge(both).withColumn(BUCKET, bucket)
            merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/data/{name}")
        rows.unpersist()
        written = {int(folder.split("=")[1]): f"{self.path}/data/{name}/{folder}"
                   for folder in self._names(f"{self.path}/data/{name}") if folder.startswith(BUCKET)}
        self._publish(name, {b: f for b, f in folders.items() if b not in touched} | written)
        self.replaced += [folder for folder in held if folder in self.made]
        self.made.update(written.values())
