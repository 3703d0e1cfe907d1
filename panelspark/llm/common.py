"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def inline_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, stated as one SQL expression."""
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema_fields(schema)}>>")))


def schema_fields(schema: str) -> str:
    """``a long, b string`` as the fields of a struct type: ``a:long,b:string``."""
    return ",".join(":".join(part.split()) for part in schema.split(","))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared checkpoint folder; for rows with long values."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps that nothing refers to any more.

    It does so by itself when the driver collects garbage, which can come too late
    for a job that moves all texts several times.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def with_results(row: str, df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The fields of the struct column ``row`` followed by ``results``.

    A field that has the name of a result (in any case) gives way to it.
    """
    taken = {name.lower() for name in results}
    kept = [name for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*[F.col(row).getField(name).alias(name) for name in kept],
                     *[column.alias(name) for name, column in results.items()])
