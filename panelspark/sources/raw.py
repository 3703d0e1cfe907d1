"""Readers for raw extracts and writers/readers for stage tables.

Raw extracts are Parquet tables named ``<name>.parquet`` under one folder, or
delimited text and sheet exports.  Stage tables are Parquet folders under the
shared stage root.
"""

from __future__ import annotations

import csv
import os
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.reshape import normalize_headers, union_by_name


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract stored as Parquet: ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",") -> DataFrame:
    """UTF-8 delimited text with a header; a byte-order mark is stripped, blank headers dropped.

    Without a schema every column is read as text (no inference pass over the data);
    a declared schema is applied by position.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    blank = [c for c in df.columns if c.startswith("_c") and c[2:].isdigit()]
    return df.drop(*blank)


def read_sheet(spark: SparkSession, path: str, key: str, key_pattern: str | None = None,
               fmt: str = "csv") -> DataFrame:
    """A sheet exported as CSV or Parquet; banner rows are dropped by a pattern on the key column."""
    df = read_delimited(spark, path) if fmt == "csv" else spark.read.parquet(path)
    if key_pattern:
        df = df.where(F.col(key).rlike(key_pattern))
    return df


def _file_system(spark: SparkSession, path: str):
    """The store that holds ``path`` as Spark sees it, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder; false for patterns and for what isn't there."""
    store, place = _file_system(spark, path)
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``, in order."""
    store, place = _file_system(spark, root)
    return sorted(f.getPath().getName() for f in store.listStatus(place) if f.isDirectory())


def decoded(path: Column | str) -> Column:
    """A path as file systems write it, from the URL form that Spark reports."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def first_lines(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """The first line (``header``) of each text file anywhere under ``root``, by its ``path`` as Spark reports it.

    Files that begin with an empty line are left out.  It is one pass over the text, so many
    small files take no loop on the driver.
    """
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}").text(root)
    starts = lines.where(F.col("_metadata.file_block_start") == 0).select(
        "value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"))
    return starts.groupBy("path").agg(F.min_by("value", "at").alias("header")).where(F.length("header") > 0)


def files_by_header(spark: SparkSession, root: str, suffix: str = ".csv") -> dict[str, list[str]]:
    """Text files anywhere under ``root``, grouped by their first line; the driver gets one row per different header."""
    found = first_lines(spark, root, suffix).groupBy("header").agg(F.sort_array(F.collect_list(decoded("path"))).alias("paths"))
    return {r["header"]: r["paths"] for r in found.orderBy("header").collect()}


def entry_below(root: str, path: Column) -> Column:
    """The name of the file or folder directly under ``root`` that holds a path, as Spark reports paths.

    A folder that Spark wrote for one value of ``source_file`` goes by that value.
    """
    bare = re.sub("^[^:/]+:/+|^/+", "", root.rstrip("/"))
    inner = F.substring(F.regexp_replace(decoded(path), "^[^:/]+:/+|^/+", ""), len(bare) + 2, 1 << 30)
    name, prefix = F.split_part(inner, F.lit("/"), F.lit(1)), "source_file="
    return F.when(name.startswith(prefix), decoded(F.substring(name, len(prefix) + 1, 1 << 30))).otherwise(name)


def read_texts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Delimited text files with one header; blanks, quotes and line breaks inside quoted values stay."""
    return spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                              maxColumns=1 << 20).csv(paths)


def header_names(spark: SparkSession, header: str, path: str) -> list[str]:
    """The column names in a file's first line; those with line breaks are read from the file at ``path`` itself."""
    if header.count('"') % 2:
        return read_texts(spark, [path]).columns
    return next(csv.reader([header]))


def read_cells(spark: SparkSession, root: str, width: int, suffix: str = ".csv") -> DataFrame:
    """Every line of all text files under ``root`` but their headers: ``path`` and the first ``width`` ``cells``, in order.

    One scan reads all files, however many different headers they have.  Texts are as in ``read_texts``.
    """
    reader = spark.read.schema(", ".join(f"c{i} string" for i in range(width))).options(
        header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxColumns=1 << 20,
        recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    return reader.csv(root).select(F.col("_metadata.file_path").alias("path"), F.array(*[f"c{i}" for i in range(width)]).alias("cells"))


def scan_files(spark: SparkSession, root: str, glob: str = "*.csv", fmt: str = "csv",
               columns: list[str] | None = None) -> DataFrame:
    """Stacks all files under ``root`` by column name, however their columns differ.

    Text files are read in one scan for each distinct header, as text and with
    cleaned names; empty text is null.  With ``columns``, the result has these, and
    ``n_absent`` tells how many of them a row's file lacks.  Parquet merges schemas.
    """
    if fmt == "parquet":
        reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
        return reader.option("mergeSchema", True).parquet(root)
    frames = []
    for paths in files_by_header(spark, root, glob.lstrip("*")).values():
        part = normalize_headers(read_texts(spark, paths))
        if columns is not None:
            missing = [c for c in columns if c not in part.columns]
            part = part.select(*[F.col(c) if c in part.columns else F.lit(None).cast("string").alias(c) for c in columns],
                               F.lit(len(missing)).alias("n_absent"))
        frames.append(part)
    return union_by_name(frames)


def scan_families(spark: SparkSession, root: str, patterns: dict[str, str],
                  columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Routes the folders in ``root`` to named families by regex on the folder name and stacks each family."""
    out: dict[str, list[DataFrame]] = {}
    for folder in list_folders(spark, root):
        for family, pattern in patterns.items():
            if re.search(pattern, folder):
                out.setdefault(family, []).append(
                    scan_files(spark, f"{root}/{folder}", columns=(columns or {}).get(family)))
    return {family: union_by_name(frames) for family, frames in out.items()}


def tag_vintage(df: DataFrame, files: Iterable[str], name: str = "vintage") -> DataFrame:
    """Tags each row with the 1-based ordinal of its source file in ``files``.

    The file table is as long as the list of deliveries, so it is broadcast.
    """
    spark = df.sparkSession
    ordinal = spark.createDataFrame([(f, i + 1) for i, f in enumerate(files)], f"source_file string, {name} int")
    return df.join(F.broadcast(ordinal), "source_file", "left")


def save_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes a stage table as Parquet, replacing an earlier write at the same path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def type_by_header(df: DataFrame, rules: list[tuple[str, str]], default: str | None = None) -> DataFrame:
    """Types text columns by header: the first rule whose pattern the name contains sets the type.

    Unreadable text becomes null (``try_cast``).  Columns matching no rule keep
    their type, or take ``default`` when given.
    """
    cols = []
    for c in df.columns:
        target = next((t for pattern, t in rules if re.search(pattern, c)), default)
        cols.append(F.col(f"`{c}`").try_cast(target).alias(c) if target else F.col(f"`{c}`"))
    return df.select(*cols)
