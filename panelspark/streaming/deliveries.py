"""Structured Streaming jobs over re-delivered extracts.

Each job reads an extract folder as a file stream, keeps its progress in a
checkpoint, and merges every micro-batch into a table in hash buckets inside
``foreachBatch``.  A batch rewrites only the buckets it touches, starting from the
table before it, so a batch replayed after a failure writes the same result again:
restarts never double count (``panelspark.streaming.buckets``).

* ``upsert_statements``: a higher vintage (then a lower delivery row) replaces
  a bank-year; the order of arrival does not matter.
* ``tally_participations``: distinct deliveries per tranche and distinct lender
  names; late rows are counted whatever their age.
* ``merge_deliveries``: one row per delivery key; re-delivered rows add nothing.
* ``track_terms``: every tranche's terms with the days on which they held; a late
  row splits the period it falls into.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.text import name_key
from panelspark.operators.dedup import pick_one_per_key
from panelspark.plans.banks import harmonized_statements, latest_statements
from panelspark.plans.workspace import workspace
from panelspark.session import stream_dir
from panelspark.sources.raw import is_folder, table_path
from panelspark.streaming.buckets import BucketedTable

DELIVERY_KEY = ["source_file", "source_row"]


def run_stream(stream: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Runs ``stream`` until the available input is processed, merging each batch."""
    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def file_stream(spark: SparkSession, folder: str, pattern: str, like: DataFrame,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``pattern`` in ``folder`` with the schema of ``like``.

    ``pattern`` matches files, or names one table that is a folder of part files.
    """
    reader = spark.readStream.schema(like.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, f"{folder}/{pattern}"):
        return reader.parquet(f"{folder}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(folder)


# ----------------------------------------------------------------------------- statement upserts

UPSERT_COLUMNS = ["bank_id", "year", "vintage", "source_file", "source_row", "totalassetsmillcu", "equitymillcu",
                  "exchangeratefromoriginalcurrencyusd"]


def _best_statement(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("__neg_vintage", -F.col("vintage").cast("long"))
    one = pick_one_per_key(keyed, ["bank_id", "year"], ["__neg_vintage", "source_row", "source_file"])
    return one.select(*UPSERT_COLUMNS)


def upsert_statements(spark: SparkSession, source_folder: str, pattern: str, irb_flags: DataFrame,
                      target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Streams balance-sheet deliveries into a bank-year table where the latest vintage wins."""
    like = spark.read.parquet(f"{source_folder}/{pattern}")
    table = BucketedTable(spark, target, ["bank_id", "year"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = latest_statements(harmonized_statements(batch, irb_flags), irb_flags).select(*UPSERT_COLUMNS)
        table.update(rows, batch_id, _best_statement)

    run_stream(file_stream(spark, source_folder, pattern, like, max_files), merge, checkpoint)
    out = table.read()
    return spark.createDataFrame([], _best_statement(latest_statements(
        harmonized_statements(like, irb_flags), irb_flags)).schema) if out is None else out


def stream_bank_statement_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming upsert of balance-sheet deliveries; a higher vintage replaces a bank-year."""
    base = stream_dir(spark, table_path(root, "bank_statements"), "statement_upserts")
    return upsert_statements(spark, root, "bank_statements.parquet", workspace(spark, root).raw("irb_flags"),
                             f"{base}/table", f"{base}/checkpoint")


# ----------------------------------------------------------------------------- participation tallies

def tally_participations(spark: SparkSession, source_folder: str, pattern: str, target: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Streams participation deliveries into per-tranche tallies, counting each delivery row once.

    Deduplication by delivery key is a stateful streaming operator without a
    watermark, so no row is dropped for lateness.  The target holds one row
    per (tranche, lender name) with its delivery count and latest delivery.
    """
    like = spark.read.parquet(f"{source_folder}/{pattern}")
    table = BucketedTable(spark, target, ["tranche_id"])
    stream = (file_stream(spark, source_folder, pattern, like, max_files)
              .select("tranche_id", "source_file", "source_row", "extracted_at",
                      name_key("lender_parent_name").alias("name_key"))
              .dropDuplicates(DELIVERY_KEY))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("tranche_id", "name_key").agg(
            F.sum("n").alias("n"), F.max("last_extracted_at").alias("last_extracted_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(summed(batch.select("tranche_id", "name_key", F.lit(1).cast("long").alias("n"),
                                         F.col("extracted_at").alias("last_extracted_at"))), batch_id, summed)

    run_stream(stream, merge, checkpoint)
    pairs = table.read()
    if pairs is None:
        pairs = like.select("tranche_id", F.lit("").alias("name_key"), F.lit(0).cast("long").alias("n"),
                            F.col("extracted_at").alias("last_extracted_at")).limit(0)
    return pairs.groupBy("tranche_id").agg(
        F.sum("n").cast("long").alias("n_participations"),
        F.count("name_key").alias("n_lenders"),
        F.max("last_extracted_at").alias("last_extracted_at"))


def stream_participation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming tally of participations per tranche, re-delivered rows counted once."""
    base = stream_dir(spark, table_path(root, "lender_slices"), "participation_counts")
    return tally_participations(spark, root, "lender_slices.parquet", f"{base}/table", f"{base}/checkpoint")


# ----------------------------------------------------------------------------- tranche deliveries

TRANCHE_COLUMNS = ["source_file", "source_row", "tranche_id", "deal_id", "tranche_o_a", "tranche_active_date",
                   "tranche_amount_converted_musd", "tranche_type", "purpose", "extracted_at"]


def merge_deliveries(spark: SparkSession, source_folder: str, pattern: str, target: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Streams deliveries into a table keyed by delivery file and row.

    All rows of a delivery file share a bucket, so a batch rewrites only the buckets
    of the files that it brings, however large the table has become.
    """
    like = spark.read.parquet(f"{source_folder}/{pattern}").select(*TRANCHE_COLUMNS)
    table = BucketedTable(spark, target, ["source_file"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.select(*TRANCHE_COLUMNS), batch_id, lambda rows: rows.dropDuplicates(DELIVERY_KEY))

    stream = file_stream(spark, source_folder, pattern, spark.read.parquet(f"{source_folder}/{pattern}"), max_files)
    run_stream(stream, merge, checkpoint)
    out = table.read()
    return like.limit(0) if out is None else out


def merge_tranche_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Idempotent merge of tranche deliveries into one table keyed by delivery file and row."""
    base = stream_dir(spark, table_path(root, "tranche_slices"), "tranche_deliveries")
    return merge_deliveries(spark, root, "tranche_slices.parquet", f"{base}/table", f"{base}/checkpoint")


# ----------------------------------------------------------------------------- history of terms

TERM_COLUMNS = ["tranche_id", "valid_from", "valid_to", "tranche_o_a", "tranche_type", "amount_musd", "amount_change"]


def terms_history(rows: DataFrame) -> DataFrame:
    """Periods of terms from ``rows`` (tranche_id, valid_from, tranche_o_a, tranche_type, stated_musd, source_file, source_row).

    Of a tranche's rows with one date the highest delivery row counts.  Terms hold until
    the tranche's next date; an amount that isn't stated stays what it was.
    """
    in_order = Window.partitionBy("tranche_id").orderBy("valid_from")
    kept = rows.select("tranche_id", "valid_from", "tranche_o_a", "tranche_type", "stated_musd", "source_file", "source_row",
                       (-F.col("source_row")).alias("newest"))
    kept = pick_one_per_key(kept, ["tranche_id", "valid_from"], ["newest", "source_file"]).drop("newest")
    known = kept.withColumns({"valid_to": F.lead("valid_from").over(in_order),
                              "amount_musd": F.last("stated_musd", ignorenulls=True).over(in_order)})
    return known.withColumn("amount_change", F.col("amount_musd") - F.lag("amount_musd").over(in_order))


def track_terms(spark: SparkSession, source_folder: str, pattern: str, target: str, checkpoint: str,
                max_files: int | None = None) -> DataFrame:
    """Streams tranche deliveries into a history of terms; rows without a date are left out.

    The table keeps the delivered values beside the derived ones, so a late row can
    correct the periods that were written before it came.
    """
    like = spark.read.parquet(f"{source_folder}/{pattern}")
    table = BucketedTable(spark, target, ["tranche_id"])

    def dated(rows: DataFrame) -> DataFrame:
        return terms_history(rows.where(F.col("tranche_active_date").isNotNull()).select(
            "tranche_id", F.col("tranche_active_date").alias("valid_from"), "tranche_o_a", "tranche_type",
            F.col("tranche_amount_converted_musd").alias("stated_musd"), "source_file", "source_row"))

    run_stream(file_stream(spark, source_folder, pattern, like, max_files),
               lambda batch, batch_id: table.update(dated(batch), batch_id, terms_history), checkpoint)
    out = table.read()
    return (dated(like.limit(0)) if out is None else out).select(*TERM_COLUMNS)


def stream_tranche_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every tranche's terms through its amendments, with the days on which they held."""
    base = stream_dir(spark, table_path(root, "tranche_slices"), "tranche_terms")
    return track_terms(spark, root, "tranche_slices.parquet", f"{base}/table", f"{base}/checkpoint")


#: What :func:`stream_tranche_terms` leads to, stated over the whole extract.
TRANCHE_TERMS_SQL = """
WITH dated AS (
    SELECT DISTINCT tranche_id, tranche_active_date AS valid_from, tranche_o_a, tranche_type,
           tranche_amount_converted_musd AS stated, source_file, source_row
    FROM tranche_slices WHERE tranche_active_date IS NOT NULL),
kept AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY tranche_id, valid_from ORDER BY source_row DESC, source_file) = 1),
known AS (
    SELECT *, lead(valid_from) OVER w AS valid_to, last_value(stated IGNORE NULLS) OVER w AS amount_musd
    FROM kept WINDOW w AS (PARTITION BY tranche_id ORDER BY valid_from))
SELECT tranche_id, valid_from, valid_to, tranche_o_a, tranche_type, amount_musd,
       amount_musd - lag(amount_musd) OVER (PARTITION BY tranche_id ORDER BY valid_from) AS amount_change
FROM known
"""
