"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are ordered by a hash of
their key, which is as good as a random order but the same in every run.  The
hash range of a source is cut into equal ranges; the word totals of the ranges,
summed up in order, tell in which range the budget runs out.  All documents
before that range are taken, all after it are not, and only inside it a running
sum over documents finds the cut.  A budget above the source's size takes the
whole source once or more (epochs) before the rest is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.common import WORD, checkpointed, inline_rows, read_table, with_results


def water_fill(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, no share above ``most`` times its size.

    What a capped share gives up is shared again by weight among the others.
    """
    shares, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_epochs: int = 3,
                ranges: int = 4096) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words, ``target`` the budget of the row's source
    and ``copies`` how often the mix holds the document (0 to ``most_epochs``).
    Sources sorted by code point, null last, take the ``weights`` in turn.  The
    last document of a source is taken if that brings the source nearer to its
    budget.  A null text has no words; documents without words are part of every
    whole epoch and change no sum.  Rows with the same key and size are
    interchangeable, so reruns agree.  An empty table gives an empty mix.
    The driver sees one row per source, nothing per document.
    """
    spark = docs.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 1)
    sized = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"), place.alias("place"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    width = (1 << 63) // ranges
    sized = sized.withColumn("range", F.floor(F.col("place") / F.lit(width)).cast("int"))
    totals = checkpointed(sized.groupBy("source", "range").agg(F.sum("size").alias("words")))

    found = totals.groupBy("source").agg(F.sum("words").alias("words")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["words"] for r in found]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_epochs)
    plan = []
    for r, size, target in zip(found, sizes, targets):
        epochs = min(int(target // size), most_epochs) if size else 1
        plan.append((r["source"], size, target, epochs, max(0.0, target - epochs * size)))
    budgets = inline_rows(spark, plan, "source string, source_size long, target double, epochs int, rest double")

    by_range = Window.partitionBy("source").orderBy("range")
    running = totals.withColumn("before", F.sum("words").over(by_range) - F.col("words"))
    cut = (running.join(F.broadcast(budgets), running["source"].eqNullSafe(budgets["source"]))
           .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
           .select(running["source"], F.col("range").alias("cut_range"), F.col("before").alias("cut_before")))
    cut = budgets.join(cut, budgets["source"].eqNullSafe(cut["source"]), "left").drop(cut["source"])
    # One row per source: bounded by the budgets, which the driver has just stated.
    joined = (sized.join(F.broadcast(cut), sized["source"].eqNullSafe(cut["source"]), "left")
              .drop(cut["source"]))

    at_cut = joined["range"] == joined["cut_range"]
    in_order = Window.partitionBy("source", "range").orderBy("place", "key", "size")
    edge = (joined.filter(at_cut)
            .withColumn("before", F.col("cut_before") + F.sum("size").over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("extra", (F.col("before") + F.col("size") / 2.0 <= F.col("rest")).cast("int"))
            .drop("before"))
    rest = joined.filter(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("range") < F.col("cut_range"), F.lit(False)).cast("int"))
    return with_results("row", rest.unionByName(edge), {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
        "copies": F.col("epochs") + F.col("extra")})


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it takes part, with the columns of ``docs``."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return (mix_sources(packed).filter(F.col("copies") > 0)
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
            .select("document.*"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
