"""Hard negatives: rows of another label that score just below an anchor's positives.

Each positive opens a window of scores, from half to nearly all of its own.  The
windows of one anchor overlap, so they aren't searched one by one.  Their upper
limits cut the scores into disjoint slots, and every block of vectors keeps only
the best few rows of each slot.  Put together again from the top slot down, the
slots form one sorted list, and the rows a window asks for stand at the start of
the part that begins with its slot.

Anchors and vectors meet in a grid of blocks, so no label, however common, and
no anchor gathers its partners in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.common import checkpointed, read_table
from panelspark.llm.vectors import matrix, usable, widest


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, highest first; ties stay in order of place."""
    places = np.nonzero(allowed)[0]
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")][:k]


def compared(anchors: DataFrame, rows: DataFrame, keys: list[str], width: int,
             choose: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """(anchor_id, slot, vec_id, score) that ``choose`` picks for the anchors and rows that share ``keys``.

    For one anchor ``choose`` gets the anchor's fields and the rows' scores, labels
    and ids in order of id; it returns (slot, place) pairs.
    """
    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            ids, labels, vectors = np.asarray(right["vec_id"]), np.asarray(right["label"]), matrix(right["vector"], width)
            asked = matrix(left["vector"], width)
            fields = left.drop_columns(["vector"]).to_pylist()
            for start in range(0, len(asked), 128):
                for anchor, scores in zip(fields[start:start + 128], asked[start:start + 128] @ vectors.T):
                    found += [(anchor["vec_id"], slot, int(ids[place]), int(scores[place]))
                              for slot, place in choose(anchor, scores, labels, ids)]
        columns = list(zip(*found)) or [()] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "slot", "vec_id", "score"), columns)})

    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both sides come from one table
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        solve, "anchor_id long, slot long, vec_id long, score long")


def first_rows(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each group; ties go to the smaller ``vec_id``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def spread(id_column: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(id_column, F.lit("block")), parts).cast("int")


def copies(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, block: int = 2048, slice_rows: int = 25_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``vector`` (whole numbers).
    Scores are inner products, exact below 2**53; ties go to the smaller ``vec_id``.
    An anchor's positives are its ``positives`` best other rows of the same label.
    Each one gets the ``negatives`` best rows of other labels that score from ``low``
    to ``high`` percent of it; fewer, or none, if there are no more.

    Rows with a null id or label, and vectors that are null or hold null or non-finite
    components, take no part.  Of rows that repeat a ``vec_id`` only the first by label
    and vector counts.  Missing last components count as zero.  An empty table gives an
    empty result.  About ``block`` anchors and ``slice_rows`` vectors meet in a task.
    """
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = checkpointed(known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("vec_id", "row.*"))
    anchors, width = rows.filter(is_anchor), widest(rows, "vector")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors"))
    parts = sizes.select("label", F.ceil(F.col("anchors") / block).alias("parts"), F.ceil(F.col("rows") / slice_rows).alias("slices"))

    # Positives: every label is a grid of its own.
    def nearest(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
        return [(0, place) for place in best(scores, ids != anchor["vec_id"], positives)]

    parts = parts.filter("parts > 0")  # labels without anchors need no search
    near = compared(
        anchors.join(parts, "label").select("vec_id", "label", "vector", spread("vec_id", F.col("parts")).alias("part"),
                                            copies(F.col("slices")).alias("slice")),
        rows.join(parts, "label").select("vec_id", "label", "vector", spread("vec_id", F.col("slices")).alias("slice"),
                                         copies(F.col("parts")).alias("part")),
        ["label", "part", "slice"], width, nearest)
    # A negative score has no window: half of it is more than nearly all of it.
    wanted = checkpointed(first_rows(near, ["anchor_id"], positives).filter("score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("rank")).alias("order"), F.col("vec_id").alias("positive_id"), "score")),
                     asc=False).alias("positives")))

    # Negatives: one grid of all anchors and all rows.
    def in_slots(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
        other, limits = (labels != anchor["label"]) & (scores >= anchor["least"]), [*anchor["limits"], -np.inf]
        return [(slot, place) for slot, limit in enumerate(limits[:-1]) if limit > limits[slot + 1]
                for place in best(scores, other & (scores <= limit) & (scores > limits[slot + 1]), negatives)]

    totals = sizes.agg(F.sum("anchors"), F.sum("rows")).first()
    n_parts, n_slices = (max(1, -(-(total or 0) // size)) for total, size in zip(totals, (block, slice_rows)))
    top, bottom = (lambda p: F.floor(p["score"] * high / 100)), (lambda p: F.ceil(p["score"] * low / 100))
    limited = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.transform("positives", top).alias("limits"),
        F.array_min(F.transform("positives", bottom)).alias("least"), spread("vec_id", F.lit(n_parts)).alias("part"),
        copies(F.lit(n_slices)).alias("slice"))
    found = compared(limited, rows.select("vec_id", "label", "vector", spread("vec_id", F.lit(n_slices)).alias("slice"),
                                          copies(F.lit(n_parts)).alias("part")), ["part", "slice"], width, in_slots)
    slots = first_rows(found, ["anchor_id", "slot"], negatives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("score", (-F.col("vec_id")).alias("order"), "slot")), asc=False).alias("sorted"))

    one = wanted.join(slots, "anchor_id").select("anchor_id", "sorted", F.posexplode("positives").alias("slot", "positive"))
    windowed = F.slice(F.filter("sorted", lambda n: (n["slot"] >= F.col("slot")) & (n["score"] >= bottom(F.col("positive")))),
                       1, negatives)
    return one.select("anchor_id", "positive", F.posexplode(windowed).alias("place", "negative")).select(
        "anchor_id", F.col("positive.positive_id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
        (-F.col("negative.order")).alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector.

    Components count in steps of 1/256.  Every seventh vector carries the next label,
    as if it had been labelled wrongly, so near rows with another label exist.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    table = read_table(spark, sf_dir, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", shifted.alias("label"), whole.alias("vector"))
    return hard_negatives(table, F.col("vec_id") % 50 == 0)
