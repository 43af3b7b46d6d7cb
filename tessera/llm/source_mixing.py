"""Mixing sources to target weights by subset-sum budget fitting.

Documents are counted by exact length within each source. A source's target is met by whole
passes over it and a part of one more pass. The part is chosen by length count: an even share of
every length first, then a bounded-knapsack dynamic program over the documents left fits the rest
of the budget to the word. Which documents of a length are taken follows a seeded hash, so a rerun
takes the same ones.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import kept, read_table
from tessera.session import checkpoint_root

#: Words that the dynamic program fits; the budget before that is taken evenly over all lengths.
EXACT_WORDS = 1 << 16
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_sizes(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, source, ``size``, the number of words in the whole text (null: 0), and the carried columns."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), *carried)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """source, source_size and ``target``, the words that the mix should take from the source.

    Sources in code point order (null last) weigh ``weights``, repeating. Together they get ``share``
    times all words. No target exceeds ``most`` times its source: all targets are weight times one
    common level, cut at that bound, and the level is found where the cut targets fill the budget.
    Only one row per source meets in the final windows.
    """
    if share >= most:
        raise ValueError("the sources must hold more than that share")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    everyone = Window.partitionBy()
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    full = F.col("source_size") * most
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # the level rises as long as the sources left out before it are full, and falls after that
    levelled = totals.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
    target = F.least(full, F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each size to take, so that their words come as near ``budget`` as can be from below.

    ``sizes`` are distinct and positive. Memory is bounded by ``exact`` bits per size and power of two.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.astype(np.int64)
    even = max(0, budget - exact) / total
    order = np.argsort(-sizes, kind="stable")
    carry = 0.0
    for i in order:
        carry += even * float(counts[i]) * float(sizes[i])
        taken[i] = min(int(counts[i]), int(carry // sizes[i]))
        carry -= float(taken[i]) * float(sizes[i])
    rest = budget - int((taken * sizes).sum())
    reachable, steps, full = 1, [], (1 << (rest + 1)) - 1
    for i in order:
        left, lot = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while left > 0 and not reachable >> rest & 1:
            lot = min(lot, left)
            steps.append((i, lot, reachable))
            reachable |= reachable << (lot * int(sizes[i])) & full
            left -= lot
            lot *= 2
    at = reachable.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * int(sizes[i])
    return taken


def _fit_source(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size", ignore_index=True)
    sizes, counts = lengths["size"].to_numpy(), lengths["docs"].to_numpy()
    return lengths[["source", "size"]].assign(take=fit_counts(sizes, counts, int(lengths["rest"].iloc[0])))


def mix_counts(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 42, carried: Sequence[str] = ()
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, ``copies``, how often the mix takes it, and the carried columns.

    Lengths within a source are at most as many as its longest text has words, so one task per
    source can fit them. The documents of one length are cut by the leading byte of their hash
    first and ranked only within the byte where the cut falls, so no task sorts all of a hot
    length. Documents without words are never taken. Equal rows may share copies in any order.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sizes = kept(word_sizes(docs, carried).withColumn("draw", order).withColumn("cell", F.shiftright("draw", 56).cast("int")))
    targets = source_targets(sizes, weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("passes", F.least(passes, F.lit(most))).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )
    cells = kept(
        sizes.groupBy("source", "size", "cell").agg(F.count("*").alias("docs"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    )
    lengths = cells.where("size > 0").groupBy("source", "size").agg(F.sum("docs").alias("docs"), F.first("rest").alias("rest"))
    takes = lengths.groupBy("source").applyInPandas(_fit_source, "source string, size long, take long")
    earlier = Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        cells.withColumn("earlier", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .join(takes.select(F.col("source").alias("of"), F.col("size").alias("length"), "take"),
              F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")), "left")
        .select(F.col("source").alias("of"), F.col("size").alias("length"), F.col("cell").alias("part"),
                "source_size", "target", "passes", (F.coalesce("take", F.lit(0)) - F.col("earlier")).alias("quota"))
    )
    drawn = Window.partitionBy("source", "size", "cell").orderBy("draw", "doc_id")
    return (
        sizes.withColumn("rank", F.row_number().over(drawn))
        .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")) & (F.col("cell") == F.col("part")))
        .select("doc_id", "size", "source_size", "target",
                F.when(F.col("size") > 0, F.col("passes") + (F.col("rank") <= F.col("quota")).cast("long")).otherwise(0).alias("copies"), *carried)
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: every row of ``docs`` as often as it is taken, columns unchanged.

    Rows are written with a number of their own first. So each gets its own copies, also if its doc_id is null or repeated.
    """
    path = posixpath.join(checkpoint_root(docs.sparkSession), "mix", uuid.uuid4().hex)
    numbered = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)
    stored = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    copies = mix_counts(stored.select("document.doc_id", "document.source", "document.text", "row"), carried=["row"], **options)
    taken = copies.where("copies > 0").select("row", "copies")
    return stored.join(taken, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 5, 2 and 1 in turn and
    share 150% of all words, none more than twice its own."""
    counts = mix_counts(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
