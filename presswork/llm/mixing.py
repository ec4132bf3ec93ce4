"""Mix document sources to target weights with a bound on repetition.

Every source should supply words in proportion to its weight, but no more
than ``max_epochs`` times what it has.  The excess of a clamped source is
shared among the others by weight until no source is above its bound.  A
source's documents are then repeated a whole number of times, and a seeded
choice of them once more to meet the fractional rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.tables import stored

#: Parts of a source whose sizes are accumulated side by side.
BUCKETS = 4_096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows ``source, source_size, weight`` (one per source).

    Targets are ``level * weight``, clamped at ``max_epochs * source_size``.
    Each step clamps the sources above their bound and raises the level by what
    they leave, until the clamped set stays as it is.
    """
    bound = F.col("source_size") * F.lit(float(max_epochs))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted = float(total or 0) * share
    level, clamped = (wanted / float(weights) if weights else 0.0), -1
    while True:
        above = F.col("weight") * F.lit(level) > bound
        n, used, free = sources.agg(F.count_if(above), F.sum(F.when(above, bound)),
                                    F.sum(F.when(~above, F.col("weight")))).first()
        if n == clamped or not free:
            break
        level, clamped = max(level, (wanted - float(used or 0)) / float(free)), n
    return sources.withColumn("target", F.least(bound, F.col("weight") * F.lit(level)).cast("double"))


def draw(seed: int, *keys: str) -> Column:
    """A repeatable pseudo-random number for each row."""
    return F.xxhash64(F.lit(seed), *keys)


def plan_mix(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut``.

    ``docs`` has ``source, size, draw``.  Each document is taken ``whole``
    times, and once more if its draw is at most ``cut`` (null: none is).  The
    cut falls where the accumulated size comes nearest to the missing words.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(sizes.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                     .drop("_s"))
    plan = fill_targets(sources, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A clamped source has exactly max_epochs; rounding must not add a fraction.
    plan = (plan.withColumn("whole", F.floor(epochs + 1e-12).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    bucket = F.shiftright("draw", 52).cast("int")
    parts = docs.where("size > 0").withColumn("bucket", bucket)
    ordered = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy("source", "bucket").agg(F.sum("size").alias("s"))
              .select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), "s",
                      F.coalesce(F.sum("s").over(ordered), F.lit(0)).alias("before")))
    rest = plan.select(F.col("source").alias("_p"), "rest")
    # Only the bucket in which a source's rest runs out is looked at row by row.
    edge = (before.join(rest, F.col("_s").eqNullSafe(F.col("_p")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("s") >= F.col("rest"))))
    within = (Window.partitionBy("source", "bucket").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (parts.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
            .withColumn("upto", F.col("before") + F.sum("size").over(within))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("rest")))
    first = F.col("_b") == -BUCKETS // 2  # nothing lies below the first bucket
    lowest = F.min(F.when(~first, F.shiftleft(F.col("_b").cast("long"), 52) - 1))
    cuts = (edge.groupBy("_s").agg(lowest.alias("below"))
            .join(near.groupBy(F.col("source").alias("_n")).agg(F.max("draw").alias("last")),
                  F.col("_s").eqNullSafe(F.col("_n")), "left")
            .select("_s", F.coalesce("last", "below").alias("cut")))
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select("source", "source_size", "target", "whole", "cut"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies`` to rows that have ``source`` and ``draw``."""
    extra = F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False)).cast("int")
    return (docs.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("copies", F.col("whole") + extra).drop("_s"))


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source, weight``: the weights in turn over the distinct sources in code point order, null last.

    The ranking sees one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (docs.select("source").distinct()
            .select("source", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)).alias("weight")))


def mix_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for each row of ``docs``.

    Null texts have size 0, null sources form one source, and repeated rows
    are sampled alike.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        draw(seed, "doc_id").alias("draw")).checkpoint()
    plan = plan_mix(sized, cyclic_weights(sized), share, max_epochs, seed)
    return (with_copies(sized, plan)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it."""
    drawn = draw(seed, "doc_id").alias("draw")
    sized = docs.select("source", word_count(F.col("text")).alias("size"), drawn).checkpoint()
    plan = plan_mix(sized, cyclic_weights(sized), share, max_epochs, seed)
    # The row travels as one struct, so its own column names cannot clash with the plan's.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", drawn)
    return (with_copies(rows, plan).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("row.*"))
