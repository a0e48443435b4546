"""Mixing sources to target weights.

Every source gets a target number of words. Targets share the words of the
whole mix by weight, but no source is repeated more than ``max_epochs`` times:
what a small source can't fill goes to the others by weight, until no target
is above its limit. Documents are then taken in whole passes over the source,
and in a last, partial pass in a seeded random order that stops at the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.frames import without

#: The random order deals each source over this many buckets, so that a large source is not ordered by one task.
BUCKET_BITS = 16


def cycled_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """One row (source, weight) for each source, in code-point order with null last, the weights repeating."""
    sources = docs.groupBy(F.col(source).alias("source")).agg(F.lit(1))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source", weight.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows (source key, source_size, weight).

    With limit c and weight w, a source stays at its limit if the sources that
    reach their limits no later (c / w not above its own) leave too much for the
    rest. Summing in the order of c / w gives the fixed point of resharing.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    everything = Window.partitionBy()
    reached = Window.orderBy("_ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (
        sizes.withColumn("_limit", limit)
        .withColumn("_ratio", F.col("_limit") / F.col("weight"))
        .withColumn("_all", F.sum("source_size").over(everything))
        .withColumn("_full", F.sum("_limit").over(reached))
        .withColumn("_rest", F.sum("weight").over(everything) - F.sum("weight").over(reached))
        .withColumn("_capped", F.col("_full") + F.col("_ratio") * F.col("_rest") <= F.col("_all"))
    )
    of_capped = F.sum(F.when(F.col("_capped"), F.col("_limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = (F.col("_all") - of_capped) * F.col("weight") / open_weight
    target = F.when(F.col("_capped"), F.col("_limit")).otherwise(F.least(share, F.col("_limit")))
    return summed.withColumn("target", target).drop("_limit", "_ratio", "_all", "_full", "_rest", "_capped")


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Say how much of each document the mix takes.

    ``docs`` needs ``doc_id`` and ``source``; ``weights`` has a positive weight
    for each source (source, weight), also for null; documents of other sources
    are left out. ``size`` counts a document's words. Adds size, source_size,
    target, passes (whole repeats), part (words of one more, partial repeat;
    equal to size for a whole one) and taken, the sum of words. Columns of these
    names in ``docs`` are replaced. Empty documents and sources take nothing;
    equal rows are separate documents, taken in any order.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))  # null is a source like others
    docs = without(docs.withColumn("_size", size.cast("long")), ["size", "source_size", "target", "passes", "part", "taken"])
    rows = (docs.withColumn("_source", key(F.col("source"))).withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS)))
    buckets = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_words"))
    sources = (buckets.groupBy("_source").agg(F.sum("_words").alias("source_size"))
               .join(weights.select(key(F.col("source")).alias("_source"), "weight"), "_source"))
    sources = source_targets(sources, max_epochs).select(
        "_source", "source_size", "target", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("passes"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (buckets.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
            .join(sources, "_source")
            .withColumn("_left", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long") - F.col("_before")))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.greatest(F.lit(0), F.least("_size", F.col("_left") - F.coalesce(F.col("_sooner"), F.lit(0))))
    return (rows.withColumn("_sooner", F.sum("_size").over(within)).join(plan, ["_source", "_bucket"])
            .withColumn("part", part).withColumn("taken", F.col("passes") * F.col("_size") + F.col("part"))
            .withColumnRenamed("_size", "size").drop("_source", "_order", "_bucket", "_sooner", "_before", "_left"))


def whole_documents(mixed: DataFrame) -> DataFrame:
    """Take the document that is cut at its source's target whole if at least half of it is taken, else not at all."""
    part = F.when(2 * F.col("part") >= F.col("size"), F.col("size")).otherwise(F.lit(0).cast("long"))
    return mixed.withColumn("part", part).withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word and the space after it (n is 1 at least)."""
    gap = r"[\x20\x09-\x0D]+"
    pieces = F.split(text, gap, (n + 1 + F.regexp_like(text, F.lit("^" + gap)).cast("int")).cast("int"))
    return F.substring(text, F.lit(1), F.length(text) - F.length(F.element_at(pieces, -1)))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for each repeat that ``mix_sources`` takes; a partial one keeps the first ``part`` words of ``text``."""
    whole = F.col("part") == F.col("size")
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("passes").cast("int")),
                      F.when(F.col("part") > 0, F.array(F.when(whole, F.lit(-1)).otherwise(F.col("part")))).otherwise(F.array().cast("array<long>")))
    rows = mixed.where("taken > 0").withColumn("_keep", F.explode(copies))
    text = F.when(F.col("_keep") < 0, F.col("text")).otherwise(first_words(F.col("text"), F.col("_keep")))
    return rows.withColumn("text", text).drop("_keep", "size", "source_size", "target", "passes", "part", "taken", "weight")
