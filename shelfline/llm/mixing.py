"""Mix sources to target sizes by weighted sampling without replacement.

A source's target is met with whole passes over it first (complete epochs);
only the rest is sampled.  Each document draws an exponential key divided by
its quality weight (Efraimidis-Spirakis), so taking documents in key order is
a weighted sample without replacement.  The sample is the shortest run of keys
that fills the budget, and therefore one cut-off key per source describes it:
the plan is a table with a row per source, and applying it moves no text.

Key order is followed by prefix sums over (source, key range) buckets, so a
source that holds most of the corpus is still summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import n_words, stored, unused
from shelfline.operators.sizing import broadcast_if_small

# Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5  # size of the mix against the size of all documents
MAX_EPOCHS = 2  # no source is repeated more often than this
ROWS_PER_BUCKET = 200_000
MAX_BROADCAST_SOURCES = 100_000  # rows of five numbers and a name
SYMBOLS = "#*$%&|<>"


def quality_weight(text: Column) -> Column:
    """Sampling weight in (0, 1]: texts full of symbols are drawn less often."""
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
    per_char = symbols / F.greatest(F.char_length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.2), 1 - 5 * per_char), F.lit(1.0))


def with_draws(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size`` in words and ``_key``, its exponential draw.

    Equal rows draw equal keys, so a rerun takes the same documents.
    """
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return docs.withColumns(
        {"_size": n_words(F.col("text")), "_key": -F.log(uniform) / quality_weight(F.col("text"))}
    )


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Target size per source, from one row per source: source, source_size.

    Sources share ``total_share`` of all words by weight.  A share above
    ``max_epochs`` times the source stops there and the excess is shared again
    among the others.  The fixed point needs no iteration: with sources ordered
    by the share at which they stop, the level all others get is the first that
    does not exceed the next stop.  The windows run over the table of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    picks = F.array(*[F.lit(float(w)) for w in weights])
    stop = F.col("source_size") * F.lit(float(max_epochs))
    weighted = sizes.withColumn(
        "_w", F.element_at(picks, (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("_stop", stop / F.col("_w"))
    before = Window.orderBy("_stop", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget = F.sum("source_size").over(everything) * F.lit(total_share)
    level = (budget - F.coalesce(F.sum(stop).over(before), F.lit(0.0))) / (
        F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    )
    return (
        weighted.withColumn("_level", level)
        .withColumn(
            "_level", F.max(F.when(F.col("_level") <= F.col("_stop"), F.col("_level"))).over(everything)
        )
        .select(
            "source",
            "source_size",
            F.least(stop, F.coalesce(F.col("_level") * F.col("_w"), stop)).alias("target"),
        )
    )


def mixing_plan(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """One row per source: source, source_size, target, epochs, cutoff.

    A document is taken ``epochs`` times, and once more if its key is at most
    ``cutoff``.  The document at the edge of the budget is taken when more than
    half of it fits.
    """
    drawn = stored(with_draws(docs, seed).select("source", "_size", "_key"), "mix-sizes")
    has_words = F.col("_size") > 0
    sizes = drawn.groupBy("source").agg(
        F.sum("_size").alias("source_size"),
        F.count_if(has_words).alias("_docs"),
        F.avg(F.when(has_words, F.col("_key"))).alias("_mean"),
    )
    plan = (
        source_targets(sizes.select("source", "source_size"), **shares)
        .withColumn("epochs", F.floor(F.try_divide("target", "source_size") + F.lit(1e-12)))
        .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
        .drop("source_size")
        .join(sizes, F.col("_source").eqNullSafe(F.col("source")))
        .drop("_source")
    )
    plan = broadcast_if_small(stored(plan, "mix-targets"), MAX_BROADCAST_SOURCES)
    # Buckets of about equal size: the keys of a source are near exponential.
    share = F.lit(1.0) - F.exp(-F.col("_key") / F.col("_mean"))
    n_buckets = F.floor(F.col("_docs") / ROWS_PER_BUCKET) + 1
    placed = (
        drawn.where(has_words)
        .withColumnRenamed("source", "_source")
        .join(plan, F.col("_source").eqNullSafe(F.col("source")))
        .select("source", "_rest", "_size", "_key", F.floor(share * n_buckets).alias("_bucket"))
    )
    starts = (
        placed.groupBy("source", "_bucket")
        .agg(F.sum("_size").alias("_sum"))
        .select(
            F.col("source").alias("_source"),
            F.col("_bucket").alias("_b"),
            (
                F.sum("_sum").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_sum")
            ).alias("_before"),
        )
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_key")
    cutoffs = (
        placed.withColumn("_upto", F.sum("_size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .where(F.col("_before") + F.col("_upto") - F.col("_size") / 2 <= F.col("_rest"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max("_key").alias("cutoff"))
    )
    return plan.join(cutoffs, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "cutoff"
    )


def mix(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken added.

    ``copies`` says how often the mix takes the document and ``taken`` how many
    words that makes.  A text without words has size 0 and is taken 0 times; a
    source without words has the target 0.  A NULL source is a source of its
    own.  Repeated rows are taken or left together.  Other columns pass through.
    """
    name = unused(docs, "source")
    docs = docs.drop("source_size", "target", "epochs", "cutoff", "size", "copies", "taken")
    plan = stored(mixing_plan(docs, seed, **shares), "mix-plan").withColumnRenamed("source", name)
    copies = F.col("epochs") + F.coalesce((F.col("_key") <= F.col("cutoff")).cast("long"), F.lit(0))
    return (
        with_draws(docs, seed)
        .join(broadcast_if_small(plan, MAX_BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col(name)), "left")
        .withColumns(
            {
                "size": F.col("_size"),
                "copies": F.when(F.col("_size") > 0, copies).otherwise(0).cast("long"),
            }
        )
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop(name, "_size", "_key", "epochs", "cutoff")
    )
