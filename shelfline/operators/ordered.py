"""Operations over one global order, without a single-partition window.

The dump is a sequence of lines ordered by ``line_id``.  Two questions need
that global order: "which record does this line belong to" (the latest
``Id:`` line at or before it) and "what is this row's position among all rows"
(product and review ids).  A window with no ``partitionBy`` would answer both
by pulling every row into one task.  Instead the order key is cut into
fixed-width ranges ("buckets"):

1. each bucket is handled by an ordinary partitioned window, so a task holds
   at most ``bucket_width`` consecutive keys, whatever the data's skew;
2. a per-bucket summary (a count or the last value) is aggregated with
   partial aggregation, one row per bucket;
3. a running total or carry over that small bucket table links each bucket to
   the ones before it, and is joined back on the bucket number.

The bucket table has one row per ``bucket_width`` keys, a small fraction of the
data; Spark broadcasts it at
run time (adaptive execution) when its measured size allows, and otherwise
shuffles it with the data it is joined to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
# Bounds of a chosen bucket width.  Buckets are dealt to tasks by hash, so the
# widest is a fraction of LINES_PER_PARTITION: a task that draws twice as many
# buckets as the others still holds a bounded number of lines.
MIN_BUCKET_WIDTH = 1 << 10
MAX_BUCKET_WIDTH = 1 << 15
BUCKETS_PER_CORE = 4


# Lines one shuffle partition of the bucketed data should hold on average.
LINES_PER_PARTITION = 1 << 18


def choose_bucket_layout(df: DataFrame, order_col: str) -> tuple[int, int]:
    """Bucket width and shuffle partition count for ``df`` ordered by ``order_col``.

    The width gives every core a few buckets of the key span, within
    [MIN_BUCKET_WIDTH, MAX_BUCKET_WIDTH].  The partition count gives about
    LINES_PER_PARTITION rows per task (at least one task per core) but never
    more partitions than buckets, so tasks stay bounded whatever the
    session's default shuffle partition count is.  One small aggregate
    (minimum, maximum and count of the key) is read.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if lo is None:
        return MIN_BUCKET_WIDTH, cores
    width = -(-(hi - lo + 1) // (cores * BUCKETS_PER_CORE))
    width = int(min(MAX_BUCKET_WIDTH, max(MIN_BUCKET_WIDTH, width)))
    buckets = hi // width - lo // width + 1
    partitions = min(buckets, max(cores, -(-n // LINES_PER_PARTITION)))
    return width, int(partitions)


def choose_bucket_width(df: DataFrame, order_col: str) -> int:
    """The bucket width of ``choose_bucket_layout``."""
    return choose_bucket_layout(df, order_col)[0]


def bucket_of(order_col: str, width: int) -> Column:
    """The bucket number of a key: ``key div width`` (-1 for a NULL key).

    The expression is never NULL, so joins on it infer no extra filter and
    every use of the same bucketed input plans the same shuffle, which
    adaptive execution then runs once and reuses.
    """
    return F.coalesce(F.floor(F.col(order_col) / F.lit(width)).cast("long"), F.lit(-1).cast("long"))



def fill_forward(
    df: DataFrame,
    order_col: str,
    value: Column,
    out_col: str,
    *,
    inclusive: bool = True,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the latest non-NULL ``value`` in ``order_col`` order.

    With ``inclusive`` the row itself counts; otherwise only rows strictly
    before it.  ``order_col`` must be a unique integral key.  NULL when no
    earlier row has a value.
    """
    tmp = df.withColumn("_ff_b", bucket_of(order_col, bucket_width)).withColumn(
        "_ff_v", value
    )
    tails = tmp.groupBy("_ff_b").agg(
        F.max_by(
            "_ff_v", F.when(F.col("_ff_v").isNotNull(), F.col(order_col))
        ).alias("_ff_t")
    )
    carry = tails.select(
        "_ff_b",
        F.last("_ff_t", ignorenulls=True)
        .over(
            Window.orderBy("_ff_b").rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_ff_c"),
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_ff_b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, end
    )
    return (
        tmp.join(carry, "_ff_b")
        .withColumn(
            out_col,
            F.coalesce(F.last("_ff_v", ignorenulls=True).over(within), F.col("_ff_c")),
        )
        .drop("_ff_b", "_ff_v", "_ff_c")
    )


def number_rows(
    df: DataFrame,
    order_col: str,
    out_col: str,
    *,
    start: Column | int = 1,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out_col``: ``start`` + the row's 0-based position in ``order_col`` order.

    ``order_col`` must be a unique integral key; the numbering is consecutive
    and independent of how the input is split.
    """
    tmp = df.withColumn("_nr_b", bucket_of(order_col, bucket_width))
    offsets = (
        tmp.groupBy("_nr_b")
        .agg(F.count(F.lit(1)).alias("_nr_n"))
        .select(
            "_nr_b",
            F.coalesce(
                F.sum("_nr_n").over(
                    Window.orderBy("_nr_b").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_nr_off"),
        )
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = Window.partitionBy("_nr_b").orderBy(order_col)
    return (
        tmp.join(offsets, "_nr_b")
        .withColumn(
            out_col,
            (start_col + F.col("_nr_off") + F.row_number().over(within) - 1).cast(
                "long"
            ),
        )
        .drop("_nr_b", "_nr_off")
    )
