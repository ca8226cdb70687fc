"""Delete repeated runs of lines, found in a suffix array over line ids.

The corpus is one long sequence of line ids, cut at the documents.  Its suffix
array is built by prefix doubling: suffixes ranked by their first 2^k lines are
ranked by their first 2^(k+1) by sorting pairs of ranks.  Suffixes that share
their first L lines stand together, in one interval of longest common prefix
L or more; such an interval is a run of L lines that occurs repeatedly.

What counts is the words in a run, so each suffix asks for the shortest prefix
that has ``min_words`` of them, and each line for the shortest run that ends with
it.  Every later member of such an interval is a later copy.  A line of a repeated
run either has enough words after it, or belongs to the shortest run at the end,
so the union of later copies is each repeated run at its full length.
A run of fewer lines than ``min_words`` decides, so few doublings are needed.

Only lines that occur twice take part, and equal pairs are combined before they
are shuffled, so a line that makes up a third of the corpus is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import SPACES, n_words, stored, unused

MIN_WORDS = 25


def document_key() -> Column:
    """Names a row by its id and text; rows that repeat both are one document."""
    return F.xxhash64("doc_id", "text")


def text_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: doc, doc_id, at (number of the line), line id, words."""
    lines = F.filter(
        F.transform(
            F.split("text", "\n"),
            lambda x, i: F.struct(
                i.alias("at"), F.trim(F.regexp_replace(x, SPACES, " ")).alias("line")
            ),
        ),
        lambda x: x["line"] != "",
    )
    return (
        docs.select("doc_id", document_key().alias("doc"), F.posexplode(lines).alias("nth", "_x"))
        .select("doc", "doc_id", "nth", "_x.at", F.xxhash64("_x.line").alias("line"), n_words(F.col("_x.line")).alias("words"))
    )


def repeated_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur twice or more, with the start of a suffix at each.

    ``stretch`` numbers the gapless stretches of such lines in a document and
    ``need`` is how many lines a suffix takes to reach ``min_words`` words; it
    is NULL where the stretch ends before.  ``back`` is how many the run takes
    that ends with the line; it is NULL also where ``need`` of the run's
    first line asks for the same run.
    """
    lines = text_lines(docs)
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    in_doc = Window.partitionBy("doc").orderBy("nth")
    ahead = Window.partitionBy("doc", "stretch").orderBy("nth")
    upto = F.sum("words").over(ahead)
    # The words before each following line; a line has a word at least, so
    # `min_words` lines always suffice.
    sums = F.collect_list("_upto").over(ahead.rowsBetween(0, min_words - 1))
    # The words before each line up to this one, the nearest first.
    starts = F.reverse(F.collect_list("_before").over(ahead.rowsBetween(1 - min_words, 0)))
    back = F.array_position(F.transform("_starts", lambda s: F.col("_upto") - s >= min_words), True).cast("int")
    # Where the run falls short without its last line, its first line asks for it already.
    more = F.col("_before") - F.get("_starts", F.col("_back") - 1) >= min_words
    return (
        lines.join(often, "line")
        .dropDuplicates(["doc", "nth"])
        .withColumn("stretch", F.col("nth") - F.row_number().over(in_doc))
        .withColumn("_upto", upto)
        .withColumn("_before", F.col("_upto") - F.col("words"))
        .withColumn("_sums", sums)
        .withColumn("_starts", starts)
        .withColumn("_back", back)
        .withColumn(
            "need",
            F.array_position(
                F.transform("_sums", lambda s: s - F.col("_upto") + F.col("words") >= min_words), True
            ),
        )
        .select(
            "doc", "doc_id", "nth", "at", "stretch", "line",
            F.expr("nullif(need, 0)").cast("int").alias("need"), F.when(more, F.col("_back")).alias("back"),
        )
    )


def _doubled(suffixes: DataFrame, k: int) -> DataFrame:
    """Add ``rank{k}``, the order of the suffixes by their first 2^k lines.

    NULL where the stretch ends before, or where no other suffix has the same
    2^k lines.  Ranks have gaps, but follow the order of the lines.
    """
    following = F.lead(f"rank{k - 1}", 1 << (k - 1)).over(
        Window.partitionBy("doc", "stretch").orderBy("nth")
    )
    pairs = suffixes.withColumn("_next", following)
    ranks = (
        pairs.where(f"rank{k - 1} IS NOT NULL AND _next IS NOT NULL")
        .groupBy(F.col(f"rank{k - 1}").alias("_a"), F.col("_next").alias("_b"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .orderBy("_a", "_b")
        .select("_a", "_b", F.monotonically_increasing_id().alias(f"rank{k}"))
    )
    matches = (F.col(f"rank{k - 1}") == F.col("_a")) & (F.col("_next") == F.col("_b"))
    return stored(pairs.join(stored(ranks, "ranks"), matches, "left").drop("_a", "_b", "_next"), "suffixes")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, nth, at) of every line that belongs to a later copy of a repeated run.

    The first copy is the one in the document with the smallest doc_id (NULL
    last), and there the first.
    """
    suffixes = stored(repeated_stretches(docs, min_words), "suffixes")
    longest = suffixes.agg(F.max(F.greatest("need", "back"))).first()[0] or 0
    suffixes = suffixes.withColumnRenamed("line", "rank0")
    top = 0
    while 2 << top <= longest:
        top += 1
        suffixes = _doubled(suffixes, top)
    # A run of n lines is two blocks of 2^k lines that may overlap.
    in_stretch = Window.partitionBy("doc", "stretch").orderBy("nth")
    ranks = F.array(*[F.col(f"rank{k}") for k in range(top + 1)])
    lines_away = max(longest - 1, 0)
    around = F.collect_list("_ranks").over(in_stretch.rowsBetween(-lines_away, lines_away))
    here = F.least(F.row_number().over(in_stretch) - 1, F.lit(lines_away))

    def run(lines: Column, before: Column) -> Column:
        """The run of so many lines that starts so many lines before this one."""
        level = F.floor(F.log2(lines)).cast("int")
        start = F.col("_here") - before
        rank = lambda at: F.get(F.get("_around", at.cast("int")), level)
        return F.struct(
            (F.col("nth") - before).cast("int").alias("nth"), lines.alias("need"), rank(start).alias("_first"),
            rank(start + lines - F.pow(F.lit(2), level)).alias("_second"),
        )

    place = F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "doc", "nth").alias("_place")
    interval = ["need", "_first", "_second"]
    runs = (
        suffixes.withColumn("_ranks", ranks)
        .withColumn("_around", around)
        .withColumn("_here", here)
        .where("need IS NOT NULL OR back IS NOT NULL")
        .select("doc", "doc_id", F.inline(F.array(run(F.col("need"), F.lit(0)), run(F.col("back"), F.col("back") - 1))))
        .where("_first IS NOT NULL AND _second IS NOT NULL")
        .select("doc", "nth", *interval, place)
    )
    firsts = runs.groupBy(*interval).agg(F.min("_place").alias("_earliest"), F.count(F.lit(1)).alias("_n"))
    copies = runs.join(firsts.where("_n > 1"), interval).where("_place > _earliest")
    covered = copies.select("doc", F.explode(F.sequence("nth", F.col("nth") + F.col("need") - 1)).alias("nth"))
    return covered.distinct().join(suffixes.select("doc", "nth", "at"), ["doc", "nth"])


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``.

    ``n_deleted`` counts the lines cut; blank lines inside a run go with it.  Runs have ``min_words`` words or more;
    lines are equal if they are after white space is trimmed and squeezed.
    A text that is a later copy as a
    whole becomes empty; a NULL text stays NULL.  Other columns pass through.
    """
    in_doc = Window.partitionBy("doc").orderBy("nth")
    doc, cuts, n = (unused(docs, x) for x in ("doc", "cuts", "n"))
    ranges = (
        later_copies(docs, min_words)
        .withColumn("_run", F.col("nth") - F.row_number().over(in_doc))
        .groupBy("doc", "_run")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("doc").alias(doc))
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(cuts), F.sum("n").alias(n))
    )
    lines = F.split("text", "\n")
    # The lines between each cut and the one before it, and those after the last.
    after = lambda i: F.when(i == 0, 0).otherwise(F.get(cuts, i - 1)["last"] + 1)
    until = lambda i: F.coalesce(F.get(cuts, i)["first"], F.size(lines))
    left = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(cuts)), lambda i: F.slice(lines, after(i) + 1, until(i) - after(i))
        )
    )
    return (
        docs.drop("n_deleted")
        .join(ranges, document_key() == F.col(doc), "left")
        .withColumns(
            {
                "text": F.when(F.col(cuts).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
                "n_deleted": F.coalesce(n, F.lit(0)).cast("long"),
            }
        )
        .drop(doc, cuts, n)
    )
