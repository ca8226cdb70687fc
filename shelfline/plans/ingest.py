"""Ingest: from dump lines to typed records, reviews, category paths and links.

Everything here works on the labelled lines of ``sources.dump``:

- one ``groupBy(record_line_id)`` turns a record's lines into its attributes
  and counters (``record_summary``); partial aggregation collapses a record's
  lines before the shuffle, because consecutive lines share a task;
- review lines learn their record's ASIN from a window over (line bucket,
  record) on the partitioning the record assignment already has
  (``with_record_keys``), so they are never shuffled by record;
- path and similar-list lines are expanded line by line and joined to the
  kept records; no record is ever held as one array except where a nested
  output is asked for (``nested_records``).

Label rules: when a label repeats in a record its last line wins; a missing
label gives NULL.  Sales rank is an integer only when it is all ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import (
    CATEGORY_NODE_PATTERN,
    after_first_colon,
    parse_digits,
    parse_int,
    strip_ws,
    token,
)
from shelfline.operators.ordered import bucket_of, choose_bucket_layout, number_rows
from shelfline.session import remove_folder, scratch_path
from shelfline.sources import dump as d

REVIEW_STRUCT = (
    "struct<review_date:date,customer_id:string,rating:int,votes:int,helpful:int>"
)
NODE_STRUCT = "struct<id:int,name:string>"


def _is(kind: str) -> Column:
    return F.col("kind") == kind


def _last_of(kind: str, value: Column) -> Column:
    """Value of the record's last line of ``kind`` (NULL without such a line)."""
    return F.max_by(F.when(_is(kind), value), F.when(_is(kind), F.col("line_id")))


def _tokens() -> Column:
    return F.col("toks")


def review_fields() -> list[Column]:
    """Typed fields of a review line: tokens 0, 2, 4, 6 and 8."""
    toks = _tokens()
    parsed = F.try_to_date(token(toks, 0), "yyyy-M-d")
    return [
        F.when(F.year(parsed) >= 1, parsed).alias("review_date"),
        token(toks, 2).alias("customer_id"),
        parse_int(token(toks, 4)).alias("rating"),
        parse_int(token(toks, 6)).alias("votes"),
        parse_int(token(toks, 8)).alias("helpful"),
    ]


def record_summary(lines: DataFrame) -> DataFrame:
    """One row per record (discontinued ones included) with its attributes.

    Columns: record_line_id, file_name, source_id, discontinued, asin, title,
    group_name, salesrank, similar, n_categories, n_reviews, n_low_ratings,
    avg_rating, has_title, has_group.
    """
    tokens, after_colon = _tokens(), F.array(after_first_colon(F.col("text")))
    # Lines are sorted by record here, so each keeps only what is read from it.
    values = (
        F.when(_is(d.KIND_ID) | _is(d.KIND_ASIN), F.slice(tokens, 2, 1))
        .when(_is(d.KIND_TITLE) | _is(d.KIND_GROUP) | _is(d.KIND_SALESRANK), after_colon)
        .when(_is(d.KIND_SIMILAR), F.slice(tokens, 3, F.size(tokens)))
    )
    rating = F.when(_is(d.KIND_REVIEW), parse_int(token(tokens, 4)))
    slim = lines.select(
        "record_line_id", "line_id", "file_name", "kind", values.alias("values"), rating.alias("rating")
    )
    value = F.get("values", F.lit(0))
    return slim.groupBy("record_line_id").agg(
        F.max("file_name").alias("file_name"),
        _last_of(d.KIND_ID, value).alias("source_id"),
        F.max(_is(d.KIND_DISCONTINUED)).alias("discontinued"),
        _last_of(d.KIND_ASIN, value).alias("asin"),
        _last_of(d.KIND_TITLE, value).alias("title"),
        _last_of(d.KIND_GROUP, value).alias("group_name"),
        _last_of(d.KIND_SALESRANK, parse_digits(value)).alias("salesrank"),
        F.coalesce(
            _last_of(d.KIND_SIMILAR, F.col("values")), F.array().cast("array<string>")
        ).alias("similar"),
        F.count_if(_is(d.KIND_PATH)).cast("int").alias("n_categories"),
        F.count_if(_is(d.KIND_REVIEW)).cast("int").alias("n_reviews"),
        F.count_if(F.col("rating") <= 2).cast("int").alias("n_low_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.max(_is(d.KIND_TITLE)).alias("has_title"),
        F.max(_is(d.KIND_GROUP)).alias("has_group"),
    )


def kept_records(summary: DataFrame) -> DataFrame:
    """Records that are not marked as discontinued."""
    return summary.where(~F.col("discontinued"))


def read_records(lines: DataFrame) -> DataFrame:
    """Every record with all of its stripped lines in order (blank lines kept).

    Columns: record_line_id, file_name, source_id, lines.  The lines of one
    record are gathered into one array, so this is meant for inspection and
    export of records, not as an input to the other jobs.
    """
    return lines.groupBy("record_line_id").agg(
        F.max("file_name").alias("file_name"),
        _last_of(d.KIND_ID, token(_tokens(), 1)).alias("source_id"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("line_id", "text"))),
            lambda x: x["text"],
        ).alias("lines"),
    )


def with_record_keys(lines: DataFrame, bucket_width: int) -> DataFrame:
    """Add each line's record ``asin`` and ``discontinued`` flag, without a shuffle.

    The labelled lines are already hash-partitioned by ``line_id`` bucket, and
    a record's lines are consecutive, so a window over (bucket, record) sees
    the whole record except when the record crosses a bucket boundary.  At
    most one record crosses each boundary, so those records (bounded by the
    number of buckets) are completed from per-(bucket, record) partials and
    broadcast back.
    """
    is_asin = _is(d.KIND_ASIN)
    asin_value = F.when(is_asin, token(_tokens(), 1))
    asin_order = F.when(is_asin, F.col("line_id"))
    disc = _is(d.KIND_DISCONTINUED)
    tmp = lines.withColumn("_kb", bucket_of("line_id", bucket_width))
    part = Window.partitionBy("_kb", "record_line_id")
    partial = (
        tmp.withColumn("_pa", F.max_by(asin_value, asin_order).over(part))
        .withColumn("_pd", F.max(disc).over(part))
    )
    pieces = tmp.groupBy("_kb", "record_line_id").agg(
        F.max_by(asin_value, asin_order).alias("_a"),
        F.max(asin_order).alias("_o"),
        F.max(disc).alias("_d"),
    )
    crossing = (
        pieces.groupBy("record_line_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max_by("_a", "_o").alias("_ca"),
            F.max("_d").alias("_cd"),
        )
        .where(F.col("_n") > 1)
        .select("record_line_id", "_ca", "_cd", F.lit(True).alias("_crossing"))
    )
    crossed = F.col("_crossing").isNotNull()
    return (
        partial.join(F.broadcast(crossing), "record_line_id", "left")
        .withColumn("asin", F.when(crossed, F.col("_ca")).otherwise(F.col("_pa")))
        .withColumn(
            "discontinued", F.when(crossed, F.col("_cd")).otherwise(F.col("_pd"))
        )
        .drop("_kb", "_pa", "_pd", "_ca", "_cd", "_crossing")
    )


def review_lines(keyed_lines: DataFrame) -> DataFrame:
    """One row per review line of a kept record, repeats kept.

    Takes lines with their record keys (``with_record_keys``).  Columns:
    line_id, record_line_id, asin, review_date, customer_id, rating, votes,
    helpful.
    """
    return keyed_lines.where(_is(d.KIND_REVIEW) & ~F.col("discontinued")).select(
        "line_id", "record_line_id", "asin", *review_fields()
    )


def _path_nodes(text: Column) -> Column:
    """The valid (id, name) nodes of a category path line, in order."""
    segments = F.filter(
        F.transform(F.split(text, r"\|"), lambda s: strip_ws(s)), lambda s: s != ""
    )
    nodes = F.filter(segments, lambda s: s.rlike(CATEGORY_NODE_PATTERN))
    return F.transform(
        nodes,
        lambda s: F.struct(
            F.regexp_extract(s, CATEGORY_NODE_PATTERN, 2).try_cast("int").alias("id"),
            strip_ws(F.regexp_extract(s, CATEGORY_NODE_PATTERN, 1)).alias("name"),
        ),
    )


def path_lines(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per category path line of a kept record.

    Columns: line_id, record_line_id, asin, path_pos (1-based among the
    record's path lines, empty ones included), nodes (array of (id, name)),
    prev_last_id (last node of the latest earlier non-empty path line of the
    same record, or NULL).  Path lines are shuffled by record once: the join
    with the kept records and the per-record window share that partitioning.
    A record's path lines are few, so each window partition stays small.
    """
    raw = lines.where(_is(d.KIND_PATH)).select(
        "line_id", "record_line_id", _path_nodes(F.col("text")).alias("nodes")
    )
    in_record = Window.partitionBy("record_line_id").orderBy("line_id")
    last_id = F.when(F.size("nodes") > 0, F.element_at("nodes", -1)["id"])
    return raw.join(kept.select("record_line_id", "asin"), "record_line_id").select(
        "line_id",
        "record_line_id",
        "asin",
        F.row_number().over(in_record).cast("int").alias("path_pos"),
        "nodes",
        F.last(last_id, ignorenulls=True)
        .over(in_record.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prev_last_id"),
    )


def category_nodes(paths: DataFrame, *, chain_paths: bool = True) -> DataFrame:
    """One row per category node occurrence with its parent.

    A node's parent is the node before it in the same path.  The first node of
    a path gets, with ``chain_paths``, the last node of the record's previous
    non-empty path (how the catalog has always been loaded), or NULL without.
    Columns: record_line_id, asin, path_pos, node_pos, category_id, name,
    parent_id.
    """
    first_parent = F.col("prev_last_id") if chain_paths else F.lit(None).cast("int")
    with_parent = F.transform(
        "nodes",
        lambda x, i: F.struct(
            x["id"].alias("id"),
            x["name"].alias("name"),
            F.when(i == 0, first_parent)
            .otherwise(F.element_at("nodes", i)["id"])
            .alias("parent_id"),
        ),
    )
    return paths.select(
        "record_line_id",
        "asin",
        "path_pos",
        F.posexplode(with_parent).alias("pos", "node"),
    ).select(
        "record_line_id",
        "asin",
        "path_pos",
        (F.col("pos") + 1).cast("int").alias("node_pos"),
        F.col("node.id").alias("category_id"),
        F.col("node.name").alias("name"),
        F.col("node.parent_id").alias("parent_id"),
    )


def similar_mentions(kept: DataFrame) -> DataFrame:
    """One row per similar-list token of a kept record: asin, similar_asin."""
    return kept.select("asin", F.explode("similar").alias("similar_asin"))


def kept_asins(kept: DataFrame) -> DataFrame:
    """Distinct non-NULL ASINs of the kept records."""
    return kept.where(F.col("asin").isNotNull()).select("asin").distinct()


def nested_records(kept: DataFrame, reviews: DataFrame, paths: DataFrame) -> DataFrame:
    """One nested row per kept record: attributes, similar list, paths, reviews."""
    review_arrays = reviews.groupBy("record_line_id").agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "line_id",
                        F.struct(
                            "review_date", "customer_id", "rating", "votes", "helpful"
                        ).alias("r"),
                    )
                )
            ),
            lambda x: x["r"],
        ).alias("reviews")
    )
    path_arrays = paths.groupBy("record_line_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("path_pos", "nodes"))),
            lambda x: x["nodes"],
        ).alias("category_paths")
    )
    return (
        kept.join(path_arrays, "record_line_id", "left")
        .join(review_arrays, "record_line_id", "left")
        .select(
            "record_line_id",
            "source_id",
            "asin",
            "title",
            "group_name",
            "salesrank",
            "similar",
            F.coalesce(
                "category_paths", F.array().cast(f"array<array<{NODE_STRUCT}>>")
            ).alias("category_paths"),
            F.coalesce("reviews", F.array().cast(f"array<{REVIEW_STRUCT}>")).alias(
                "reviews"
            ),
        )
    )


class ParsedDump:
    """The dump's lines labelled and assigned to records, with derived parts.

    Building one is lazy apart from one small aggregate: without an explicit
    ``bucket_width`` the width of the ordered buckets and the partition count
    of their shuffle are chosen from the span and count of ``line_id`` and the
    cluster's parallelism.  ``persist()`` stores the
    labelled lines for jobs that read them several times (a full load reads
    them five times).
    """

    def __init__(
        self,
        meta_lines: DataFrame,
        encoding: str = d.LATIN1,
        *,
        bucket_width: int | None = None,
    ) -> None:
        partitions = None
        if bucket_width is None:
            bucket_width, partitions = choose_bucket_layout(meta_lines, "line_id")
        self.spark = meta_lines.sparkSession
        self.bucket_width = bucket_width
        self._stored: list[str] = []  # folders made by persist()
        self.lines = d.record_lines(
            meta_lines, encoding, bucket_width=bucket_width, partitions=partitions
        )
        self._summary: DataFrame | None = None
        self._keyed: DataFrame | None = None

    def persist(self) -> "ParsedDump":
        """Store the parsed lines, for jobs that read them several times.

        Lines with their record's keys, and the record summary, are written to the
        shared checkpoint folder once.  Nothing of the dump's size stays on the
        executors, and a lost one takes no parsed lines with it.
        """
        keyed = self._store(with_record_keys(self.lines, self.bucket_width), "record-lines")
        self.lines = self._keyed = keyed
        self._summary = self._store(self.summary, "records")
        return self

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(df.sparkSession, name)
        self._stored.append(path)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def unpersist(self) -> None:
        """Remove what ``persist`` stored."""
        for path in self._stored:
            remove_folder(self.spark, path)
        self._stored = []

    @property
    def summary(self) -> DataFrame:
        if self._summary is None:
            self._summary = record_summary(self.lines)
        return self._summary

    @property
    def kept(self) -> DataFrame:
        return kept_records(self.summary)

    def keyed_lines(self) -> DataFrame:
        """Record lines with their record's asin and discontinued flag."""
        if self._keyed is not None:
            return self._keyed
        return with_record_keys(self.lines, self.bucket_width)

    def reviews(self) -> DataFrame:
        return review_lines(self.keyed_lines())

    def paths(self) -> DataFrame:
        return path_lines(self.lines, self.kept)

    def nodes(self, *, chain_paths: bool = True) -> DataFrame:
        return category_nodes(self.paths(), chain_paths=chain_paths)

    def numbered_records(self, start: Column | int = 1) -> DataFrame:
        """Kept records with ``product_id``: their position in dump order."""
        return number_rows(
            self.kept,
            "record_line_id",
            "product_id",
            start=start,
            bucket_width=self.bucket_width,
        )

    def numbered_reviews(self, start: Column | int = 1) -> DataFrame:
        """Review lines with ``review_id``: their position in dump order."""
        return number_rows(
            self.reviews(),
            "line_id",
            "review_id",
            start=start,
            bucket_width=self.bucket_width,
        )
