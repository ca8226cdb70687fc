"""End-to-end pipelines: full load, incremental merge and report export.

A load parses the dump once (the labelled lines are persisted because five
tables are built from them), refuses a dump with load-aborting records,
stages the five tables in a fresh version folder, checks every catalog
constraint on what was staged, and only then commits the version.  A failure
at any point leaves the previous catalog current and removes the staged
folder, so readers never see a partial load.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import catalog_checks, reports
from shelfline.plans.diagnostics import find_bad_records
from shelfline.plans.ingest import ParsedDump, kept_asins, similar_mentions
from shelfline.plans.integrity import check_integrity, row_counts
from shelfline.plans.normalize import (
    build_catalog,
    category_edges,
    dedupe_categories,
    dedupe_products,
    flatten_reviews,
    link_product_categories,
)
from shelfline.schema import CATALOG_TABLES
from shelfline.sources import catalog_store as store
from shelfline.sources.dump import LATIN1


class LoadRejected(RuntimeError):
    """The dump breaks a load rule or the built catalog breaks a constraint."""


def reject_bad_records(dump: ParsedDump) -> None:
    bad = find_bad_records(dump).limit(20).collect()
    if bad:
        sample = ", ".join(f"{r.record_line_id}:{r.rule}" for r in bad)
        raise LoadRejected(f"dump has records that abort the load: {sample}")


def _reject_violations(tables: dict[str, DataFrame], within: dict[str, DataFrame] | None = None) -> None:
    broken = check_integrity(tables, within).where(F.col("n_violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.n_violations}" for r in broken)
        raise LoadRejected(f"catalog constraints violated: {detail}")


def _stage_checked(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, source: str | None, **notes: object
) -> dict[str, DataFrame]:
    version = store.stage_catalog(tables, root)
    try:
        staged = store.open_version(spark, root, version)
        _reject_violations(staged)
    except Exception:
        store.discard_version(spark, root, version)
        raise
    store.commit_catalog(spark, root, version, source, **notes)
    return staged


def replace_catalog(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, **notes: object
) -> dict[str, DataFrame]:
    """Write, check and commit five new tables; ``notes`` are kept with the commit."""
    return _stage_checked(spark, tables, root, None, **notes)


def load_catalog(
    meta_lines: DataFrame,
    root: str,
    *,
    encoding: str = LATIN1,
    chain_paths: bool = True,
) -> DataFrame:
    """Full refresh: parse the dump, build, check and commit the five tables.

    Returns table_name, n_rows for the five tables plus 'records', the number
    of kept records.  Raises ``LoadRejected`` (with nothing committed) on a
    bad record or a constraint violation.
    """
    spark = meta_lines.sparkSession
    dump = ParsedDump(meta_lines, encoding).persist()
    try:
        reject_bad_records(dump)
        n_records = dump.kept.count()
        staged = replace_catalog(spark, build_catalog(dump, chain_paths=chain_paths), root)
    finally:
        dump.unpersist()
    counts = row_counts(staged, CATALOG_TABLES)
    records = spark.range(1).select(
        F.lit("records").alias("table_name"), F.lit(n_records).cast("long").alias("n_rows")
    )
    return counts.unionByName(records)


def dump_token(meta_lines: DataFrame) -> str:
    """Identity of a dump: its line count, id range and a content checksum."""
    row = meta_lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_id").alias("lo"),
        F.max("line_id").alias("hi"),
        F.bit_xor(F.xxhash64("line_id", "file_name", "line")).alias("h"),
    ).first()
    text = f"{row.n}:{row.lo}:{row.hi}:{row.h}"
    return hashlib.sha256(text.encode()).hexdigest()


def commit_change(
    spark: SparkSession,
    root: str,
    base: dict,
    added: dict[str, DataFrame],
    given_up: dict[str, list[str]] | None = None,
    source: str | None = None,
    *,
    check: bool = True,
    **notes: object,
) -> dict[str, DataFrame]:
    """Change the catalog of commit ``base`` and return its new tables.

    Only the rows ``added`` to each table are written; ``given_up`` names the
    stored files that a table leaves out from now on.  With ``check``, rows that
    break a constraint stop the change.  Any failure, also that another commit
    came first, leaves the catalog as it was.
    """
    version = store.stage_tables(added, root)
    try:
        parts, given_up = store.table_parts(base), given_up or {}
        new = {n: f"{store.VERSIONS}/{version}/{n}" for n in added}
        if check:
            rows = {n: store.open_parts(spark, root, n, store.Parts((path,))) for n, path in new.items()}
        for n, path in new.items():
            without = (*parts[n].without, *given_up.get(n, []))
            parts[n] = store.Parts((*parts[n].folders, path), without)
        changed = {n: store.open_parts(spark, root, n, p) for n, p in parts.items()}
        if check:
            _reject_violations(rows, changed)
        store.commit_catalog(spark, root, version, source, tables=parts, after=base, **notes)
    except Exception:
        store.discard_version(spark, root, version)
        raise
    return changed


def rows_to_add(
    dump: ParsedDump,
    cat: dict[str, DataFrame],
    first_product_id: int,
    first_review_id: int,
    mentions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """What a dump adds to a catalog whose rows all stay, by table.

    New ASINs, new category ids, every review, and the links and edges that the
    catalog lacks.  Edges come from ``mentions`` (asin, similar_asin; the dump's by
    default) where the target is a product of either.
    """
    known = cat["products"].select("asin")
    targets = known.union(kept_asins(dump.kept)).withColumnRenamed("asin", "similar_asin")
    products = dedupe_products(dump, start=first_product_id).join(known, "asin", "left_anti")
    mentions = similar_mentions(dump.kept) if mentions is None else mentions
    return {
        "products": products.select(*cat["products"].columns),
        "reviews": flatten_reviews(dump, start=first_review_id),
        "categories": dedupe_categories(category_edges(dump)).join(
            cat["categories"].select("category_id"), "category_id", "left_anti"
        ),
        "product_categories": link_product_categories(dump).join(
            cat["product_categories"], ["asin", "category_id"], "left_anti"
        ),
        "product_similar": mentions.distinct()
        .join(targets, "similar_asin", "left_semi")
        .join(cat["product_similar"], ["asin", "similar_asin"], "left_anti"),
    }


def merge_dump(meta_lines: DataFrame, root: str, *, encoding: str = LATIN1) -> DataFrame:
    """Insert a new dump into the committed catalog under ``root``.

    Existing rows never change and are not written again.  New product and review
    ids continue after the catalog's largest; every kept record uses a number even
    when its ASIN is already present.  New ASINs, new category ids, every dump
    review, and the links and edges that the catalog lacks (edges whose target is
    a merged product) are added.  The commit lists the dumps merged so far, so
    rerunning a merge that already committed changes nothing, also after later
    merges.  Returns the merged products.
    """
    spark = meta_lines.sparkSession
    columns = ["product_id", "asin", "title", "group_name", "salesrank"]
    base = store.latest_commit(spark, root)
    cat = store.read_catalog(spark, root) if base is None else store.open_commit(spark, root, base)
    token = dump_token(meta_lines)
    if token in base.get("sources", []):
        return cat["products"].select(*columns)
    dump = ParsedDump(meta_lines, encoding).persist()
    try:
        reject_bad_records(dump)
        last_product = cat["products"].agg(F.max("product_id")).first()[0] or 0
        last_review = cat["reviews"].agg(F.max("review_id")).first()[0] or 0
        added = rows_to_add(dump, cat, last_product + 1, last_review + 1)
        merged = commit_change(spark, root, base, added, source=token)
    finally:
        dump.unpersist()
    return merged["products"].select(*columns)


def compact_catalog(spark: SparkSession, root: str) -> None:
    """Write the tables that changes have spread over several folders into one each."""
    base = store.latest_commit(spark, root)
    cat = store.read_catalog(spark, root) if base is None else store.open_commit(spark, root, base)
    parts = store.table_parts(base)
    spread = {n: cat[n] for n, p in parts.items() if len(p.folders) > 1 or p.without}
    if not spread:
        return
    version = store.stage_tables(spread, root)
    parts |= {n: store.Parts((f"{store.VERSIONS}/{version}/{n}",)) for n in spread}
    notes = {k: base[k] for k in ("refreshed",) if k in base}
    try:
        store.commit_catalog(spark, root, version, tables=parts, after=base, merged=base.get("sources", []), **notes)
    except Exception:
        store.discard_version(spark, root, version)
        raise


def busiest_product(reviews: DataFrame) -> str | None:
    """The ASIN with the most review rows (ties: the smallest ASIN)."""
    row = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("asin").asc())
        .select("asin")
        .first()
    )
    return None if row is None else row.asin


def report_frames(cat: dict[str, DataFrame], asin: str | None) -> dict[str, DataFrame]:
    """The seven reports, the first three for one product."""
    return {
        "result_query1": reports.extreme_reviews(cat["reviews"], asin=asin),
        "result_query2": reports.better_selling_similar(
            cat["products"], cat["product_similar"], asin=asin
        ),
        "result_query3": reports.rating_evolution(cat["reviews"], asin=asin),
        "result_query4": reports.top_sellers_by_group(cat["products"]),
        "result_query5": reports.most_helpful_products(cat["reviews"], cat["products"]),
        "result_query6": reports.most_helpful_categories(
            cat["reviews"], cat["product_categories"], cat["categories"]
        ),
        "result_query7": reports.top_reviewers_by_group(cat["reviews"], cat["products"]),
    }


# Row order of each exported report; a minus sign means largest first.
REPORT_ORDER = {
    "result_query1": ["-side", "pos"],
    "result_query2": ["salesrank", "similar_asin"],
    "result_query3": ["review_date", "rating"],
    "result_query4": ["group_name", "salesrank", "asin"],
    "result_query5": ["-avg_helpfulness", "asin"],
    "result_query6": ["-avg_helpful", "category_id"],
    "result_query7": ["group_name", "-n_reviews", "customer_id"],
}


def in_report_order(name: str, df: DataFrame) -> DataFrame:
    """A small report as one sorted partition; the work before it stays parallel."""
    order = [
        F.desc(c[1:]) if c.startswith("-") else F.asc(c)
        for c in REPORT_ORDER[name]
        if c.lstrip("-") in df.columns
    ]
    return df.repartition(1).sortWithinPartitions(*order)


def run_reports(cat: dict[str, DataFrame], out_root: str, asin: str | None = None) -> DataFrame:
    """Export the seven reports as CSV folders ``result_query1`` .. ``result_query7``.

    ``asin`` defaults to the product with the most review rows; without any
    reviews the three reports on one product are empty.  Reports run sorted and
    in order and the first failure stops the run.  Returns report, n_rows
    (data rows written, counted from the written files).
    """
    spark = cat["reviews"].sparkSession
    if asin is None:
        asin = busiest_product(cat["reviews"])
    frames = report_frames(cat, asin or "")
    if asin is None:  # no reviews, so no product to report on
        for name in ("result_query1", "result_query2", "result_query3"):
            frames[name] = frames[name].where(F.lit(False))
    written = []
    for name, df in frames.items():
        path = f"{out_root.rstrip('/')}/{name}"
        store.export_csv(in_report_order(name, df), path)
        n = store.read_csv_strings(spark, path, df.columns).count()
        written.append((name, n))
    return spark.createDataFrame(written, "report string, n_rows bigint")


def catalog_measures(cat: dict[str, DataFrame]) -> DataFrame:
    """The four product measures recomputed from a catalog."""
    return catalog_checks.catalog_product_measures(
        cat["products"], cat["product_categories"], cat["reviews"]
    )


def load_catalog_from_text(
    spark: SparkSession, dump_path: str, root: str, *, encoding: str = LATIN1
) -> DataFrame:
    """Full refresh from raw dump text files (plain or gzip) instead of a line table."""
    from shelfline.sources.dump import read_dump_files

    return load_catalog(read_dump_files(spark, dump_path), root, encoding=encoding)
