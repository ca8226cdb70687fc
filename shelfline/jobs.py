"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and a folder that holds the tables as
``<name>.parquet`` (the raw dump as ``meta_lines``, or a catalog's five
tables) and returns the job's result as a lazy DataFrame.  They are thin:
they read the inputs and call the composable functions in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import approx, catalog_checks, integrity, pipeline
from shelfline.plans import diagnostics as diag
from shelfline.plans import ingest
from shelfline.plans import normalize as norm
from shelfline.plans import products as product_plans
from shelfline.plans import reports, together, trends
from shelfline.plans.ingest import ParsedDump
from shelfline.plans.refresh import refresh_catalog
from shelfline.schema import CATALOG_TABLES
from shelfline.session import scratch_path
from shelfline.sources import catalog_store as store
from shelfline.sources.dump import LATIN1
from shelfline.streaming import dump as stream_dump
from shelfline.streaming import maintained
from shelfline.streaming import reviews as stream_reviews

UTF8 = "UTF-8"


def table_path(root: str, name: str) -> str:
    """Where a folder of Parquet tables holds one of them."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def parse_dump(spark: SparkSession, root: str, encoding: str = LATIN1) -> ParsedDump:
    """The dump table ``meta_lines`` of ``root``, labelled and split into records."""
    return ParsedDump(read_table(spark, root, "meta_lines"), encoding)


# -- ingest -----------------------------------------------------------------


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the dump with its stripped lines, in dump order."""
    return ingest.read_records(parse_dump(spark, root).lines)


def drop_discontinued(spark: SparkSession, root: str) -> DataFrame:
    """Records that are not discontinued: record_line_id, asin."""
    return parse_dump(spark, root).kept.select("record_line_id", "asin")


def _attributes(dump: ParsedDump) -> DataFrame:
    return dump.kept.select(
        "record_line_id", "source_id", "asin", "title", "group_name", "salesrank"
    )


def extract_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Id, ASIN, title, group and sales rank of each kept record (Latin-1 text)."""
    return _attributes(parse_dump(spark, root))


def extract_attributes_utf8(spark: SparkSession, root: str) -> DataFrame:
    """As ``extract_attributes`` with the dump decoded as UTF-8."""
    return _attributes(parse_dump(spark, root, UTF8))


def extract_similar(spark: SparkSession, root: str) -> DataFrame:
    """The similar-product list of each kept record, as written."""
    return parse_dump(spark, root).kept.select("record_line_id", "asin", "similar")


def extract_category_paths(spark: SparkSession, root: str) -> DataFrame:
    """One row per category node of each path line of each kept record."""
    return (
        parse_dump(spark, root)
        .nodes()
        .select("record_line_id", "asin", "path_pos", "node_pos", "category_id", "name")
    )


def extract_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review line of the kept records, typed."""
    return parse_dump(spark, root).reviews()


def parse_nested_records(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per kept record: attributes, similar list, paths, reviews."""
    dump = parse_dump(spark, root)
    return ingest.nested_records(dump.kept, dump.reviews(), dump.paths())


def summarize_products(spark: SparkSession, root: str) -> DataFrame:
    """Per kept record: category paths, reviews, low ratings and mean rating."""
    return norm.summarize_products(parse_dump(spark, root))


def assign_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Kept records numbered from 1 in dump order."""
    return norm.assign_product_ids(parse_dump(spark, root))


# -- normalisation ----------------------------------------------------------


def dedupe_products(spark: SparkSession, root: str) -> DataFrame:
    """The products table built from the dump."""
    return norm.dedupe_products(parse_dump(spark, root))


def flatten_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews table built from the dump."""
    return norm.flatten_reviews(parse_dump(spark, root))


def category_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every category node occurrence with its parent, chained across paths."""
    return norm.category_edges(parse_dump(spark, root), chain_paths=True)


def category_edges_unchained(spark: SparkSession, root: str) -> DataFrame:
    """Every category node occurrence with its parent within its own path."""
    return norm.category_edges(parse_dump(spark, root), chain_paths=False)


def dedupe_categories(spark: SparkSession, root: str) -> DataFrame:
    """The categories table built from the dump."""
    return norm.dedupe_categories(norm.category_edges(parse_dump(spark, root)))


def link_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The product_categories table built from the dump."""
    return norm.link_product_categories(parse_dump(spark, root))


def link_similar_products(spark: SparkSession, root: str) -> DataFrame:
    """The product_similar table built from the dump."""
    return norm.link_similar_products(parse_dump(spark, root))


# -- dump diagnostics -------------------------------------------------------


def duplicate_asin_records(spark: SparkSession, root: str) -> DataFrame:
    """ASINs with more than one kept record."""
    return diag.duplicate_asin_records(parse_dump(spark, root))


def dangling_similar_edges(spark: SparkSession, root: str) -> DataFrame:
    """Similar-product references the load drops, with mention counts."""
    return diag.dangling_similar_edges(parse_dump(spark, root))


def category_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Category ids read with several names or parents."""
    return diag.category_conflicts(parse_dump(spark, root))


def find_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept records that break a load-aborting rule."""
    return diag.find_bad_records(parse_dump(spark, root))


# -- reports ----------------------------------------------------------------


def extreme_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every product's five highest- and five lowest-rated reviews."""
    return reports.extreme_reviews(read_table(spark, root, "reviews"))


def better_selling_similar(spark: SparkSession, root: str) -> DataFrame:
    """Similar products that sell better than their source product."""
    return reports.better_selling_similar(
        read_table(spark, root, "products"), read_table(spark, root, "product_similar")
    )


def rating_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Running mean rating over each product's distinct (date, rating) pairs."""
    return reports.rating_evolution(read_table(spark, root, "reviews"))


def rating_evolution_all_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Running mean rating over every review of each product."""
    return reports.rating_evolution_all_reviews(read_table(spark, root, "reviews"))


def top_sellers_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten best sellers of each product group."""
    return reports.top_sellers_by_group(read_table(spark, root, "products"))


def most_helpful_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest mean helpful share."""
    return reports.most_helpful_products(
        read_table(spark, root, "reviews"), read_table(spark, root, "products")
    )


def category_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """The ancestor closure of the category forest."""
    return reports.category_ancestors(read_table(spark, root, "categories"))


def product_category_closure(spark: SparkSession, root: str) -> DataFrame:
    """Product-category links expanded to all ancestors, counting routes."""
    return reports.product_category_closure(
        read_table(spark, root, "product_categories"),
        read_table(spark, root, "categories"),
    )


def positive_helpfulness(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the mean helpful count of its reviews rated above 3."""
    return reports.positive_helpfulness(read_table(spark, root, "reviews"))


def most_helpful_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest mean positive-review helpfulness."""
    return reports.most_helpful_categories(
        read_table(spark, root, "reviews"),
        read_table(spark, root, "product_categories"),
        read_table(spark, root, "categories"),
    )


def top_reviewers_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active reviewers of each product group."""
    return reports.top_reviewers_by_group(
        read_table(spark, root, "reviews"), read_table(spark, root, "products")
    )


# -- catalog checks and maintenance -----------------------------------------


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five catalog tables of a folder of Parquet tables."""
    return {name: read_table(spark, root, name) for name in CATALOG_TABLES}


def _output(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else scratch_path(spark, name)


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every catalog constraint."""
    return integrity.check_integrity(read_tables(spark, root))


def repeated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews stored more than once with identical content."""
    return catalog_checks.repeated_reviews(read_table(spark, root, "reviews"))


def catalog_product_measures(spark: SparkSession, root: str) -> DataFrame:
    """Links, reviews, low ratings and mean rating of every stored product."""
    return pipeline.catalog_measures(read_tables(spark, root))


def dump_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which ASINs of the dump are new, changed or the same as in the catalog."""
    return catalog_checks.dump_catalog_changes(
        parse_dump(spark, root), read_table(spark, root, "products")
    )


def delete_cascade_products(
    spark: SparkSession, root: str, out: str | None = None, group_name: str = "Software"
) -> DataFrame:
    """Delete every product of a group with its dependent rows; write the result.

    The catalog after the delete is committed under ``out`` (a fresh folder
    below the checkpoint root by default).  Returns each table's row count.
    """
    cat = read_tables(spark, root)
    doomed = cat["products"].where(F.col("group_name") == F.lit(group_name))
    after = integrity.delete_products_cascade(cat, doomed)
    target = _output(spark, out, "catalog-after-product-delete")
    store.write_catalog(after, target)
    return integrity.row_counts(store.read_catalog(spark, target), CATALOG_TABLES)


def delete_cascade_categories(
    spark: SparkSession, root: str, out: str | None = None, name: str = "Recordings"
) -> DataFrame:
    """Delete the root categories of a name with their subtrees and links; write the result.

    Only these two tables change: the new catalog refers to the other three
    where they are.  Returns the row counts of categories and product_categories.
    """
    changed = ["categories", "product_categories"]
    cat = {n: read_table(spark, root, n) for n in changed}
    roots = cat["categories"].where(
        (F.col("name") == F.lit(name)) & F.col("parent_id").isNull()
    )
    after = integrity.delete_categories_cascade(cat, roots)
    target = _output(spark, out, "catalog-after-category-delete")
    unchanged = {n: table_path(root, n) for n in CATALOG_TABLES if n not in changed}
    store.write_catalog(after, target, unchanged)
    return integrity.row_counts(store.read_catalog(spark, target), changed)


# -- storage and pipelines --------------------------------------------------


def write_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the folder's five tables as a committed catalog; rows written per table."""
    target = _output(spark, out, "catalog")
    version = store.write_catalog(read_tables(spark, root), target)
    return integrity.row_counts(store.open_version(spark, target, version), CATALOG_TABLES)


def read_catalog(spark: SparkSession, catalog_root: str) -> DataFrame:
    """Open a committed catalog under its fixed schema; row count per table."""
    return integrity.row_counts(store.read_catalog(spark, catalog_root), CATALOG_TABLES)


def export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the products table as CSV and return the rows read back as strings."""
    columns = ["product_id", "asin", "title", "group_name", "salesrank"]
    target = _output(spark, out, "products-csv")
    store.export_csv(read_table(spark, root, "products").select(*columns), target)
    return store.read_csv_strings(spark, target, columns)


def load_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full-refresh load of the folder's dump into a catalog; rows per table."""
    target = _output(spark, out, "catalog")
    return pipeline.load_catalog(read_table(spark, root, "meta_lines"), target)


def run_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the seven reports of the folder's catalog as CSV folders."""
    target = _output(spark, out, "reports")
    return pipeline.run_reports(read_tables(spark, root), target)


def load_and_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the folder's dump into a fresh catalog, then export the seven reports."""
    target = _output(spark, out, "load-and-report")
    pipeline.load_catalog(read_table(spark, root, "meta_lines"), f"{target}/catalog")
    cat = store.read_catalog(spark, f"{target}/catalog")
    return pipeline.run_reports(cat, f"{target}/reports")


def merge_dump_into_catalog(spark: SparkSession, root: str, catalog_root: str) -> DataFrame:
    """Merge the folder's dump into the committed catalog at ``catalog_root``."""
    return pipeline.merge_dump(read_table(spark, root, "meta_lines"), catalog_root)


def refresh_catalog_from_dump(spark: SparkSession, root: str, catalog_root: str) -> DataFrame:
    """Replace, add and delete products of a committed catalog by the folder's dump."""
    return refresh_catalog(read_table(spark, root, "meta_lines"), catalog_root)


# -- approximate reports ----------------------------------------------------


def approx_distinct_reviewers_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct reviewers per product group."""
    return approx.approx_distinct_reviewers_by_group(
        read_table(spark, root, "reviews"), read_table(spark, root, "products")
    )


def approx_top_reviewers_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active reviewers per product group, with bounded error."""
    return approx.approx_top_reviewers_by_group(
        read_table(spark, root, "reviews"), read_table(spark, root, "products")
    )


# -- streaming --------------------------------------------------------------


def stream_product_measures(spark: SparkSession, review_folder: str, state_root: str) -> DataFrame:
    """Maintain product measures over review files in a folder; current result."""
    stream_reviews.maintain_product_measures(
        stream_reviews.review_stream(spark, review_folder), state_root
    )
    return stream_reviews.product_measures(spark, state_root)


def stream_top_reviewers_by_group(
    spark: SparkSession, review_folder: str, products_root: str, state_root: str
) -> DataFrame:
    """Maintain per-group reviewer counts over arriving reviews; current top ten."""
    stream_reviews.maintain_reviewer_counts(
        stream_reviews.review_stream(spark, review_folder),
        read_table(spark, products_root, "products"),
        state_root,
    )
    return stream_reviews.top_reviewers(spark, state_root)


def stream_rating_evolution(spark: SparkSession, review_folder: str, state_root: str) -> DataFrame:
    """Maintain rating curves over arriving reviews, revised by late ones."""
    stream_reviews.maintain_rating_pairs(
        stream_reviews.review_stream(spark, review_folder), state_root
    )
    return stream_reviews.rating_curves(spark, state_root)


def stream_load_dump(
    spark: SparkSession, dump_folder: str, state_root: str, catalog_root: str
) -> DataFrame:
    """Keep a catalog current over dump files arriving in a folder; row counts."""
    return stream_dump.stream_load(spark, dump_folder, state_root, catalog_root)


def compact_stream_changes(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Fold the change log of the product measures into a snapshot; the current table."""
    changes = read_table(spark, root, "measure_changes")
    target = _output(spark, state_root, "measures")
    maintained.compact_changes(changes, target, ["asin"])
    return maintained.rows_after_changes(changes, target, ["asin"])


# -- products for customers --------------------------------------------------


def build_product_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one nested JSON document per product, one per line; the documents as written."""
    target = _output(spark, out, "product-documents")
    documents = product_plans.product_documents(read_tables(spark, root))
    documents.write.option("ignoreNullFields", False).json(target)
    return spark.read.schema(product_plans.DOCUMENT_SCHEMA).json(target)


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per customer, similar to those they liked and new to them."""
    return product_plans.recommend_products(
        *(read_table(spark, root, name) for name in ("reviews", "products", "product_similar"))
    )


# -- trends -----------------------------------------------------------------


def review_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, distinct reviewers and mean rating per product group and month."""
    return trends.review_activity_by_month(
        read_table(spark, root, "reviews"), read_table(spark, root, "products")
    )


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products under every category, descendants included."""
    return trends.category_product_counts(
        read_table(spark, root, "product_categories"), read_table(spark, root, "categories")
    )


def products_reviewed_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten products that share most reviewers with each product."""
    return together.products_reviewed_together(read_table(spark, root, "reviews"))


def load_catalog_from_text(spark: SparkSession, dump_path: str, out: str | None = None) -> DataFrame:
    """Full-refresh load straight from raw dump text files; rows per table."""
    target = _output(spark, out, "catalog")
    return pipeline.load_catalog_from_text(spark, dump_path, target)
