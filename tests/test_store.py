"""The catalog store: commits, refusal of incomplete catalogs, determinism, CSV."""

from __future__ import annotations

import hashlib
import os

import pytest

from compare import data_dir
from shelfline import jobs
from shelfline.sources import catalog_store as store


def _tables(spark):
    return jobs.read_tables(spark, data_dir("sf0.001"))


def _digest(folder: str) -> str:
    h = hashlib.sha256()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "rb") as f:
                h.update(f.read())
    return h.hexdigest()


def test_round_trip_and_latest_commit_wins(spark, scratch):
    root = os.path.join(scratch, "cat")
    tables = _tables(spark)
    first = store.write_catalog(tables, root)
    smaller = dict(tables, reviews=tables["reviews"].limit(10))
    second = store.write_catalog(smaller, root)
    assert first != second
    cat = store.read_catalog(spark, root)
    assert cat["reviews"].count() == 10
    assert sorted(cat["products"].collect()) == sorted(tables["products"].collect())


def test_uncommitted_catalog_is_refused(spark, scratch):
    root = os.path.join(scratch, "cat")
    store.stage_catalog(_tables(spark), root)
    with pytest.raises(store.IncompleteCatalogError):
        store.read_catalog(spark, root)


def test_schema_mismatch_is_refused(spark, scratch):
    root = os.path.join(scratch, "cat")
    tables = _tables(spark)
    version = store.stage_catalog(tables, root)
    store.commit_catalog(spark, root, version)
    wrong = tables["categories"].withColumnRenamed("name", "label")
    wrong.write.mode("overwrite").parquet(store.version_path(root, version, "categories") + "_x")
    os.rename(
        store.version_path(root, version, "categories"),
        store.version_path(root, version, "categories") + "_old",
    )
    os.rename(
        store.version_path(root, version, "categories") + "_x",
        store.version_path(root, version, "categories"),
    )
    with pytest.raises(store.IncompleteCatalogError):
        store.read_catalog(spark, root)


def test_rewrite_gives_identical_files(spark, scratch):
    tables = _tables(spark)
    a = store.write_catalog(tables, os.path.join(scratch, "a"))
    b = store.write_catalog(tables, os.path.join(scratch, "b"))
    for name in tables:
        assert _digest(store.version_path(os.path.join(scratch, "a"), a, name)) == _digest(
            store.version_path(os.path.join(scratch, "b"), b, name)
        )


def test_csv_minimal_quoting_round_trip(spark, scratch):
    # Titles made up for the test: commas, quotes, CR/LF, padding and tabs.
    rows = [
        (1, "A0", 'Maps: A "Short", Guide', "Book", 5),
        (2, "A1", "  padded\t", "Music", None),
        (3, "A2", "two\r\nlines", None, 0),
    ]
    df = spark.createDataFrame(rows, "product_id long, asin string, title string, group_name string, salesrank int")
    path = os.path.join(scratch, "csv")
    store.export_csv(df.coalesce(1), path)
    text = "".join(
        open(os.path.join(path, f), encoding="utf-8", newline="").read()
        for f in sorted(os.listdir(path))
        if f.endswith(".csv")
    )
    assert text.startswith("product_id,asin,title,group_name,salesrank\n")
    assert '1,A0,"Maps: A ""Short"", Guide",Book,5\n' in text
    assert "2,A1,  padded\t,Music,\n" in text
    back = store.read_csv_strings(spark, path, df.columns).orderBy("product_id").collect()
    assert [tuple(r) for r in back] == [
        ("1", "A0", 'Maps: A "Short", Guide', "Book", "5"),
        ("2", "A1", "  padded\t", "Music", ""),
        ("3", "A2", "two\r\nlines", "", "0"),
    ]


def test_catalog_views_answer_sql(spark, scratch):
    from compare import diff, spark_rows
    from shelfline.plans import reports

    root = os.path.join(scratch, "cat")
    store.write_catalog(_tables(spark), root)
    cat = store.read_catalog(spark, root)
    assert store.register_views(cat) == list(cat)
    by_sql = spark.sql(
        "SELECT group_name, asin, title, salesrank FROM ("
        " SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin) AS pos"
        " FROM products WHERE salesrank > 0) WHERE pos <= 10"
    )
    assert diff(spark_rows(by_sql)[1], spark_rows(reports.top_sellers_by_group(cat["products"]))[1]) is None


def test_category_delete_writes_only_what_changes(spark, scratch):
    root = os.path.join(scratch, "cat")
    jobs.delete_cascade_categories(spark, data_dir("sf0.001"), root)
    (version,) = os.listdir(os.path.join(root, "versions"))
    assert sorted(os.listdir(os.path.join(root, "versions", version))) == ["categories", "product_categories"]
    after = store.read_catalog(spark, root)
    assert after["reviews"].count() == _tables(spark)["reviews"].count()
