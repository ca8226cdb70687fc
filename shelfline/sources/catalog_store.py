"""The catalog store: five Parquet tables replaced as one unit.

Layout under a catalog root::

    versions/<version>/<table>/part-*.parquet    one folder per full write
    _commits/<sequence>                           one small file per commit

A write puts all five tables into a fresh version folder and, only when they
are all complete, creates the next commit file naming that folder.  The
commit file is the completion marker: it appears whole, by a rename that fails
if the name exists, so two writers cannot both commit the same sequence.  Readers open
the version named by the highest commit, so they see either the old or the
new catalog, never a mix; a write that stops half way leaves an uncommitted
version folder that no reader opens.

A table can be spread over several folders.  A commit lists them, with the files
in them that the table has given up, so a change writes new rows and the files
that lose rows, and everything else stays where it is.  Such a change names the
commit it was built on, and fails if another one has followed since.

Reviews are written globally sorted by product, the other tables hash
partitioned by their key and sorted within each file; either way the same
input gives the same files' contents on every run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.schema import CATALOG_SCHEMAS, CATALOG_TABLES, PRODUCT_MEASURES, STORAGE_ORDER

COMMITS = "_commits"
# Tables stored in one global order (readers look products' reviews up by asin).
GLOBALLY_SORTED = {"reviews"}
VERSIONS = "versions"


class IncompleteCatalogError(RuntimeError):
    """The catalog has no completion marker or a table breaks the schema."""


class OverlappingCommitError(RuntimeError):
    """The catalog has changed since the tables for a commit were read."""


@dataclass(frozen=True)
class Parts:
    """Where a table is stored: Parquet folders, and names of files in them to leave out.

    Folders below the catalog root are relative to it.
    """

    folders: tuple[str, ...]
    without: tuple[str, ...] = ()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _commit_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all commit files, newest first."""
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(commits)]
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """The highest readable commit of a catalog root (``seq``, ``version``, ``sources``...).

    ``next`` is the number of a commit that follows it.  A commit file that is empty
    or broken was never completed and is skipped.
    """
    numbers = _commit_numbers(spark, root)
    for seq in numbers:
        try:
            info = json.loads(_read_text(spark, f"{root}/{COMMITS}/{seq:020d}"))
        except ValueError:
            continue
        return info | {"seq": seq, "next": numbers[0] + 1}
    return None


def _create_commit(spark: SparkSession, root: str, seq: int, info: dict) -> None:
    """Write the commit under another name, then give it its number.

    The rename fails if the number is taken, and a stop before it leaves a file
    that no reader looks at.
    """
    fs, _, jvm = _fs(spark, root)
    written = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/pending-{uuid.uuid4().hex}")
    stream = fs.create(written, False)
    try:
        stream.write(bytearray(json.dumps(info, sort_keys=True).encode("utf-8")))
    finally:
        stream.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/{seq:020d}"))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
        fs.makeQualified(written), target, options
    )


def _write_table(name: str, df: DataFrame, path: str) -> None:
    df = _conform(name, df)
    keys = STORAGE_ORDER[name]
    if name in GLOBALLY_SORTED:
        ordered = df.orderBy(*keys)
    else:
        # Hash-partitioned by the leading key and sorted inside each file:
        # deterministic, and no sampling pass for range boundaries.
        ordered = df.repartition(keys[0]).sortWithinPartitions(*keys)
    ordered.write.mode("errorifexists").parquet(path)


def stage_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write the given tables into a new, not yet committed version folder.

    The tables are independent, so their writes are submitted as concurrent
    Spark jobs; the version is only usable once all of them have finished, and
    is removed if one of them fails.
    """
    version = uuid.uuid4().hex
    try:
        with ThreadPoolExecutor(max_workers=len(CATALOG_TABLES)) as pool:
            futures = [
                pool.submit(_write_table, n, df, version_path(root, version, n)) for n, df in tables.items()
            ]
            for f in futures:
                f.result()
    except Exception:
        discard_version(next(iter(tables.values())).sparkSession, root, version)
        raise
    return version


def stage_catalog(
    tables: dict[str, DataFrame], root: str, unchanged: dict[str, str] | None = None
) -> str:
    """Write a catalog's tables into a new, not yet committed version folder.

    ``unchanged`` gives the Parquet folders of tables that are not written; all
    others of the five must be in ``tables``.
    """
    to_write = [n for n in CATALOG_TABLES if n not in (unchanged or {})]
    missing = [n for n in to_write if n not in tables]
    if missing:
        raise ValueError(f"catalog tables missing: {missing}")
    return stage_tables({n: tables[n] for n in to_write}, root)


def version_path(root: str, version: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{VERSIONS}/{version}"
    return base if table is None else f"{base}/{table}"


def table_parts(commit: dict) -> dict[str, Parts]:
    """The parts of every table of a commit."""
    own = {n: Parts((f"{VERSIONS}/{commit['version']}/{n}",)) for n in CATALOG_TABLES}
    own |= {n: Parts((path,)) for n, path in commit.get("unchanged", {}).items()}
    stored = commit.get("tables", {})
    return own | {n: Parts(tuple(p["folders"]), tuple(p["without"])) for n, p in stored.items()}


def open_parts(spark: SparkSession, root: str, name: str, parts: Parts) -> DataFrame:
    """One table under its fixed schema; raises ``IncompleteCatalogError`` if it has another."""
    paths = [p if "/" in p and (":" in p or p[0] == "/") else f"{root.rstrip('/')}/{p}" for p in parts.folders]
    fields = {}
    for path in paths:
        stored = spark.read.parquet(path).schema
        _check_schema(name, stored)
        fields |= {f.name: f for f in stored.fields}
    fixed = CATALOG_SCHEMAS[name]
    schema = StructType(list(fixed.fields) + [f for n, f in fields.items() if n not in fixed.fieldNames()])
    df = spark.read.schema(schema).parquet(*paths)
    if parts.without:
        df = df.where(~F.col("_metadata.file_name").isin(*parts.without))
    return df


def open_version(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    """The tables of one version folder, committed or not."""
    return {n: spark.read.parquet(version_path(root, version, n)) for n in CATALOG_TABLES}


def commit_catalog(
    spark: SparkSession,
    root: str,
    version: str,
    source: str | None = None,
    unchanged: dict[str, str] | None = None,
    *,
    tables: dict[str, Parts] | None = None,
    after: dict | None = None,
    merged: list[str] | None = None,
    **notes: object,
) -> None:
    """Make a staged version the current catalog (the completion marker).

    ``source`` names a dump merged into the catalog; the commit lists all dumps
    merged since the last full load, or ``merged`` if given.  ``unchanged`` is that of ``stage_catalog``.
    ``tables`` gives the parts of tables that are more than the version's folder.
    With ``after``, the commit that the change was built on, the commit fails with
    ``OverlappingCommitError`` if there is a later one.  ``notes`` are kept with it.
    """
    root = root.rstrip("/")
    latest = after or latest_commit(spark, root) or {}
    info = {"version": version, "sources": merged or [], "unchanged": unchanged or {}, **notes}
    info["tables"] = {n: asdict(p) for n, p in (tables or {}).items()}
    if source is not None:
        info["sources"] = [*latest.get("sources", []), source]
    if latest:
        info["parent"] = latest["version"]
    if after is None:
        _create_commit(spark, root, max(_commit_numbers(spark, root), default=0) + 1, info)
        return
    try:
        _create_commit(spark, root, after["next"], info)
    except Exception as error:
        if after["next"] in _commit_numbers(spark, root):
            raise OverlappingCommitError(f"{root} has changed since commit {after['seq']}") from error
        raise


def changed_files(table: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Names of the stored files of ``table`` that have rows which ``keep`` takes out.

    Rows are counted by file before and after, so only the columns that ``keep``
    looks at are read, and a name and a count for each file reach the driver.
    """
    named = table.withColumn("_file", F.col("_metadata.file_name"))
    before, after = (
        dict(map(tuple, df.groupBy("_file").agg(F.count(F.lit(1))).collect())) for df in (named, keep(named))
    )
    return sorted(f for f, n in before.items() if after.get(f) != n)


def rows_of_files(table: DataFrame, files: list[str]) -> DataFrame:
    """The rows of a stored table that are in the named files."""
    return table.where(F.col("_metadata.file_name").isin(*files) if files else F.lit(False))


def discard_version(spark: SparkSession, root: str, version: str) -> None:
    """Remove a version folder this process staged and did not commit."""
    fs, hpath, _ = _fs(spark, version_path(root, version))
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _conform(name: str, df: DataFrame) -> DataFrame:
    """The table's columns in schema order (extra product measures kept)."""
    schema = CATALOG_SCHEMAS[name]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if name == "products":
        cols += [
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in PRODUCT_MEASURES.fields
            if f.name in df.columns
        ]
    return df.select(*cols)


def write_catalog(
    tables: dict[str, DataFrame], root: str, unchanged: dict[str, str] | None = None
) -> str:
    """Write the five tables as a new catalog version and commit it.

    Tables in ``unchanged`` (name to Parquet folder) are referred to where they
    are and not written; their folders must stay.  Returns the version name.  Every row is written, repeated content
    included.  The previous catalog stays current until the commit.
    """
    spark = next(iter(tables.values())).sparkSession
    version = stage_catalog(tables, root, unchanged)
    commit_catalog(spark, root, version, unchanged=unchanged)
    return version


def _check_schema(name: str, actual: StructType) -> None:
    expected = {f.name: f.dataType for f in CATALOG_SCHEMAS[name].fields}
    optional = (
        {f.name: f.dataType for f in PRODUCT_MEASURES.fields} if name == "products" else {}
    )
    got = {f.name: f.dataType for f in actual.fields}
    for col, dtype in expected.items():
        if got.get(col) != dtype:
            raise IncompleteCatalogError(
                f"{name}.{col}: expected {dtype.simpleString()}, found "
                f"{got[col].simpleString() if col in got else 'no column'}"
            )
    for col, dtype in got.items():
        if col not in expected and optional.get(col) != dtype:
            raise IncompleteCatalogError(f"{name}: unexpected column {col}")


def read_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Open the latest committed catalog under its fixed schema.

    Raises ``IncompleteCatalogError`` without a completion marker or when a
    table's stored columns do not match the schema.
    """
    root = root.rstrip("/")
    latest = latest_commit(spark, root)
    if latest is None:
        raise IncompleteCatalogError(f"no committed catalog under {root}")
    return open_commit(spark, root, latest)


def open_commit(spark: SparkSession, root: str, commit: dict) -> dict[str, DataFrame]:
    """The five tables of a commit, also of one that others have followed."""
    return {n: open_parts(spark, root, n, p) for n, p in table_parts(commit).items()}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as one CSV folder: header, minimal quoting, NULL as empty.

    Fields are quoted only when they hold a comma, quote, CR or LF, quotes are
    doubled, and text is written unchanged (no trimming), UTF-8 encoded.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back an exported CSV folder with every field as a string ('' for NULL)."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register each table as a temporary view (``prefix`` + table name) for SQL.

    Returns the view names; ``spark.sql`` queries over them plan exactly like
    the DataFrame jobs.
    """
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
