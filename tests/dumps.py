"""Small dumps built by the tests: lines in, meta_lines rows out.

All product data, customers and titles here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

META_LINES_DDL = "line_id bigint, file_name string, line_no bigint, line binary"

# The five-record edge-case dump: a discontinued record, a title with a colon
# and quotes, repeated and dangling similar targets, a nameless path segment,
# a title that contains the discontinued marker, a non-ASCII title, a repeated
# ASIN and a negative sales rank.
EDGE_DUMP = """# preamble

Id:   0
ASIN: 000
  discontinued product

Id:   1
ASIN: 001
  title: Maps: A "Short", Guide
  group: Book
  salesrank: 500
  similar: 5  002  003  000  099  002
   |Books[1]|Travel[2]|General[3]
   |Books[1]|Guides [Pocket][4]
  reviews: this summary line is ignored
    2001-1-5  customer: C1  rating: 5  votes: 4  helpful: 3
    2001-1-5  customer: C2  rating: 5  votes: 0  helpful: 0
    2001-2-10  customer: C1  rating: 4  votes: 2  helpful: 2
    2001-12-1  customer: C3  rating: 2  votes: 4  helpful: 1

Id:   2
ASIN: 002
  title: The discontinued product
  group: Book
  salesrank: 0
  similar: 0
   |Books[1]|Travel[2]
   |[77]|Media[5]|General[6]
    2002-3-4  customer: C1  rating: 4  votes: 10  helpful: 6

Id:   3
ASIN: 003
  title: Café
  group: Music
  salesrank: -1
  similar: 1  001

Id:   4
ASIN: 003
  title: Second copy
  group: Music
  salesrank: 7
    2003-1-1  customer: C2  rating: 1  votes: 1  helpful: 0
"""


def dump_rows(text: str, file_name: str = "dump-0.txt", first_id: int = 0, crlf: bool = False):
    end = "\r" if crlf else ""
    rows = []
    for i, line in enumerate(text.split("\n")):
        rows.append((first_id + i, file_name, i + 1, (line + end).encode("utf-8")))
    return rows


def meta_lines(spark: SparkSession, *files: tuple[str, str], crlf: bool = False) -> DataFrame:
    """meta_lines for several dump files, in the given order."""
    rows = []
    for name, text in files:
        rows += dump_rows(text, name, len(rows), crlf)
    return spark.createDataFrame(rows, META_LINES_DDL)
