"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a Spark expression over one row, so no text is ever moved.

Java's regex engine recurses once per repetition of a group, and a long run of
digits would overflow its stack.  Separators inside a number and dots inside a
host name are therefore first replaced, length for length, by private marker
characters; after that every pattern repeats plain character classes only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Private-use characters that stand for a separator between two digits and a
# dot between two host-name characters; where a text holds them itself, they
# are replaced by a letter-like character no pattern accepts.
SEPARATOR, DOT, OTHER = "\ue000", "\ue001", "\ue002"

LOCAL = rf"A-Za-z0-9._%+\-{DOT}"
# (kind, pattern): the first four are reported in this order.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9\-]++{DOT}[A-Za-z0-9{DOT}\-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Runs of 13 characters or more: shorter ones are no card, and a table of figures has very many.
NUMBER = rf"[0-9][0-9{SEPARATOR}]{{12,}}+"
PHONE = r"\+[0-9][\x20().0-9\-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SSN = r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])"

# Words that make a number more likely to be what its shape suggests.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write)\b",
    "ip": r"(?i)\b(ip|host|server|address)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(iban|account|bank)\b",
    "short_card": r"(?i)\b(card|visa|amex|diners|credit|debit)\b",
    "ssn": r"(?i)\b(ssn|social security|tax id)\b",
}
CONTEXT_CHARS = 40
# Score of a confirmed span without and with a context word close by.  Kinds
# whose shape proves little are reported only with such a word.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "short_card": 0.3, "ssn": 0.3}
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 128  # spans that are placed in one go
PAGE = 2_000  # characters that are searched at once for the words around a span


def find_spans(text: Column, pattern: str) -> Column:
    """All matches with their places: array of (start, end, value).

    Places count code points and the end is exclusive.  The text between the
    matches gives the places, because Spark's functions return values only.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    found_places = _once(pairs, lambda p: _places(p))
    return F.when(F.rlike(text, F.lit(pattern)), found_places).otherwise(F.array().cast(SPANS))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _places(pairs: Column) -> Column:
    """Spans of (gap, value) pairs that follow one another.

    A running sum copies the array it has so far for each element.  So the pairs
    are walked in blocks, and each block is then moved to its place.
    """
    last = F.greatest(F.size(pairs) - 1, F.lit(0))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(last / BLOCK).cast("int")),
        lambda b: F.aggregate(
            F.slice(pairs, b * BLOCK + 1, BLOCK),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda acc, x: F.struct(
                (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"),
                    ),
                ).alias("spans"),
            ),
        ),
    )
    moved = lambda spans, by: F.transform(
        spans,
        lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value")),
    )
    # Where each block begins; one more entry than there are blocks.
    begins = lambda walked: F.aggregate(
        walked, F.array(F.lit(0)), lambda acc, w: F.array_append(acc, F.element_at(acc, -1) + w["at"])
    )
    return _once(
        blocks,
        lambda walked: F.flatten(
            F.zip_with(
                walked,
                F.slice(begins(walked), F.lit(1), F.size(walked)),
                lambda w, by: moved(w["spans"], by),
            )
        ),
    )


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column, shortest: int, longest: int) -> Column:
    """Whether the digits of a span are as many as given and pass Luhn's check."""
    number = digits(value)
    return F.length(number).between(shortest, longest) & F.call_function("luhn_check", number)


def ip_parts(value: Column) -> Column:
    """Whether every part of a dotted number is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda p: F.coalesce(
            F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)
        ),
    )


def mod97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97 (ISO 13616)."""
    plain = F.regexp_replace(value, r"\x20", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda acc, c: F.when(c == "", acc)
        .when(c.between("0", "9"), (acc * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)
        .otherwise((acc * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


def scored(pages: Column, kind: str, spans: Column) -> Column:
    """Spans of one kind with a score, raised by a context word close by.

    ``pages`` are the text in pieces of ``PAGE`` characters: a place in a long
    string is found by counting from its start, which adds up over many spans.
    """
    page = lambda k: F.coalesce(F.get(pages, k), F.lit(""))

    def around(place: Column, before: int, after: int) -> Column:
        """The characters from ``before`` a place to ``after`` it."""
        start = F.greatest(place - before, F.lit(0))
        first = F.floor(start / PAGE).cast("int")
        return F.substr(F.concat(page(first), page(first + 1)), start - first * PAGE + 1, place + after - start)

    near = lambda s: F.concat(around(s["start"], CONTEXT_CHARS, 0), F.lit(" "), around(s["end"], 0, CONTEXT_CHARS))
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            (
                F.lit(BASE_SCORE[kind])
                + F.when(F.rlike(near(s), F.lit(CONTEXT[kind])), CONTEXT_BONUS).otherwise(0.0)
            ).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: array of (kind, start, end, score) per text.

    Kinds: email, ip, card (16 to 19 digits, Luhn), phone (8 to 15 digits), and
    with their own checks iban (mod 97), short_card (13 to 15 digits, Luhn) and
    ssn; the last two only near a word that names them.  Ordered by kind, then
    start.  An empty or NULL text has an empty array.
    """
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), SEPARATOR + DOT, OTHER * 2)
    step = docs.withColumn("_t", text)
    t = F.col("_t")
    has_digits = F.rlike(t, F.lit("[0-9]{2}"))
    joined = F.regexp_replace(t, r"(?<=[0-9])[\x20\-](?=[0-9])", SEPARATOR)
    hosts = F.regexp_replace(t, r"(?<=[A-Za-z0-9\-])\.(?=[A-Za-z0-9\-])", DOT)
    none = F.array().cast(SPANS)
    step = step.withColumns(
        {
            "_pages": F.regexp_extract_all(t, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)),
            "_email": F.when(F.contains(t, F.lit("@")), find_spans(hosts, EMAIL)).otherwise(none),
            "_ip": F.when(F.rlike(t, F.lit(r"[0-9]\.[0-9]")), find_spans(t, IP)).otherwise(none),
            "_number": F.when(F.rlike(t, F.lit(r"[0-9][\x20\-]?[0-9]")), find_spans(joined, NUMBER)).otherwise(none),
            "_phone": F.when(F.contains(t, F.lit("+")), find_spans(t, PHONE)).otherwise(none),
            "_iban": F.when(has_digits, find_spans(t, IBAN)).otherwise(none),
            "_ssn": F.when(has_digits, find_spans(t, SSN)).otherwise(none),
        }
    )
    confirmed = {
        "email": F.col("_email"),
        "ip": F.filter("_ip", lambda s: ip_parts(s["value"])),
        "card": F.filter("_number", lambda s: luhn(s["value"], 16, 19)),
        "phone": F.filter("_phone", lambda s: F.length(digits(s["value"])).between(8, 15)),
        "iban": F.filter("_iban", lambda s: mod97(s["value"])),
        "short_card": F.filter("_number", lambda s: luhn(s["value"], 13, 15)),
        "ssn": F.col("_ssn"),
    }
    found = F.concat(*[scored(F.col("_pages"), kind, spans) for kind, spans in confirmed.items()])
    return step.withColumn("pii", F.filter(found, lambda s: s["score"] >= MIN_SCORE)).drop(
        "_t", "_pages", "_email", "_ip", "_number", "_phone", "_iban", "_ssn"
    )
