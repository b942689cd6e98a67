"""Column expressions for the shop's logs.

All time arithmetic is done on epoch microseconds, so days and hours are UTC whatever the
session time zone is. All expressions are built-in Spark functions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Event kinds of the app log after trimming and lower-casing.
EVENT_KINDS = ("start", "page", "display", "action", "error")

# Payload fields of the app log, by event kind; all are read as text first.
PROPS_FIELDS = (
    "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms",
    "during_time", "item", "item_type", "source_type",
    "display_type", "pos_id", "order",
    "action_id",
    "error_code", "msg",
)
CORRUPT_FIELD = "_corrupt"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / MICROS_PER_HOUR), 24).cast("int")


def utc_trunc(c, micros: int) -> Column:
    """Start of the fixed-width UTC bucket (minute, hour, day, ...) holding a timestamp."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def event_kind(c="event_type") -> Column:
    """Event type trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(_col(c)))


def known_user(c="user_id") -> Column:
    """User id with the anonymous marker 0 turned into NULL."""
    c = _col(c)
    return F.when(c != 0, c)


def money(c) -> Column:
    """An amount in whole cents as an exact decimal."""
    return _col(c).cast("decimal(18,2)")


def money_sum(c) -> Column:
    """Exact sum of amounts, as decimal(18,2)."""
    return F.sum(money(c)).cast("decimal(18,2)")


def parse_props(c="props", fields=PROPS_FIELDS) -> Column:
    """Parse a JSON payload into a struct of text fields plus ``_corrupt``.

    A payload that is not a JSON object keeps its text in ``_corrupt`` and all other fields
    NULL. Numbers are kept as their JSON text, so ``json_int`` can read both numbers and
    strings of digits.
    """
    ddl = ", ".join([f"`{f}` STRING" for f in fields] + [f"`{CORRUPT_FIELD}` STRING"])
    parsed = F.from_json(_col(c), ddl, {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"})
    return parsed


def props_valid(parsed: Column) -> Column:
    """True when a parsed payload was NULL or a JSON object."""
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNull()


def json_int(c, type_: str = "bigint") -> Column:
    """An integer read from JSON text: a JSON number or a string of digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast(type_) if hasattr(c, "try_cast") else c.cast(type_))


def payload(parsed: Column, field: str) -> Column:
    """A payload field as text, NULL when the payload is corrupt."""
    return F.when(parsed[CORRUPT_FIELD].isNull(), parsed[field])


def with_payload(df, text=(), ints=(), small_ints=(), corrupt: str | None = None, props: str = "props"):
    """Add payload fields of ``props`` as columns: ``text`` fields as strings, ``ints`` as
    bigint and ``small_ints`` as int (JSON number or string of digits), all NULL when the
    payload is corrupt; ``corrupt`` names an optional flag column (NULL payload is not corrupt).

    The payload is parsed once, in its own projection; Spark keeps that projection apart
    because folding it into the next one would repeat the parse for every field.
    """
    fields = tuple(text) + tuple(ints) + tuple(small_ints)
    df = df.withColumn("_payload", parse_props(props, fields))
    p = F.col("_payload")
    cols = {f: payload(p, f) for f in text}
    cols.update({f: json_int(payload(p, f)) for f in ints})
    cols.update({f: json_int(payload(p, f), "int") for f in small_ints})
    if corrupt:
        cols[corrupt] = p.isNotNull() & p[CORRUPT_FIELD].isNotNull()
    return df.withColumns(cols).drop("_payload")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
