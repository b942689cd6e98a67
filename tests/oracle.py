"""Compare a Spark result with an independently written DuckDB query over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck_rows(base: str, sql: str, tz: str = "America/Los_Angeles"):
    """Run ``sql`` with every Parquet file under ``base`` registered as a view.

    A non-UTC DuckDB time zone makes sure the query does its day arithmetic in UTC itself.
    """
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{tz}'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.types, rel.fetchall()


def _norm_duck(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return ("ts", d.days * 86400_000_000 + d.seconds * 1_000_000 + d.microseconds)
    if isinstance(v, dt.date):
        return ("date", (v - dt.date(1970, 1, 1)).days)
    if isinstance(v, list):
        return tuple(_norm_duck(x) for x in v)
    return _norm(v)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.000001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    out = []
    kinds = [f.dataType for f in df.schema.fields]
    for r in df.select(*cols).collect():
        row = []
        for v, k in zip(r, kinds):
            if v is None:
                row.append(None)
            elif isinstance(k, T.TimestampType):
                row.append(("ts", v))
            elif isinstance(k, T.DateType):
                row.append(("date", v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v[1], 6)) if isinstance(v, tuple) and v and v[0] == "f" else repr(v)) for v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and not (a and isinstance(a[0], str)):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


SPARK_TO_DUCK = {
    "bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
    "decimal(18,2)": "DECIMAL(18,2)", "decimal(18,6)": "DECIMAL(18,6)", "date": "DATE", "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN", "array<bigint>": "BIGINT[]", "array<string>": "VARCHAR[]",
}


def assert_matches(df: DataFrame, base: str, sql: str, check_types: bool = True):
    names, types, rows = duck_rows(base, sql)
    assert [f.name for f in df.schema.fields] == list(names), (df.columns, names)
    if check_types:
        got = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
        assert got == [str(t) for t in types], (got, [str(t) for t in types])
    want = sorted((tuple(_norm_duck(v) for v in r) for r in rows), key=_key)
    have = sorted(spark_rows(df), key=_key)
    assert len(have) == len(want), f"{len(have)} rows, expected {len(want)}"
    bad = [(h, w) for h, w in zip(have, want) if not all(_close(a, b) for a, b in zip(h, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
