"""Property checks: strict number and time parsing against plain-Python statements of the same rules.

Many generated tokens (valid forms, near misses and junk) are parsed in one
Spark job each and compared with a direct Python implementation.
"""

import math
import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shoreflow.functions.numbers import parse_int64, parse_measure
from shoreflow.functions.times import parse_iso8601

MEASURE = re.compile(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))")
ISO = re.compile(r"(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?", re.ASCII)


def python_measure(token):
    if token is None or not MEASURE.fullmatch(token):
        return None
    return float(token.lower().lstrip("+-").replace("infinity", "inf")) * (-1 if token.startswith("-") else 1) \
        if token.lower().lstrip("+-") in ("inf", "infinity", "nan") else float(token)


def python_int64(token):
    if token is None or not re.fullmatch(r"[+-]?[0-9]+", token):
        return None
    value = int(token)
    return value if -2**63 <= value < 2**63 else None


def python_iso(token):
    m = ISO.fullmatch(token) if token is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        if offset >= timedelta(hours=18, minutes=1):
            return None
        local -= sign * offset
    return local


def _tokens(rng, pieces, n):
    out = []
    for _ in range(n):
        t = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 4)))
        if rng.random() < 0.2 and t:
            i = rng.randrange(len(t))
            t = t[:i] + rng.choice(["", "x", " ", "_", "１", "e", "."]) + t[i + 1:]
        out.append(t)
    return out


def test_measure_and_integer_parsing_match_python(spark):
    rng = random.Random(7)
    pieces = ["1", "0", "9", "12", ".", "e", "E", "+", "-", "5", "inf", "NaN", "Infinity", "d", "0x", "_", "７"]
    tokens = _tokens(rng, pieces, 600) + ["-nan", "+nan", "INF", "-Infinity", "1e999", "1.", ".5", "", "9" * 25]
    df = spark.createDataFrame([(t,) for t in tokens], "t STRING")
    rows = df.select("t", parse_measure(F.col("t")).alias("m"), parse_int64(F.col("t")).alias("i")).collect()
    for row in rows:
        want = python_measure(row.t)
        if want is None or row.m is None:
            assert want is None and row.m is None, row
        elif math.isnan(want):
            assert math.isnan(row.m), row
        else:
            assert row.m == want, row
        assert row.i == python_int64(row.t), row


def test_iso_parsing_matches_python(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rng = random.Random(11)
    pieces = ["2026", "-05", "-01", "-02-30", "-13", "T10", ":30", ":59", ":60", "T24", ".123456789", ".5",
              "Z", "+05:30", "-0130", "+02", " ", "t", "2024-02-29", "0000"]
    tokens = _tokens(rng, pieces, 600) + ["2026-05-01T10:00:00.1234567+05:30", "2024-02-29T23:59:59Z", "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in tokens], "t STRING")
    rows = df.select("t", parse_iso8601(F.col("t")).alias("ts")).collect()
    for row in rows:
        want = python_iso(row.t)
        got = row.ts.replace(tzinfo=timezone.utc).astimezone(timezone.utc).replace(tzinfo=None) if row.ts else None
        assert got == want, row
