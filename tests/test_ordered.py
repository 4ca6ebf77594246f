"""Two-level ordered scans against brute-force answers on random data with a hot group."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from shoreflow.operators.ordered import running_max
from shoreflow.operators.timeseries import outages, sessions


def _random_rows(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        value = rng.choice([None, rng.randint(0, 50)])
        rows.append((group, i, value))
    return rows


def test_running_max_matches_brute_force(spark):
    rows = _random_rows()
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v INT")
    for inclusive in (False, True):
        got = {(r.g, r.o): r.m for r in running_max(df, ["g"], "o", F.col("v"), F.floor(F.col("o") / 7),
                                                    inclusive=inclusive, out_col="m").collect()}
        frame = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values("o")
        for g, part in frame.groupby("g"):
            best = None
            for o, v in zip(part["o"], part["v"]):
                if inclusive and v == v and v is not None:
                    best = v if best is None else max(best, v)
                assert got[(g, o)] == (None if best is None else int(best)), (g, o, inclusive)
                if not inclusive and v == v and v is not None:
                    best = v if best is None else max(best, v)


def _readings(spark, seed=5):
    rng = random.Random(seed)
    start = datetime(2026, 5, 1)
    rows = []
    for beach in ["hot"] * 6 + ["x", "y"]:
        t = start
        for _ in range(40):
            t += timedelta(minutes=rng.choice([1, 5, 20, 31, 45, 90, 200]))
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((beach, t))
    rows.append((None, start))
    rows.append(("x", None))
    return rows, spark.createDataFrame(rows, "beach STRING, event_time TIMESTAMP")


def test_outages_and_sessions_match_brute_force(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows, df = _readings(spark)
    clean = [(b, t) for b, t in rows if b is not None and t is not None]
    want_gaps, want_sessions = set(), {}
    for beach in {b for b, _ in clean}:
        times = sorted(t for b, t in clean if b == beach)
        distinct = sorted(set(times))
        for a, b in zip(distinct, distinct[1:]):
            if (b - a).total_seconds() > 3600:
                want_gaps.add((beach, a, b))
        start = times[0]
        prev = times[0]
        count = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                want_sessions[(beach, start)] = (prev, count)
                start, count = t, 0
            count += 1
            prev = t
        want_sessions[(beach, start)] = (prev, count)
    got_gaps = {(r.beach, r.gap_start, r.gap_end) for r in outages(df, 3600).collect()}
    got_sessions = {(r.beach, r.session_start): (r.session_end, r.readings) for r in sessions(df, 1800).collect()}
    assert got_gaps == want_gaps
    assert got_sessions == want_sessions
