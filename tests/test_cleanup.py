"""Corrections, cross checks, store cleanup and repeated loads on small made-up rows."""

from datetime import datetime, timedelta
from itertools import product

from messages import topic_frame
from shoreflow.operators import orders, timeseries
from shoreflow.plans.jobs import load_flight_logs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_country_corrections_equal_comparing_all_names(spark):
    names = ["".join(p) for n in range(1, 5) for p in product("aB", repeat=n)] + ["Vestmark", "Vstmrk", "vestmark", "Westmarks", "Éstoria", "Estoria"]
    counts = {name: 1 + i * 7 % 5 for i, name in enumerate(names)}
    lines = [f"1,p,c,1,t,{name},x,y" for name, n in counts.items() for _ in range(n)] + ["1,p,c,1,t,,x,y", "short", None]
    want = set()
    for name, n in counts.items():
        better = [(-m, other) for other, m in counts.items() if m > n and edits(name.lower(), other.lower()) <= 2]
        if better:
            want.add((name, n, min(better)[1], -min(better)[0]))
    assert {tuple(r) for r in orders.country_corrections(topic_frame(spark, lines)).collect()} == want


def test_cross_check_takes_the_latest_reading_within_the_hour(spark):
    start = datetime(2026, 5, 1, 10)
    at = lambda minutes: start + timedelta(minutes=minutes)
    rows = [("A", 0, 1, "Kelp", at(-50), 10.0), ("A", 0, 2, "Kelp", at(-50), 11.0), ("A", 0, 3, "Kelp", at(30), float("nan")),
            ("B", 0, 1, "Kelp", at(10), 12.0), ("B", 0, 2, "Kelp", at(11), 12.0), ("B", 0, 2, "Kelp", at(11), 12.0),
            ("B", 0, 3, "Reef", at(10), 5.0), ("B", 0, 4, "Kelp", at(10), None), ("B", 0, 5, "Kelp", at(-50), 11.5)]
    readings = spark.createDataFrame(
        rows, "layout string, partition int, offset long, beach string, event_time timestamp, water_temperature double")
    got = sorted((r.offset, r.matched_offset, r.lag_s, r.temperature_difference) for r in timeseries.cross_check(readings).collect())
    assert got == [(1, 2, 3600.0, 1.0), (2, None, None, None), (2, None, None, None), (3, None, None, None), (5, 2, 0.0, 0.5)]


def test_loading_the_same_flight_logs_again_changes_nothing(spark, tmp_path):
    lines = ["log_time,...", "2026-05-01 10:00:00,D1,1.5,2,3,4,50,ok", "2026-05-02 10:00:00,D1,1e5,2,3,4,x,", "2026-02-30 10:00:00,D1,1,2,3,4,5,ok",
             "2026-05-01 10:00:00,,1,2,3,4,5,ok", "2026-05-01 10:00:00,D1,1,2,3,4,5,ok,more", None]
    frame = lambda name, first: spark.createDataFrame(
        [(name, first + i, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_id long, line_no int, line string")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for name, first in (("one", 0), ("two", 10), ("one", 0)):
        load_flight_logs(frame(name, first), table, quarantine)
    assert sorted((r.line_id, r.lat, r.battery_pct, r.status) for r in spark.read.parquet(table).collect()) == [
        (1, 1.5, 50, "ok"), (2, None, None, None), (11, 1.5, 50, "ok"), (12, None, None, None)]
    assert sorted(r.line_id for r in spark.read.parquet(quarantine).collect()) == [3, 4, 5, 6, 13, 14, 15, 16]
