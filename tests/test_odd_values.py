"""Single odd values: each changes its own field at most and never stops a query or drops other rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from messages import topic_frame
from shoreflow.functions import times
from shoreflow.operators import feeds, models, orders, sensors, timeseries


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_measures_are_rounded_once_and_written_in_full(spark):
    values = {1e300: "1" + "0" * 300 + ".00", 2.67499999999999: "2.67", 2.675: "2.68", 2.665: "2.66", -0.125: "-0.12", 1.5e17: "15" + "0" * 16 + ".00",
              -1.25e20: "-125" + "0" * 18 + ".00", 0.0: "0.00", 1e-300: "0.00", 99999999999999984.0: "99999999999999984.00"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", sensors.two_decimals("v").alias("text")).collect()
    assert {r.v: r.text for r in rows} == values


def test_an_unclosed_quote_is_an_ordinary_character(spark):
    lines = {'4,"abc,c,1,2,3,4,5': ['4', '"abc', "c", "1", "2", "3", "4", "5"], '1,"a,b",c,2,x,y,z,w': ["1", "a,b", "c", "2", "x", "y", "z", "w"],
             '1,"a,b","c,2,x,y,z,w': ["1", "a,b", '"c', "2", "x", "y", "z", "w"], '1,"a ""q"" b",c,2,x,y,z,w': ["1", 'a "q" b', "c", "2", "x", "y", "z", "w"]}
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    for r in frame.select("line", orders.split_fields(F.col("line")).alias("f"), orders.field_count(F.col("line")).alias("n")).collect():
        assert list(r.f) == lines[r.line] and r.n == 8


def test_small_and_large_amounts_count(spark):
    total = lambda *amounts: spark.createDataFrame([(a,) for a in amounts], "a double").agg(orders.money_sum("a")).first()[0]
    assert total(0.0000001) == 1e-7
    assert total(0.1, 0.2, None) == 0.3
    assert total(1e30, 1.0) == 1e30
    assert total(None) is None


def test_times_do_not_depend_on_the_session_zone(spark, zone):
    # 05:30 and 06:30 UTC on 1 November 2026 are both half past one in New York; 02:30 on 8 March does not exist there.
    frame = spark.createDataFrame([(1793511000000000,), (1793514600000000,)], "m long").select(F.timestamp_micros("m").alias("t"))
    rows = frame.select(times.to_local_wall_clock(F.col("t"), "Asia/Calcutta").cast("string"), times.utc_date(F.col("t")).cast("string"),
                        orders.parse_order_time(F.lit("2026-03-0802:30:00")).cast("string")).collect()
    assert [tuple(r) for r in rows] == [("2026-11-01 11:00:00", "2026-11-01", "2026-03-08 02:30:00"),
                                        ("2026-11-01 12:00:00", "2026-11-01", "2026-03-08 02:30:00")]


START = datetime(2026, 5, 1)


def test_battery_trend_ignores_absurd_values_and_allows_flat_ones(spark):
    rows = [("drains", START + timedelta(days=d, hours=h), 12.0 - d / 2) for d in range(8) for h in range(5)]
    rows += [("drains", START + timedelta(days=3, hours=9), 1e9), ("drains", START + timedelta(days=5, hours=9), float("nan"))]
    rows += [("flat", START + timedelta(days=d), 9.0 - d * 1e-14) for d in range(8)]
    found = {r.beach: r for r in models.battery_depletion(
        spark.createDataFrame(rows, "beach string, event_time timestamp, battery_life double")).collect()}
    assert abs(found["drains"].slope_per_day + 0.5) < 0.02 and found["drains"].readings == 41
    assert abs(found["drains"].predicted_at - START - timedelta(days=12)) < timedelta(days=1)
    assert found["flat"].predicted_at is None


def test_beaches_without_a_measure_are_clustered_too(spark):
    features = [f"{kind}_{m}" for kind in ("mean", "spread") for m in models.MEASURES]
    rows = [(f"b{i}", 3, *(None if i == 0 and k in (1, 4) else float(i % 4 * 10 + k) for k in range(6))) for i in range(12)]
    profiles = spark.createDataFrame(rows, "beach string, days long, " + ", ".join(f"{f} double" for f in features))
    found = models.beach_clusters(profiles).collect()
    assert len(found) == 12 and {r.beach: r.mean_turbidity for r in found}["b0"] is None


def test_sessions_and_outages(spark):
    minutes = [0, 0, 30, 61, 200, 260, 321]
    readings = spark.createDataFrame([("a", START + timedelta(minutes=m)) for m in minutes] + [(None, START)], "beach string, event_time timestamp")
    at = lambda t: int((t - START).total_seconds() // 60)
    assert sorted((at(r.session_start), at(r.session_end), r.readings) for r in timeseries.sessions(readings).collect()) == [
        (0, 30, 3), (61, 61, 1), (200, 200, 1), (260, 260, 1), (321, 321, 1)]
    assert sorted((at(r.gap_start), at(r.gap_end), r.gap_s) for r in timeseries.outages(readings).collect()) == [(61, 200, 8340.0), (260, 321, 3660.0)]


def test_gaps_and_repeats_of_a_small_feed(spark):
    feed = topic_frame(spark, ["a", "b", "a"], start_offset=5).union(topic_frame(spark, ["c"], start_offset=11)).union(topic_frame(spark, ["a"], partition=1))
    assert [tuple(r) for r in feeds.offset_gaps(feed).collect()] == [("t", 0, 8, 10, 3)]
    repeated = feeds.repeated_payloads(feed).collect()
    assert [(bytes(r.value), r.copies, r.first_partition, r.first_offset) for r in repeated] == [(b"a", 3, 0, 5)]
    assert feeds.feed_health(feed).first().offset_span == 8


def test_places_are_split_at_the_first_comma(spark):
    texts = {"Oslo,Norway": ("Oslo", "Norway"), "Oslo": ("Oslo", None), "a,b,c": ("a", "b"), ",x": ("", "x"), " A , b ": (" A ", " b ")}
    rows = orders.split_places(spark.createDataFrame([(t,) for t in texts], "place string")).collect()
    assert {r.place: (r.city, r.country) for r in rows} == texts
