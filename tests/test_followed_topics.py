"""Jobs that carry state from batch to batch: any cut into batches and any restart gives what one batch gives."""

import json
import os
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from messages import BASE_TIME
from shoreflow.plans import jobs as plans
from shoreflow.sources.topics import TOPIC_SCHEMA, Topic
from shoreflow.streaming import alerts, confirmations, history
from test_streaming import ONCE, _feed_files, _run, _stage


def rows(df):
    return Counter(repr(tuple(r)) for r in df.collect())  # as text, in which NaN equals NaN


def in_parts(spark, folder, messages, parts):
    """``messages`` (sorted by arrival) as a topic of ``parts`` files, which a stream reads one after the other."""
    os.makedirs(folder)
    size = -(-len(messages) // parts)
    for i in range(parts):
        part = f"{folder}-parts/{i}"
        spark.createDataFrame(messages[i * size:(i + 1) * size], TOPIC_SCHEMA).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(f"{part}/{name}", f"{folder}/{i:03d}.parquet")
        os.utime(f"{folder}/{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return Topic.parquet(folder)


def test_alerts_do_not_depend_on_batches_and_are_published_once(spark, tmp_path):
    staged, topic_dir = _stage(spark, tmp_path, "sensor_feed_b")
    table, published = str(tmp_path / "alerts"), Topic.parquet(str(tmp_path / "published"), name=alerts.ALERT_TOPIC)
    for parts in ([0, 1], [], [2, 3]):
        _feed_files(staged, topic_dir, parts)
        _run(alerts.sensor_alert_job(spark, Topic.parquet(topic_dir), table, published, str(tmp_path / "ckpt"), trigger=ONCE, max_per_trigger=1))
    found = alerts.read_alerts(spark, table)
    assert rows(found) == rows(plans.sensor_alert_job(spark, data_dir("sf0.001")))
    events = Counter(json.loads(r.v)["event"] for r in spark.read.parquet(published.path).select(F.col("value").cast("string").alias("v")).collect())
    assert events == {"opened": found.count(), "closed": found.where("closed_at is not null").count()}


@pytest.mark.parametrize("parts", [1, 7])
def test_alerts_equal_a_plain_version(spark, tmp_path, parts):
    random.seed(3)
    messages, state, want = [], {}, []
    for i in range(140):
        place, kind = random.choice("xyz"), random.choice(["20.0", "20.0", "500", "bad"])
        time = BASE_TIME + timedelta(minutes=i // 3)  # several messages share a time
        messages.append((None, f"2026-05-01T00:00:00 {kind} 1.0 9.0 {place} 12345".encode(), "t", i % 3, i, time, 0))
        if kind == "500":
            if place not in state:
                state[place] = [i % 3, i, place, time, None, 0]
                want.append(state[place])
            state[place][-1] += 1
        elif place in state:
            state.pop(place)[4] = time
    topic = in_parts(spark, str(tmp_path / "topic"), messages, parts)
    _run(alerts.sensor_alert_job(spark, topic, f"{tmp_path}/a", Topic.parquet(f"{tmp_path}/p"), f"{tmp_path}/c", trigger=ONCE, max_per_trigger=1))
    assert rows(alerts.read_alerts(spark, f"{tmp_path}/a")) == Counter(repr(tuple(own)) for own in want)


def test_unconfirmed_readings_do_not_depend_on_batches(spark, tmp_path):
    random.seed(7)
    feeds = {"a": [], "b": []}
    for i in range(900):
        sent = BASE_TIME + timedelta(minutes=7 * i)
        event = sent - timedelta(seconds=random.choice([0, 1, 60, 4000, 80_000, 86_400, 90_000, -50]))
        place = random.choice(["north", "south"])
        feed = random.choice("aab")
        line = f"{event.isoformat()} {place} 20 1 9 12345" if feed == "a" else f"{event.isoformat()} 20 1 9 {place} 12345"
        feeds[feed].append((None, line.encode(), feed, 0, i, sent, 0, place, event))
    good = {k: [m for m in own if timedelta(0) <= m[5] - m[8] <= timedelta(hours=24)] for k, own in feeds.items()}
    closed = min(max(m[8] for m in own) for own in good.values()) - timedelta(hours=24, minutes=10)
    want = {m[4] for m in good["a"] if m[8] < closed
            and not any(o[7] == m[7] and abs(o[8] - m[8]) <= timedelta(minutes=10) for o in good["b"])}
    for name, parts in (("one", (1, 1)), ("many", (6, 6)), ("uneven", (2, 5))):
        topics = [in_parts(spark, f"{tmp_path}/{name}-{k}", [m[:7] for m in feeds[k]], n) for k, n in zip("ab", parts)]
        _run(confirmations.unconfirmed_readings_job(spark, *topics, f"{tmp_path}/{name}-r", f"{tmp_path}/{name}-s", f"{tmp_path}/{name}-c",
                                                    trigger=ONCE, max_per_trigger=1))
        got = [r.offset for r in spark.read.schema(confirmations.PENDING).parquet(f"{tmp_path}/{name}-r").collect()]
        assert sorted(got) == sorted(want) and len(want) > 100
    last = max(int(f.split("=")[1]) for f in os.listdir(f"{tmp_path}/many-s/progress"))
    progress = {r.layout: r for r in spark.read.parquet(f"{tmp_path}/many-s/progress/batch_id={last}").collect()}
    for layout, own in feeds.items():
        assert progress[layout.upper()].late == sum(m[5] - m[8] > timedelta(hours=24) for m in own)
        assert progress[layout.upper()].future_dated == sum(m[5] < m[8] for m in own)
    slots = spark.read.parquet(f"{tmp_path}/many-s/slots/batch_id={last}").count()
    assert slots < 0.6 * len(good["b"])  # readings that can no longer matter are forgotten


def test_status_history_is_the_same_in_any_order(spark, tmp_path):
    want = rows(plans.beach_status_history_job(spark, data_dir("sf0.001")))
    staged, topic_dir = _stage(spark, tmp_path, "sensor_feed_b")
    for parts in ([3], [1, 2], [0]):
        _feed_files(staged, topic_dir, parts)
        _run(history.beach_status_history_job(spark, Topic.parquet(topic_dir), str(tmp_path / "h"), str(tmp_path / "ckpt"), trigger=ONCE, max_per_trigger=1))
    found = history.read_history(spark, str(tmp_path / "h"))
    assert rows(found) == want
    periods = sorted(found.collect())
    for before, after in zip(periods, periods[1:]):
        if before.beach == after.beach:
            assert before.valid_to == after.valid_from and before.status != after.status
