"""The span join against comparing every point with every span."""

import random
from datetime import datetime, timedelta

from shoreflow.operators.spans import within_spans

START = datetime(2026, 5, 1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_points_find_their_span(spark):
    random.seed(11)
    spans, points = [], [(None, at(5), -1), ("north", None, -2), ("elsewhere", at(5), -3)]
    for place in ("north", "south"):
        borders = sorted(random.sample(range(0, 90_000, 100), 60))
        # Some spans touch, some are empty, one is longer than a day, and the last has no end.
        spans += [(place, at(a), at(b if i % 3 else a + 50), i) for i, (a, b) in enumerate(zip(borders, borders[1:]))]
        spans += [(place, at(100_000), at(100_000), 90), (place, at(100_000), at(200_000), 91), (place, at(200_000), None, 92)]
        points += [(place, at(s), i) for i, s in enumerate([*borders, *random.choices(range(-500, 400_000), k=400), 99_999, 100_000, 199_999, 200_000])]
    spans += [(None, at(0), None, 93), ("north", None, at(9), 94)]
    found = within_spans(spark.createDataFrame(points, "place string, t timestamp, id int"),
                         spark.createDataFrame(spans, "place string, start timestamp, end timestamp, number int"), "place", "t")
    want = {(p, t, i, n) for p, t, i in points for q, a, b, n in spans if p and p == q and t and a and a <= t and (b is None or t < b)}
    got = [(r.place, r.t, r.id, r.span.number) for r in found.collect()]
    assert set(got) == want and len(got) == len(want) > 600


def test_no_points_or_no_spans(spark):
    points = spark.createDataFrame([("north", at(0))], "place string, t timestamp")
    spans = spark.createDataFrame([("north", at(0), None)], "place string, start timestamp, end timestamp")
    assert within_spans(points, spans, "place", "t").count() == 1
    assert within_spans(points.limit(0), spans, "place", "t").count() == 0
    assert within_spans(points, spans.limit(0), "place", "t").count() == 0
