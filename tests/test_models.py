"""Sensor models against brute-force fits on small made-up readings."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

from shoreflow.operators import models

START = datetime(2026, 5, 1)
B_SCHEMA = ("timestamp TIMESTAMP, timestamp_status STRING, beach STRING, beach_status STRING, "
            "water_temperature DOUBLE, water_temperature_status STRING, turbidity DOUBLE, turbidity_status STRING, "
            "battery_life DOUBLE, battery_life_status STRING")


def _b_rows(beach, hours, temp_of_hour, turbidity=100.0, battery=10.0):
    return [(START + timedelta(hours=h, minutes=m), "ok", beach, "ok", temp_of_hour(h) + (m - 15) / 100.0, "ok",
             turbidity, "ok", battery, "ok") for h in hours for m in (10, 20)]


def test_forecast_matches_least_squares_on_all_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _b_rows("north", range(30), lambda h: 10 + 0.5 * h) + _b_rows("south", [3], lambda h: 7.0)
    # Odd rows that must not enter the fit: bad status and NaN.
    rows.append((START, "ok", "north", "ok", None, "Error", 1.0, "ok", 1.0, "ok"))
    rows.append((START, "ok", "north", "ok", float("nan"), "ok", 1.0, "ok", 1.0, "ok"))
    out = {r.beach: r for r in models.temperature_forecast(spark.createDataFrame(rows, B_SCHEMA)).collect()}
    hours = np.arange(30)
    means = np.array([10 + 0.5 * h - 0.0 for h in hours])
    slope, intercept = np.polyfit(hours, means, 1)
    assert math.isclose(out["north"].forecast_temperature, slope * 30 + intercept, rel_tol=1e-9)
    assert out["north"].hours_used == 30
    assert out["north"].holdout_error < 1e-9 and math.isclose(out["north"].naive_holdout_error, 0.5)
    assert out["south"].forecast_temperature == 7.0 and out["south"].slope_per_hour == 0.0
    assert out["south"].holdout_error is None


def test_anomaly_scores_match_brute_force_median_and_mad(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        temp = rng.uniform(10, 20) if i != 7 else 95.0
        rows.append(("B", 0, i, START + timedelta(hours=rng.choice([3, 3, 4]), minutes=i), "pier", temp,
                     rng.uniform(0, 100), 1e9 if i == 9 else rng.uniform(5, 12), 1, True))
    schema = ("layout STRING, partition INT, offset BIGINT, event_time TIMESTAMP, beach STRING, "
              "water_temperature DOUBLE, turbidity DOUBLE, battery_life DOUBLE, measurement_id BIGINT, valid BOOLEAN")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.offset: r for r in models.anomaly_scores(spark.createDataFrame(rows, schema)).collect()}

    def quantile(values, q):
        ordered = sorted(values)
        return ordered[max(math.ceil(q * len(ordered)) - 1, 0)]

    for hour in (3, 4):
        group = [r for r in rows if r[3].hour == hour]
        for k, name in ((5, "water_temperature"), (6, "turbidity"), (7, "battery_life")):
            values = [r[k] for r in group]
            med = quantile(values, 0.5)
            sigma = (quantile(values, 0.75) - quantile(values, 0.25)) / 1.349
            for r in group:
                assert math.isclose(getattr(got[r[2]], f"z_{name}"), (r[k] - med) / sigma, rel_tol=1e-9)
    assert max(got.values(), key=lambda r: abs(r.z_water_temperature)).offset == 7


def test_clusters_separate_distinct_profiles(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = []
    for b in range(6):
        warm = b < 3
        for d in range(5):
            rows += _b_rows(f"beach{b}", [24 * d + 12], lambda h: (28.0 if warm else 8.0) + b * 0.1,
                            turbidity=100.0 if warm else 2000.0, battery=9.0 + d * 0.01)
    profiles = models.beach_daily_profiles(spark.createDataFrame(rows, B_SCHEMA))
    clusters = {r.beach: r.cluster for r in models.beach_clusters(profiles, k=2).collect()}
    assert len({clusters[f"beach{b}"] for b in range(3)}) == 1
    assert len({clusters[f"beach{b}"] for b in range(3, 6)}) == 1
    assert clusters["beach0"] != clusters["beach5"]


def test_battery_depletion_crossing_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = "beach STRING, event_time TIMESTAMP, battery_life DOUBLE"
    rows = [("pier", START + timedelta(days=d), 12.0 - 0.5 * d) for d in range(6)]
    rows += [("pier", START + timedelta(days=2), 1e9), ("cove", START, 9.0), ("cove", START + timedelta(days=1), 9.5)]
    out = {r.beach: r for r in models.battery_depletion(spark.createDataFrame(rows, schema), 6.0).collect()}
    assert math.isclose(out["pier"].slope_per_day, -0.5, rel_tol=1e-9)
    assert abs((out["pier"].predicted_at - (START + timedelta(days=12))).total_seconds()) < 1
    assert out["cove"].predicted_at is None
