"""Approximate summaries against exact answers, within their stated tolerances."""

import math

from pyspark.sql import functions as F

from frames import data_dir
from shoreflow.operators.validate import OK
from shoreflow.plans import feeds, orders, sensors


def _quantile_misses(result, rows, group, value, quantiles):
    values = {}
    for r in rows.select(group, value).collect():
        values.setdefault(r[0], []).append(r[1])
    misses = 0
    for r in result.collect():
        xs = sorted(values[r[group]])
        n = len(xs)
        assert r["n"] == n
        for name, q in quantiles.items():
            low, high = xs.index(r[name]) + 1, n - xs[::-1].index(r[name])
            if not low - 0.01 * n <= math.ceil(q * n) <= high + 0.01 * n:
                misses += 1
    return misses


def test_quantiles_are_within_one_percent_of_rank(spark):
    base = data_dir("odd")
    temps = sensors.readings_b(spark, base).where(
        (F.col("beach_status") == OK) & (F.col("water_temperature_status") == OK) & ~F.isnan("water_temperature"))
    assert _quantile_misses(feeds.approx_temperature_quantiles(spark, base), temps, "beach", "water_temperature",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99}) == 0
    amounts = orders.parse_orders(spark, base).where(F.col("order_amount").isNotNull())
    assert _quantile_misses(feeds.approx_order_amount_quantiles(spark, base), amounts, "order_country_name",
                            "order_amount", {"p50": 0.5, "p95": 0.95}) == 0


def test_weekly_answers_come_from_daily_summaries(spark, tmp_path):
    from shoreflow.operators import summaries
    from shoreflow.plans import jobs

    base = data_dir("odd")
    exact, ids = {}, {}
    for r in sensors.unified_sensor_table(spark, base).where("beach is not null and event_time is not null").select(
            "beach", F.to_date(F.date_trunc("week", "event_time")).alias("week"), "measurement_id", "water_temperature").collect():
        exact.setdefault((r[0], r[1]), []).append(r[3])
        ids.setdefault((r[0], r[1]), set()).add(r[2])
    answers = jobs.period_summary_job(spark, base).collect()
    assert {(r.beach, r.week_start) for r in answers} == set(exact)
    for r in answers:
        key = (r.beach, r.week_start)
        values = sorted(t for t in exact[key] if t is not None and not math.isnan(t))
        assert r.readings == len(exact[key]) and abs(r.est_distinct_ids - len(ids[key] - {None})) <= 0.05 * len(ids[key] - {None})
        if not values:
            assert r.median_temperature is None
            continue
        n, low = len(values), values.index(r.median_temperature) + 1
        assert low - 0.01 * n <= math.ceil(n / 2) <= low + values.count(r.median_temperature) - 1 + 0.01 * n

    # New readings of a day replace its summary alone.
    readings = spark.sql("""select 'north' as beach, timestamp'2026-05-04' + make_dt_interval(id) as event_time, id as measurement_id,
                            double('nan') as water_temperature from range(3)""")
    summaries.write_summaries(readings, str(tmp_path))
    kept = {f.name: f.stat().st_mtime_ns for f in tmp_path.glob("day=2026-05-0[46]/*.parquet")}
    summaries.write_summaries(readings.union(readings).where("event_time = timestamp'2026-05-05'"), str(tmp_path))
    assert {f.name: f.stat().st_mtime_ns for f in tmp_path.glob("day=2026-05-0[46]/*.parquet")} == kept
    week = summaries.weekly_answers(spark.read.schema(summaries.SUMMARY).parquet(str(tmp_path))).first()
    assert (week.readings, round(week.est_distinct_ids), week.median_temperature) == (4, 3, None)
