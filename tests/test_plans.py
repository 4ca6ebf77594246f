"""Physical-plan properties that matter at scale."""

from frames import data_dir
from shoreflow.plans import orders, sensors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_is_narrow_and_python_free(spark):
    plan = _plan(sensors.validate_layout_b(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(sensors.connection_error_rate(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan


def test_totals_aggregate_partially_before_the_exchange(spark):
    plan = _plan(orders.order_totals(spark, data_dir("sf0.001")))
    assert plan.count("HashAggregate") >= 2 or plan.count("ObjectHashAggregate") >= 2


def test_quarantine_split_covers_every_row(spark, tmp_path):
    from shoreflow.plans.sensors import readings_b
    from shoreflow.sources.tables import feed_topic
    from shoreflow.streaming.quarantine import sensor_quarantine_job

    base = data_dir("sf0.001")
    sensor_quarantine_job(spark, feed_topic(base, "sensor_feed_b"), str(tmp_path / "clean"), str(tmp_path / "q"))
    clean, quarantined = spark.read.parquet(str(tmp_path / "clean")), spark.read.parquet(str(tmp_path / "q"))
    assert clean.count() + quarantined.count() == readings_b(spark, base).count()
    assert clean.join(quarantined, ["partition", "offset"]).count() == 0
    assert clean.where("water_temperature_status != 'ok'").count() == 0


def test_sizing_for_input_scales_partitions():
    from shoreflow.session import sizing_for_input

    small, large = sizing_for_input(10 * 2**20), sizing_for_input(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
