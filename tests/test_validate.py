"""Field validation of sensor lines, table-driven over edge cases."""

import math

import pytest

from messages import topic_frame
from shoreflow.operators.sensors import validate_layout_a, validate_layout_b

OK, ERR, BAD = "ok", "Error", "Sensor Malfunctions"

# Made-up sensor lines for the test; each row: line, expected water_temperature (value, status).
TEMPERATURE_CASES = [
    ("-10", -10.0, OK), ("99", 99.0, OK), (".5", 0.5, OK), ("+1.", 1.0, OK),
    ("-10.01", None, BAD), ("99.01", None, BAD), ("1e2", None, BAD), ("inf", None, BAD), ("-inf", None, BAD),
    ("INFINITY", None, BAD), ("nan", "nan", OK), ("-nan", "nan", OK), ("NaN", "nan", OK),
    ("n/a", None, ERR), ("1.5d", None, ERR), ("0x1p3", None, ERR), ("1_000", None, ERR), ("", None, None),
    ("１２", None, ERR),
]


def _line_a(temperature: str) -> str:
    return f"2026-05-01T10:00:00 North {temperature} 10 5 123"


@pytest.mark.parametrize("token,value,status", [c for c in TEMPERATURE_CASES if c[2] is not None])
def test_temperature_rules(spark, token, value, status):
    row = validate_layout_a(topic_frame(spark, [_line_a(token)])).collect()[0]
    assert row.water_temperature_status == status
    if value == "nan":
        assert math.isnan(row.water_temperature)
    else:
        assert row.water_temperature == value


def test_layout_a_fields(spark):
    # Made-up lines exercising every field rule of layout A.
    lines = [
        "2026-05-01T10:00:00 North Beach21.5 5000 -3 +7",
        "not-a-time Pier 20 5000.01 1e9 007",
        "10:00:00 Cove 20 -1 low 12.0",
        "t b 20 -inf 5 Beach42",
        "t\tb  20  10 5 1 extra tokens",
        "t b 20 10 5",
        "",
        "Error in Connection ",
        "t b 20 10 5 99999999999999999999",
    ]
    rows = validate_layout_a(topic_frame(spark, lines)).orderBy("offset").collect()
    assert len(rows) == len(lines)
    r = rows[0]
    assert (r.water_temperature, r.turbidity, r.battery_life, r.measurement_id) == (21.5, 5000.0, -3.0, 7)
    r = rows[1]
    assert r.timestamp == "not-a-time" and r.timestamp_status == OK
    assert r.turbidity_status == BAD and r.turbidity is None
    assert r.battery_life == 1e9 and r.measurement_id == 7
    r = rows[2]
    assert r.battery_life_status == ERR and r.measurement_id_status == ERR and r.turbidity == -1.0
    r = rows[3]
    assert r.turbidity == float("-inf") and r.turbidity_status == OK and r.measurement_id_status == ERR
    r = rows[4]
    assert (r.timestamp, r.beach, r.water_temperature, r.turbidity, r.battery_life, r.measurement_id) == \
        ("t", "b", 20.0, 10.0, 5.0, 1)
    r = rows[5]
    assert r.measurement_id_status == ERR and r.battery_life_status == OK
    r = rows[6]
    assert all(getattr(r, f"{f}_status") == ERR for f in
               ("timestamp", "beach", "water_temperature", "turbidity", "battery_life", "measurement_id"))
    r = rows[7]
    assert r.timestamp == "Error" and r.beach == "in" and r.water_temperature_status == ERR
    assert rows[8].measurement_id_status == ERR


def test_sentinels_and_nulls_are_dropped(spark):
    lines = ["Error in Connection", None, "error in connection", "t b 1 1 1 1"]
    rows = validate_layout_a(topic_frame(spark, lines)).collect()
    assert sorted(r.offset for r in rows) == [2, 3]


def test_invalid_utf8_is_validated_as_text(spark):
    # Made-up payload with invalid UTF-8 bytes inside the beach token.
    payload = b"t North\xff\xfe 20 10 5 1"
    row = validate_layout_a(topic_frame(spark, [payload])).collect()[0]
    assert row.beach == "North��" and row.measurement_id == 1


ISO_CASES = [
    ("2026-05-01T10:00:00", "2026-05-01 10:00:00"),
    ("2026-05-01T10:00:00.1234567", "2026-05-01 10:00:00.123456"),
    ("2026-05-01T10:00:00Z", "2026-05-01 10:00:00"),
    ("2026-05-01T10:00:00+05:30", "2026-05-01 04:30:00"),
    ("2026-05-01T10:00-0130", "2026-05-01 11:30:00"),
    ("2026-05-01T10+02", "2026-05-01 08:00:00"),
    ("2026-05", "2026-05-01 00:00:00"),
    ("2026", "2026-01-01 00:00:00"),
    ("2026-05-01", "2026-05-01 00:00:00"),
    ("2026-02-30T08:00:00", None),
    ("10:00:00", None),
    ("2026-05-01t10:00:00", None),
    ("2026-05-01T24:00:00", None),
    ("2026-05-01T10:00:60", None),
    ("2026-5-1", None),
    ("null", None),
    ("20260501T100000", None),
]


@pytest.mark.parametrize("text,expected", ISO_CASES)
def test_layout_b_timestamps(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    row = validate_layout_b(topic_frame(spark, [f"{text} 20 10 5 North 1"])).collect()[0]
    if expected is None:
        assert row.timestamp_status == ERR and row.timestamp is None
    else:
        assert row.timestamp_status == OK
        assert str(row.timestamp) == expected


def test_layout_b_positions(spark):
    # Made-up layout B lines: Beach is stripped from the id, not from the temperature.
    rows = validate_layout_b(topic_frame(spark, [
        "2026-05-01T10:00:00 Beach21.5 10 5 North Beach42",
        "2026-05-01T10:00:00 21.5 10 5 North 42",
    ])).orderBy("offset").collect()
    assert rows[0].water_temperature_status == ERR and rows[0].measurement_id == 42
    assert rows[1].beach == "North" and rows[1].raw_data == "2026-05-01T10:00:00 21.5 10 5 North 42"


def test_validation_keeps_row_count(spark):
    lines = [f"t b {i} {i} {i} {i}" for i in range(50)] + ["", "x", None, "Error in Connection"]
    frame = topic_frame(spark, lines)
    assert validate_layout_a(frame).count() == 52
    assert validate_layout_b(frame).count() == 52


def test_encoded_lines_validate_back(spark):
    from datetime import datetime

    from shoreflow.operators.sensors import encode_sensor_lines

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    readings = spark.createDataFrame(
        [("North", datetime(2026, 5, 1, 10, 0, 0, 120000), 21.005, 5000.0, 2.675, 42),
         ("South", datetime(2026, 5, 1, 11, 0, 0), -9.999, 0.0, None, 7)],
        "beach STRING, event_time TIMESTAMP, water_temperature DOUBLE, turbidity DOUBLE, battery_life DOUBLE, "
        "measurement_id BIGINT")
    for layout, validate in (("A", validate_layout_a), ("B", validate_layout_b)):
        lines = [r.line for r in encode_sensor_lines(readings, layout).orderBy("measurement_id").collect()]
        rows = validate(topic_frame(spark, lines)).orderBy("offset").collect()
        assert [r.measurement_id for r in rows] == [7, 42]
        assert rows[1].water_temperature == 21.0 and rows[1].battery_life == 2.68 and rows[1].beach == "North"
        assert rows[0].battery_life_status == ERR and rows[0].water_temperature == -10.0
    assert lines[1].startswith("2026-05-01T10:00:00.120000")


def _python_fields(text, layout):
    """The validation rules stated in plain Python: str.split tokens, float, int and datetime."""
    from test_properties import python_int64, python_iso, python_measure

    toks = text.split()

    def tok(i):
        return toks[i] if i < len(toks) else None

    if layout == "A":
        ts, beach, temp, turb, batt, ident = (tok(i) for i in range(6))
        temp = temp.replace("Beach", "") if temp is not None else None
        timestamp = (ts, OK if ts is not None else ERR)
    else:
        ts, temp, turb, batt, beach, ident = (tok(i) for i in range(6))
        ident = ident.replace("Beach", "") if ident is not None else None
        parsed = python_iso(ts)
        timestamp = (parsed, OK if parsed is not None else ERR)
    out = {"timestamp": timestamp, "beach": (beach, OK if beach is not None else ERR)}
    for name, token, low, high in (("water_temperature", temp, -10, 99), ("turbidity", turb, None, 5000),
                                   ("battery_life", batt, None, None)):
        value = python_measure(token)
        if value is None:
            out[name] = (None, ERR)
        elif not math.isnan(value) and ((low is not None and value < low) or (high is not None and value > high)):
            out[name] = (None, BAD)
        else:
            out[name] = (value, OK)
    value = python_int64(ident)
    out["measurement_id"] = (value, OK if value is not None else ERR)
    return out


@pytest.mark.parametrize("layout", ["A", "B"])
def test_feeds_validate_like_plain_python(spark, layout):
    from frames import data_dir
    from shoreflow.sources.tables import read_feed

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    feed = read_feed(spark, data_dir("odd"), "sensor_feed_a" if layout == "A" else "sensor_feed_b")
    validate = validate_layout_a if layout == "A" else validate_layout_b
    texts = {(r.partition, r.offset): bytes(r.value).decode("utf-8", "replace") for r in feed.collect()
             if r.value is not None and bytes(r.value) != b"Error in Connection"}
    rows = validate(feed).collect()
    assert len(rows) == len(texts)
    for row in rows:
        for field, (value, status) in _python_fields(texts[(row.partition, row.offset)], layout).items():
            got = getattr(row, field)
            assert getattr(row, f"{field}_status") == status, (row, field)
            assert got == value or (isinstance(value, float) and math.isnan(value) and math.isnan(got)), (row, field)
