"""Publishing lines to a topic and loading CSV files as all-string columns."""

from pyspark.sql import functions as F

from shoreflow.sinks.topics import header_value, read_published
from shoreflow.sources.files import read_csv_strings
from shoreflow.sources.topics import Topic
from shoreflow.streaming.publish import bulk_publish


def test_bulk_publish_strips_and_counts(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, "  keep inner  spaces \r"), (2, "　\x1c"), (3, "plain"), (4, "\ttabbed ")],
        "line_id BIGINT, line STRING")
    sink = Topic.parquet(str(tmp_path / "topic"), name="lines")
    sent = bulk_publish(lines, sink, id_col="line_id", text_col="line")
    assert sent == 4
    got = {int(r.line_id): r.value for r in read_published(spark, sink, "lines").select(
        header_value("line_id").alias("line_id"), F.col("value").cast("string").alias("value")).collect()}
    assert got == {1: "keep inner  spaces", 2: "", 3: "plain", 4: "tabbed"}


def test_bulk_publish_of_nothing_sends_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "line_id BIGINT, line STRING")
    assert bulk_publish(empty, Topic.parquet(str(tmp_path / "t"), name="x"), id_col="line_id", text_col="line") == 0


def test_csv_files_read_as_strings(spark, tmp_path):
    path = tmp_path / "logs"
    path.mkdir()
    # Made-up flight-log file with a quoted comma, a short row, an empty field and a CR line end.
    (path / "a.csv").write_bytes(b'log_time,drone,lat,lon,alt,speed,battery,status\n'
                                 b'2026-05-01 00:00:00,D1,1,2,,3,40,"WARN, low link"\r\n'
                                 b'2026-05-01 00:01:00,D1,1\n'
                                 b'2026-05-01 00:02:00,D1,1,2,3,4,5,OK,extra\n')
    rows = read_csv_strings(spark, str(path)).collect()
    assert len(rows[0]) == 8 and len(rows) == 4
    assert rows[1]["_c4"] is None and rows[1]["_c7"] == "WARN, low link"
    assert rows[2]["_c3"] is None and rows[3]["_c7"] == "OK"
