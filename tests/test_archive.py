"""Checking and repairing a topic's archive, and storing documents by id."""

from pyspark.sql import functions as F

from frames import data_dir
from messages import topic_frame
from shoreflow.operators.archive import archive_findings, repaired_archive
from shoreflow.sources.tables import read_feed


def test_each_kind_of_fault_is_found(spark):
    topic = topic_frame(spark, [f"m{i}" for i in range(2000)] + [None, "same", "same"])
    other = topic_frame(spark, ["x"], start_offset=5000)
    at = lambda *own: F.col("offset").isin(*own)
    archive = (topic.where(~at(3, 1999)).union(topic.where(at(7, 7, 8))).union(topic.where(at(8))).union(other).union(other)
               .withColumn("value", F.when(at(900), F.lit("M900").cast("binary")).when(at(2000), F.lit("").cast("binary")).otherwise(F.col("value")))
               .union(topic.where(at(9)).withColumn("timestamp", F.col("timestamp") + F.expr("interval 1 microsecond"))))
    found = {(r.offset, r.finding, r.archived) for r in archive_findings(topic, archive.repartition(3)).collect()}
    assert found == {(3, "lost", 0), (1999, "lost", 0), (7, "repeated", 2), (8, "repeated", 3), (5000, "added", 2), (900, "altered", 1),
                     (2000, "altered", 1), (9, "altered", 2)}
    assert archive_findings(topic, topic.orderBy(F.desc("offset"))).count() == 0
    assert archive_findings(topic, topic.limit(0)).where("finding = 'lost'").count() == 2003


def test_nothing_is_wrong_with_a_repaired_archive(spark, tmp_path):
    topic = read_feed(spark, data_dir("odd"), "order_feed")
    repaired_archive(topic).write.parquet(f"{tmp_path}/archive")
    assert archive_findings(topic, spark.read.parquet(f"{tmp_path}/archive")).count() == 0
