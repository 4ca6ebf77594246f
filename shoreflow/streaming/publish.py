"""Publishing text lines to a topic, one message per line, with a count of what was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoreflow.functions.text import strip_unicode_space
from shoreflow.sinks.topics import as_messages, write_messages
from shoreflow.sources.topics import Topic


def bulk_publish(lines: DataFrame, sink: Topic, id_col: str, text_col: str) -> int:
    """Publish each line, stripped of surrounding Unicode white space, as one unkeyed message.

    Blank lines are still sent. Each message carries its source id in the
    ``line_id`` header. Returns the number of messages written, observed on
    the write itself (no second pass over the data). A failed write raises,
    failing the job.
    """
    observation = Observation("published")
    headers = F.array(F.struct(F.lit("line_id").alias("key"),
                               F.col(id_col).cast("string").cast("binary").alias("value")))
    messages = as_messages(lines, strip_unicode_space(F.col(text_col)), sink.name, headers=headers)
    counted = messages.observe(observation, F.count(F.lit(1)).alias("sent"))
    write_messages(counted, sink)
    return int(observation.get.get("sent", 0))
