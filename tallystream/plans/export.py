"""Input messages exported as replay files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER, shared_dir, written_once
from tallystream.functions import json_fields as J
from tallystream.operators import replay as R
from tallystream.operators.ordering import in_order, numbered
from tallystream.plans.common import messages


def export_replay_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the messages that a replay accepts as JSON lines, one file for each hour of arrival.

    ``files`` in ``output_dir`` gets a folder for each hour, whose text files hold its lines in name
    order.  ``set_aside`` gets all other messages, with their raw text, as a table.  A message is
    exported without white space around it, and with spaces for line breaks inside.  Returns the
    exported lines with their hour, line number and place on the topic.
    """
    R.allow_duplicate_keys(spark)
    msgs = messages(spark, data_dir)
    judged = R.classify_lines(msgs.withColumn("line", R.trimmed(F.col("value"))))
    judged = J.evaluate_once(judged, F.col("source_time").isNotNull(), "good")
    one_line = F.replace(F.replace("line", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    # Judged and put in one line once; all outputs read what was written.
    value = F.when(F.col("good"), one_line).otherwise(F.col("value")).alias("value")
    judged = written_once(judged.select(*[c for c in msgs.columns if c != "value"], value, "good"), "export")
    root = output_dir or shared_dir(spark, "export")
    judged.where(~F.col("good")).drop("good").write.mode("errorifexists").parquet(root + "/set_aside")

    good = numbered(judged.where("good").select(*ARRIVAL_ORDER, "value"), list(ARRIVAL_ORDER), "_n").withColumn("file_hour", F.date_trunc("hour", "msg_ts"))
    hours = good.groupBy("file_hour").agg(F.min("_n").alias("_first"))  # hours follow each other in arrival order
    lines = good.join(F.broadcast(hours), "file_hour").select(
        "file_hour",
        (F.col("_n") - F.col("_first") + 1).alias("line_no"),
        "msg_partition",
        "msg_offset",
        F.col("value").alias("line"),
    )
    text = in_order(lines, "file_hour", "line_no").select("file_hour", F.col("line").alias("value"))
    text.write.mode("errorifexists").partitionBy("file_hour").text(root + "/files")
    return lines
