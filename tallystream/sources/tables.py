"""Batch readers of the three topic/file tables, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallystream import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_messages(spark: SparkSession, path: str) -> DataFrame:
    """The input topic as a table: one row per message."""
    return spark.read.schema(schemas.ORDER_MESSAGE).parquet(path)


def read_total_messages(spark: SparkSession, path: str) -> DataFrame:
    """The output topic as a table: one row per emitted total."""
    return spark.read.schema(schemas.TOTAL_MESSAGE).parquet(path)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replay files as a table: one row per text line."""
    return spark.read.schema(schemas.ORDER_LINE).parquet(path)


def read_job_runs(spark: SparkSession, path: str) -> DataFrame:
    """The log of job runs: one row per start."""
    return spark.read.schema(schemas.JOB_RUN).parquet(path)


def written_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
