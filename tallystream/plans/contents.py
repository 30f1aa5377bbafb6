"""What order messages carry beside the four order fields: other keys, and lists of items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER
from tallystream.functions import json_fields as J
from tallystream.operators.replay import allow_duplicate_keys
from tallystream.plans.common import backfill_orders, messages


def order_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key of the messages that are JSON objects, by kind of value, with count and first and last arrival.

    A key repeated within one object counts once, with its last value.
    """
    allow_duplicate_keys(spark)
    parsed = messages(spark, data_dir).select("msg_ts", F.from_json("value", "variant", J.STRICT_JSON).alias("v"))
    objects = parsed.where(F.schema_of_variant("v").startswith("OBJECT"))
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    name = F.schema_of_variant("value")
    kind = (
        F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null").otherwise("number")
    )
    return fields.groupBy(F.col("key").alias("field"), kind.alias("kind")).agg(
        F.count("*").alias("messages"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )


def product_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and orders per product and hour, from the item lists of well-formed orders.

    A text that arrives again is a retry and counts once, by its first arrival.  An item needs a
    string ``sku`` and a whole number ``qty`` of up to 64 bits; others are skipped.
    """
    allow_duplicate_keys(spark)
    orders = backfill_orders(spark, data_dir).where(~F.col("malformed"))
    items = J.parse_object(F.col("value"), ["items"])["items"]
    listed = orders.withColumn("items", F.when(F.schema_of_variant(items).startswith("ARRAY"), F.try_variant_get(items, "$", "array<variant>"))).where(F.size("items") > 0)
    # Only texts with items are compared, by digest.  An order's time can depend on its arrival.
    arrival = F.struct(*ARRIVAL_ORDER)
    digest = F.unhex(F.sha2("value", 256)).alias("_text")
    hour = F.timestamp_millis(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(3_600_000)))
    sku, qty = F.try_variant_get("item", "$.sku", "variant"), F.try_variant_get("item", "$.qty", "variant")
    sold = listed.select(digest, arrival.alias("_arrival"), hour.alias("hour_start"), F.explode("items").alias("item")).where(
        F.schema_of_variant("item").startswith("OBJECT") & J.is_string(sku) & (J.json_type(qty) == "BIGINT")
    )
    sold = sold.select("_text", "_arrival", "hour_start", J.scalar_text(sku).alias("sku"), F.try_variant_get(qty, "$", "long").alias("qty"))
    each = sold.groupBy("_text", "_arrival", "hour_start", "sku").agg(F.sum("qty").alias("units"))
    first = each.groupBy("_text", "sku").agg(F.min(F.struct("_arrival", "hour_start", "units")).alias("_first"))
    return first.groupBy("_first.hour_start", "sku").agg(F.sum("_first.units").alias("units"), F.count("*").alias("orders"))
