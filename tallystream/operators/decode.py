"""Decoding order messages into typed order fields.

A message is one JSON order object.  Fields are read as VARIANT so that their
JSON type decides: ``order_id``, ``timestamp`` and ``country`` accept any
scalar (numbers and booleans keep their JSON text); ``amount`` accepts a number
or a numeric string and defaults to 0.0 when absent, null or empty.  Anything
else makes the whole message malformed, and a malformed message is replaced by
the sentinel order ``("ERROR", now, "UNKNOWN", 0.0)`` - never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import SENTINEL_ORDER_ID, UNKNOWN_COUNTRY, resolve_now
from tallystream.functions import json_fields as J
from tallystream.functions.timestamps import iso_utc_millis_text

ORDER_FIELDS = ["order_id", "timestamp", "country", "amount"]

_P = "_order"


def parsed_fields(value: Column) -> Column:
    """The order object of a message as a struct of VARIANT fields."""
    return J.parse_object(value, ORDER_FIELDS)


def raw_order_columns(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the untouched decode: field texts, amount kind and value, and ``malformed``.

    Columns added: ``raw_order_id``, ``raw_timestamp``, ``raw_country``,
    ``amount_kind``, ``raw_amount``, ``is_object``, ``malformed``.
    """
    p = F.col(_P)
    out = J.evaluate_once(df, parsed_fields(F.col(value_col)), _P)
    kind = J.amount_kind(p["amount"])
    bad_field = (
        J.is_container(p["order_id"])
        | J.is_container(p["timestamp"])
        | J.is_container(p["country"])
        | (kind == "rejected")
    )
    is_obj = J.is_object(p)
    return out.select(
        *df.columns,
        F.coalesce(is_obj, F.lit(False)).alias("is_object"),
        J.written_text(F.col(value_col), p["order_id"], "order_id").alias("raw_order_id"),
        J.written_text(F.col(value_col), p["timestamp"], "timestamp").alias("raw_timestamp"),
        J.written_text(F.col(value_col), p["country"], "country").alias("raw_country"),
        F.when(is_obj, kind).alias("amount_kind"),
        J.amount_value(p["amount"], kind).alias("raw_amount"),
        (~F.coalesce(is_obj, F.lit(False)) | F.coalesce(bad_field, F.lit(False))).alias("malformed"),
    )


def decode_orders(df: DataFrame, now=None, value_col: str = "value", keep_raw: bool = False) -> DataFrame:
    """Decode ``value`` into ``order_id, timestamp, country, amount, malformed``.

    ``now`` (see ``resolve_now``) stamps the sentinel's timestamp text as
    ``YYYY-MM-DDTHH:MM:SS.mmmZ``; a per-row Column may be given, as backfills do.
    A well-formed order without a country is grouped under ``UNKNOWN``.
    """
    now_col = resolve_now(now)
    raw = raw_order_columns(df, value_col)
    bad = F.col("malformed")
    decoded = raw.select(
        *df.columns,
        F.when(bad, F.lit(SENTINEL_ORDER_ID)).otherwise(F.col("raw_order_id")).alias("order_id"),
        F.when(bad, iso_utc_millis_text(now_col)).otherwise(F.col("raw_timestamp")).alias("timestamp"),
        F.when(bad, F.lit(UNKNOWN_COUNTRY))
        .otherwise(F.coalesce(F.col("raw_country"), F.lit(UNKNOWN_COUNTRY)))
        .alias("country"),
        F.when(bad, F.lit(0.0)).otherwise(F.col("raw_amount")).alias("amount"),
        bad.alias("malformed"),
        *(
            [F.col(c) for c in ("is_object", "raw_country", "amount_kind", "raw_amount")]
            if keep_raw
            else []
        ),
    )
    return decoded


def encode_orders(df: DataFrame) -> DataFrame:
    """Compact snake_case JSON of the four order fields, nulls written as null."""
    body = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    return df.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))
