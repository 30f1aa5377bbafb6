"""Replay of historical order files onto a new timeline.

A replay file is a JSON-lines file whose line order matters.  Blank lines are
skipped; every other line must be one JSON object with a ``timestamp`` string
naming an instant (``Z`` or a numeric offset).  A file with a bad line, or with
no orders, is rejected whole.  Kept files are shifted so that their earliest
order lands on ``t0``, the first full minute after ``now``; an order that
arrives after a later one in the file is held back to the latest time so far,
so send times never decrease within a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import resolve_now
from tallystream.functions import json_fields as J
from tallystream.functions.timestamps import iso_utc_micros_text
from tallystream.operators.running import running_max

_WS = r"(?U)"

# The common form, which one strict parse reads.
PLAIN_DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"

# Any ISO-8601 date (by month, week or day of the year), hour, minute, second, fraction and zone.
ISO_DATE_TIME = (
    r"^(\d{4}-\d\d-\d\d|\d{8}|\d{4}-?W\d\d(?:-?[1-7])?|\d{4}-?\d{3})T"
    r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,9}))?)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def allow_duplicate_keys(spark) -> None:
    """Objects with a repeated key keep its last value, as JSON readers commonly do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(line: Column) -> Column:
    return ~F.coalesce(line.rlike(_WS + r"\S"), F.lit(False))


def trimmed(line: Column) -> Column:
    """``line`` without white space around it; text in braces, as most lines are, is not searched for any."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(F.regexp_replace(line, _WS + r"^\s+|\s+$", ""))


def single_object_text(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, with nothing after its closing brace.

    Wrapped in brackets, one value reads as an array of length one; as the value of an
    object's key, it leaves that object whole.  Text after the brace breaks one or the
    other.  Text whose only closing brace is its last character has nothing after it and needs
    neither check.  The strict variant parse that follows rejects what these structural checks
    let through (single quotes, bare NaN).
    """
    flat = F.instr(text, "}") == F.length(text)
    array = F.concat(F.lit("["), text, F.lit("]"))
    member = F.concat(F.lit('{"v":'), text, F.lit("}"))
    one = (F.json_array_length(array) == 1) & F.json_object_keys(member).isNotNull()
    return F.coalesce(text.startswith("{") & (flat | one), F.lit(False))


def source_time(ts_text: Column) -> Column:
    """The instant named by an ISO-8601 date-time with ``Z`` or a numeric offset, at microseconds.

    Text in the common form is parsed at once.  Only other text takes the long way, which also
    reads the basic form, dates by week or day of the year, times without minutes or seconds,
    24:00 as the end of a day, and offsets without a colon.  Impossible dates and times give null.
    """
    up = F.upper(ts_text)
    plain = F.when(up.rlike(PLAIN_DATE_TIME), F.try_to_timestamp(up, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))
    # Behind a lambda the long way stays out of the code compiled for every line.
    rare = F.transform(F.filter(F.array(up), lambda t: t.rlike(ISO_DATE_TIME)), _rare_time)
    return F.coalesce(plain, F.get(rare, F.lit(0)))


def _rare_time(up: Column) -> Column:
    """The instant of text in any form of ``ISO_DATE_TIME``."""
    part = lambda i: F.regexp_extract(up, ISO_DATE_TIME, i)
    number = lambda text: F.coalesce(text.try_cast("int"), F.lit(0))
    day = F.regexp_replace(part(1), "-", "")
    year = F.substring(day, 1, 4).try_cast("int")
    first = F.make_date(F.greatest(year, F.lit(1)), F.lit(1), F.lit(1))
    # The first week of a year is the one with 4 January.
    monday = lambda first: F.date_trunc("week", F.date_add(first, 3)).cast("date")
    in_week = F.date_add(monday(first), (number(F.substring(day, 6, 2)) - 1) * 7 + F.greatest(number(F.substring(day, 8, 1)), F.lit(1)) - 1)
    in_year = F.date_add(first, number(F.substring(day, 5, 3)) - 1)
    date = (
        F.when(day.contains("W"), F.when((number(F.substring(day, 6, 2)) > 0) & (in_week < monday(F.add_months(first, 12))), in_week))
        .when(F.length(day) == 7, F.when((in_year >= first) & (F.year(in_year) == year), in_year))
        .otherwise(F.try_to_timestamp(day, F.lit("yyyyMMdd")).cast("date"))
    )
    hour, minute, second = number(part(2)), number(part(3)), number(part(4))
    micros = number(F.rpad(F.substring(part(5), 1, 6), 6, "0"))
    zone = F.regexp_replace(part(6), "[Z:]", "")
    away = (number(F.substring(zone, 2, 2)) * 60 + number(F.substring(zone, 4, 2))) * F.when(zone.startswith("-"), -1).otherwise(1)
    real = ((hour < 24) | ((hour == 24) & (minute + second + micros == 0))) & (minute < 60) & (second < 60) & (number(F.substring(zone, 2, 2)) < 24) & (number(F.substring(zone, 4, 2)) < 60)
    seconds = F.unix_date(date).cast("long") * 86400 + hour * 3600 + minute * 60 + second - away * 60
    return F.when(real, F.timestamp_micros(seconds * 1_000_000 + micros))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank``, ``ok`` (one JSON object), ``reason`` for bad lines, ``source_time`` and ``_obj``.

    ``reason`` is null for blank and good lines, else ``not_object``,
    ``no_timestamp`` or ``bad_timestamp``.
    """
    t = trimmed(F.col("line"))
    staged = lines.withColumn("blank", is_blank(F.col("line"))).withColumn("_trim", t)
    parsed = J.evaluate_once(
        staged,
        F.when(~F.col("blank") & single_object_text(F.col("_trim")), F.try_parse_json(F.col("_trim"))),
        "_v",
    )
    # Text that is one object and parses is an object; each step below is a projection of its own,
    # so that the next ones read its result instead of computing it again.
    v, ts, text = F.col("_v"), F.col("_ts"), F.col("_ts_text")
    read = parsed.withColumn("_ts", F.try_variant_get(v, "$.timestamp", "variant"))
    read = read.withColumn("_ts_text", F.when(J.is_string(ts), F.try_variant_get(ts, "$", "string")))
    timed = read.withColumn("_time", source_time(text))
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(v.isNull(), F.lit("not_object"))
        .when(J.is_null_or_absent(ts), F.lit("no_timestamp"))
        .when(F.col("_time").isNull(), F.lit("bad_timestamp"))
    )
    return timed.select(
        *lines.columns,
        "blank",
        v.isNotNull().alias("ok"),
        reason.alias("reason"),
        F.col("_time").alias("source_time"),
        v.alias("_obj"),
    )


def fields_map(obj: Column) -> Column:
    """Each top-level key mapped to its value as JSON text."""
    m = F.try_variant_get(obj, "$", "map<string,variant>")
    return F.transform_values(m, lambda k, x: F.to_json(x))


def file_status(classified: DataFrame) -> DataFrame:
    """Per file: line counts, earliest and latest source time, and whether it may be replayed."""
    return (
        classified.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
            F.count("source_time").alias("orders"),
            F.min("source_time").alias("t_min"),
            F.max("source_time").alias("t_max"),
        )
        .withColumn(
            "status",
            F.when(F.col("bad_lines") > 0, F.lit("bad"))
            .when(F.col("orders") == 0, F.lit("empty"))
            .otherwise(F.lit("ok")),
        )
    )


def replay_anchor(now=None) -> Column:
    """``t0``: ``now`` rounded down to the minute, plus one minute."""
    return F.date_trunc("minute", resolve_now(now)) + F.expr("INTERVAL 1 MINUTE")


def replayable_orders(classified: DataFrame) -> DataFrame:
    """Good lines of files that may be replayed, with their file's ``t_min``."""
    files = file_status(classified).where(F.col("status") == "ok").select("file_path", "t_min")
    good = classified.where(F.col("source_time").isNotNull())
    return good.join(files, "file_path")


def rebase(orders: DataFrame, anchor: Column) -> DataFrame:
    """Add ``rebased`` and the clamped ``send_time`` (latest rebased time so far in the file)."""
    micros = orders.withColumn("_src_us", F.unix_micros("source_time"))
    clocked = running_max(micros, "_src_us", ["line_no"], "file_path", "_before_us", "_seen_us")
    shift = F.unix_micros(anchor) - F.unix_micros(F.col("t_min"))
    return clocked.select(
        *orders.columns,
        F.timestamp_micros(F.col("_src_us") + shift).alias("rebased"),
        F.timestamp_micros(F.col("_seen_us") + shift).alias("send_time"),
        ((F.col("_before_us").isNotNull()) & (F.col("_src_us") < F.col("_before_us"))).alias(
            "out_of_order"
        ),
    )


def restamp(obj: Column, send_time: Column) -> Column:
    """The order object as JSON with ``timestamp`` set to ``send_time`` and ``_ts`` removed."""
    m = F.try_variant_get(obj, "$", "map<string,variant>")
    stamped = F.transform_values(
        m,
        lambda k, x: F.when(k == "timestamp", iso_utc_micros_text(send_time).cast("variant")).otherwise(x),
    )
    return F.to_json(F.map_filter(stamped, lambda k, x: k != "_ts"))
