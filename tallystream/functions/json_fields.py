"""Typing of JSON fields parsed as VARIANT.

A JSON object is parsed once with ``from_json`` into a struct of VARIANT fields.
The variant keeps the JSON type of each value, which a plainly typed parse would
lose or coerce; ``schema_of_variant`` names that type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no bare NaN/Infinity.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

CORRUPT = "_corrupt_record"

# A string that holds a decimal number (optionally with exponent), or NaN.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^NaN\z"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_object(text: Column, fields: list[str]) -> Column:
    """Parse ``text`` as one JSON object into a struct of VARIANT ``fields``.

    Unknown keys are skipped, key names are case-sensitive, a repeated key keeps
    its last value and text after the closing brace is ignored.  Non-objects and
    broken text set the corrupt-record field; null or empty text gives null.
    """
    ddl = ", ".join(f"`{f}` variant" for f in fields) + f", `{CORRUPT}` string"
    opts = dict(STRICT_JSON, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
    return F.from_json(text, ddl, opts)


def evaluate_once(df, expr: Column, name: str):
    """Add ``expr`` as column ``name``, computed once per row.

    Filters on columns derived from a parse would otherwise be pushed below the
    projection that computes it, copying the whole parse into every predicate
    that mentions a derived column.  A one-element ``explode`` is a generator,
    which predicates on its output cannot cross, so the parse runs once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def is_object(parsed: Column) -> Column:
    """True when ``parse_object`` read a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def json_type(v: Column) -> Column:
    """Type name of a variant value, e.g. STRING, BIGINT, DECIMAL(4,2), OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def is_container(v: Column) -> Column:
    t = json_type(v)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def is_number(v: Column) -> Column:
    return json_type(v).rlike(_NUMBER_TYPES)


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def is_boolean(v: Column) -> Column:
    return json_type(v) == "BOOLEAN"


def is_null_or_absent(v: Column) -> Column:
    return v.isNull() | (json_type(v) == "VOID")


# One number outside string literals ($2) after everything since the last match ($1).
_BARE_NUMBER = (
    r'(?s)\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
)


def written_text(text: Column, v: Column, field: str) -> Column:
    """``scalar_text`` of the ``field`` read as ``v``, with numbers as ``text`` writes them.

    A typed parse rewrites numbers (``1.50`` to ``1.5``, ``1e3`` to ``1000.0``), which
    can merge distinct ids.  Where the field is a number, its object is parsed again
    with every bare number put in quotes.
    """
    quoted = F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')
    return F.when(is_number(v), F.from_json(quoted, f"`{field}` string", STRICT_JSON)[field]).otherwise(scalar_text(v))


def scalar_text(v: Column) -> Column:
    """A string's text, or the JSON text of a number or boolean; null for null."""
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def amount_kind(v: Column) -> Column:
    """How an ``amount`` value reads: number, numeric_text, defaulted or rejected."""
    s = scalar_text(v)
    return (
        F.when(is_null_or_absent(v), F.lit("defaulted"))
        .when(is_number(v), F.lit("number"))
        .when(is_string(v) & (s == ""), F.lit("defaulted"))
        .when(is_string(v) & s.rlike(NUMERIC_TEXT), F.lit("numeric_text"))
        .otherwise(F.lit("rejected"))
    )


def amount_value(v: Column, kind: Column) -> Column:
    """The double an ``amount`` gives: 0.0 when defaulted, null when rejected."""
    return (
        F.when(kind == "number", as_double(v))
        .when(kind == "numeric_text", scalar_text(v).try_cast("double"))
        .when(kind == "defaulted", F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
