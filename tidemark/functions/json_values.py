"""Lenient parsing of JSON values stored in ``VARIANT`` columns.

Numeric fields from upstream services may be integers, decimals, strings or missing. Unlike a
``from_json`` struct, a variant preserves the JSON type of each value and distinguishes a missing
field (SQL null) from JSON null. These helpers return null for values they cannot parse.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from tidemark.functions.numbers import ColumnOrName, column

_PADDED_JSON_NUMBER = (
    r"\A\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"
)

# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_UP_TO_BARE_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make ``try_parse_json`` keep the last value of a duplicate key instead of rejecting the JSON.

    Spark exposes this only as a session setting, which it reads at query planning time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_json_field(value: ColumnOrName, path: str) -> Column:
    """Extract a dotted path; return SQL null if a key is missing or its parent is not an object."""
    subscripts = "".join(f'["{name}"]' for name in path.split("."))
    return try_variant_get(value, f"${subscripts}", "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type (object, array, string, number, boolean, null); SQL null if missing."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean',"
        " 'VOID', 'null')"
    )
    return when(isnotnull(value), coalesce(type_map[sql_type], lit("number")))


def is_string(value: ColumnOrName) -> Column:
    return schema_of_variant(value) == "STRING"


def string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(is_string(value), cast(value, "string"))


def scalar_text(value: ColumnOrName, document: ColumnOrName, path: str) -> Column:
    """Return the value of a JSON string, or the JSON literal of a number, boolean or null.

    Variants do not preserve number formatting, so numbers are re-extracted from ``path`` in the
    source ``document`` after quoting all of its numeric literals.
    """
    quoted_json = try_parse_json(regexp_replace(document, _UP_TO_BARE_NUMBER, '$1"$2"'))
    value_type = json_type(value)
    return when(
        value_type == "number", cast(get_json_field(quoted_json, path), "string")
    ).when(
        ~value_type.isin("object", "array"),
        coalesce(cast(value, "string"), lit("null")),
    )


def whole_number(value: ColumnOrName, sql_type: str) -> Column:
    """Truncate a number, numeric string or boolean to an integer type; return null on overflow."""
    # Only the cast to bigint is exact; narrower casts convert decimals via double.
    return cast(unquote_number(value), "bigint").try_cast(sql_type)


def real_number(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to double. Booleans return null."""
    return when(
        schema_of_variant(value) != "BOOLEAN", cast(unquote_number(value), "double")
    )


def unquote_number(value: ColumnOrName) -> Column:
    """Parse a string as a JSON number (SQL null if invalid), leaving other types unchanged."""
    number_text = regexp_extract(cast(value, "string"), _PADDED_JSON_NUMBER, 1)
    return when(is_string(value), try_parse_json(number_text)).otherwise(column(value))


def has_fraction(number: ColumnOrName) -> Column:
    """Check whether a JSON number is non-integral. Decimals are checked as text to stay exact."""
    is_double = schema_of_variant(number) == "DOUBLE"
    has_fraction_digits = cast(number, "string").rlike(r"\.0*[1-9]|E-")
    return when(is_double, cast(number, "double") % 1 != 0).otherwise(
        has_fraction_digits
    )


def cast(value: ColumnOrName, sql_type: str) -> Column:
    return try_variant_get(value, "$", sql_type)
