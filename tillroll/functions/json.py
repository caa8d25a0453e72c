"""Strict parsing of JSON responses that may be truncated, concatenated or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.numbers import null_to_false
from tillroll.functions.text import is_digits

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(body: ColumnOrName, schema: str) -> Column:
    """Parse `body` with a nested schema; missing fields and type mismatches become null."""
    return F.from_json(body, schema, STANDARD_JSON)


def parse_array_field(body: ColumnOrName, field: str, element_schema: str) -> Column:
    """Parse `field` as an array of objects; return null if it is missing or not an array.

    Spark nulls the whole array if any element is not an object, so this falls back to parsing
    each element separately.
    """
    parsed_array = parse_json(body, f"{field} array<{element_schema}>")[field]
    raw_elements = parse_json(body, f"{field} array<string>")[field]
    return F.coalesce(
        parsed_array, F.transform(raw_elements, lambda x: parse_json(x, element_schema))
    )


def is_single_object(body: ColumnOrName) -> Column:
    """Check whether `body` is exactly one complete JSON object.

    Spark ignores any content after the first value. To detect it, the body is wrapped in an array
    with a trailing sentinel, which is the second element only if the body is one complete value.
    """
    wrapped_json = F.concat(F.lit("["), body, F.lit(',{"_end":"marker"}]'))
    sentinels = parse_json(wrapped_json, "array<struct<_end: string>>").getField("_end")
    is_single_value = F.slice(sentinels, 2, 2) == F.array(F.lit("marker"))
    return null_to_false(F.regexp_like(body, F.lit(r"\A\s*\{")) & is_single_value)


def variant_to_int(value: Column) -> Column:
    """Cast a variant to int if it is a whole number or a digit string; otherwise return null."""
    variant_type = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    is_integer = (variant_type != "BOOLEAN") & (number == F.rint(number))
    parsed_int = F.when(is_digits(text), text.try_cast("int"))
    return F.when(variant_type == "STRING", parsed_int).when(
        is_integer, number.try_cast("int")
    )
