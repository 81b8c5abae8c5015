"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flintmill.functions.columns import ColumnOrName, as_column

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: ColumnOrName) -> Column:
    """Check that the text is exactly one well-formed JSON object. Duplicate keys are allowed.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array whose only other element must be a sentinel. The sentinel is the
    text's own hash, so the text cannot contain it.
    """
    text, sentinel = as_column(text), F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    trailing_values = F.slice(
        F.from_json(wrapped, "array<string>", _STANDARD_JSON), 2, 2
    )
    return (text.rlike(r"\A\s*\{") & (trailing_values == F.array(sentinel))).eqNullSafe(
        True
    )


def parse_json_object(text: ColumnOrName, schema: StructType | str) -> Column:
    """Parse text using `schema`, returning null unless it is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark coerces any value into a `string` field, so
    declare a `variant` and use `json_value` when the type matters.
    """
    return F.when(is_json_object(text), F.from_json(text, schema, _STANDARD_JSON))


def json_value(variant: ColumnOrName, json_type: str = "string") -> Column:
    """Extract a `string` or `boolean` from a variant, or null if the type doesn't match."""
    type_matches = F.schema_of_variant(variant) == json_type.upper()
    return F.when(type_matches, F.try_variant_get(variant, "$", json_type))
