"""Expressions for parsing JSON responses from a chat-completion endpoint."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column


def parse_body(body: ColumnOrName) -> Column:
    """Parse a response body as a variant, returning null unless it is exactly one JSON value."""
    # The parser stops after the first value and would accept trailing data. Wrap the body in an
    # array with its digest as a sentinel, which it cannot contain, to verify it was fully parsed.
    digest = md5(body)
    wrapped = concat(lit("["), as_column(body), lit(',"'), digest, lit('"]'))
    parsed = try_parse_json(wrapped)
    is_fully_parsed = try_variant_get(parsed, "$[1]", "string") == digest
    return when(is_fully_parsed, try_variant_get(parsed, "$[0]", "variant"))


def first_choice_text(response: ColumnOrName) -> Column:
    """Extract the first choice's content from a parsed response; null if not a JSON string."""
    return _extract_typed_value(response, "$.choices[0].message.content", "STRING")


def token_count(response: ColumnOrName, usage_field: str) -> Column:
    """Extract a usage counter from a parsed response; null if not a JSON integer."""
    return _extract_typed_value(response, f"$.usage.{usage_field}", "BIGINT")


def _extract_typed_value(
    response: ColumnOrName, path: str, expected_type: str
) -> Column:
    actual_type = schema_of_variant(try_variant_get(response, path, "variant"))
    return when(
        actual_type == expected_type, try_variant_get(response, path, expected_type)
    )
