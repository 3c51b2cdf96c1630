"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    java_method,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"


def strip_space(text: ColumnOrName) -> Column:
    """A text without leading and trailing Unicode white space; `trim` only knows U+0020."""
    # The lookbehind avoids quadratic scanning of long runs of interior whitespace.
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def has_words(text: ColumnOrName) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return as_column(text).rlike(_NOT_SPACE)


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by Unicode whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{_NOT_SPACE}+")), lit(0)).cast("long")


def extract_letter_sequences(text: ColumnOrName) -> Column:
    """Extract all maximal sequences of Unicode letters, in order."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def lower_composed(text: ColumnOrName) -> Column:
    """Normalize text to NFC and lowercase it, preserving accents."""
    return lower(_normalize_unicode(text, "compose"))


def fold(text: ColumnOrName) -> Column:
    """Strip accents, lowercase and trim text for accent- and case-insensitive comparison."""
    return trim(
        lower(regexp_replace(_normalize_unicode(text, "decompose"), r"\p{M}+", ""))
    )


def _normalize_unicode(text: ColumnOrName, method_name: str) -> Column:
    # Spark SQL has no built-in Unicode normalization, but it bundles ICU for collations.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    compatibility = lit(False)
    return when(
        isnotnull(text), java_method(normalizer, lit(method_name), text, compatibility)
    )
