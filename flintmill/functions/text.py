"""Tokenization, keyword search, free-text categorization and identifier helpers."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, case_when

# Separator patterns for `tokens`.
SPACE = " "
ASCII_WHITE_SPACE = r"\s"
UNICODE_WHITE_SPACE = r"\p{IsWhite_Space}"

# Escape the ampersand first to avoid double-escaping the other entities.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
_XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
_PHONE_NUMBER = r"\A\+([0-9]+) ([0-9]+) ([0-9]+) ([0-9]+)\z"
_PHONE_PARTS = ("country_code", "area_code", "exchange", "line_number")


def tokens(text: ColumnOrName, separator: str = ASCII_WHITE_SPACE) -> Column:
    """Split text on the `separator` regex into non-empty tokens. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def lower_tokens(text: ColumnOrName) -> Column:
    """Lowercase text and tokenize it on ASCII whitespace."""
    return tokens(F.lower(text))


def ngrams(words: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Return all n-grams of length `len(field_names)` as structs with those field names."""
    ngram_count = F.greatest(F.size(words) - (len(field_names) - 1), F.lit(0))
    shifted = [
        F.slice(words, start, ngram_count).alias(name)
        for start, name in enumerate(field_names, 1)
    ]
    return F.arrays_zip(*shifted)


def substrings(text: ColumnOrName, length: int) -> Column:
    """Extract all overlapping substrings of `length` code points in a single pass."""
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a regex that matches any of the keywords literally."""
    return "|".join(re.escape(keyword) for keyword in keywords)


def first_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the leftmost keyword match, ignoring word boundaries, or null if there is none."""
    return F.regexp_substr(text, F.lit(keyword_pattern(keywords)))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def escape_xml(text: ColumnOrName) -> Column:
    """Escape text for an XML element or double-quoted attribute, stripping illegal control codes."""
    escaped = F.regexp_replace(text, _XML_FORBIDDEN, "")
    for character, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def phone_parts(phone: ColumnOrName) -> dict[str, Column]:
    """Parse `+country area exchange number` into named columns, all null if it doesn't match."""
    return {
        name: blank_to_null(F.regexp_extract(phone, _PHONE_NUMBER, group))
        for group, name in enumerate(_PHONE_PARTS, 1)
    }


def last_four_digits(identifier: ColumnOrName, min_digits: int = 9) -> Column:
    """Return the last four digits of an ID of `min_digits`+ digits (hyphens allowed), else null."""
    digits = F.replace(as_column(identifier), F.lit("-"))
    return F.when(
        digits.rlike(rf"\A[0-9]{{{min_digits},}}\z"), F.right(digits, F.lit(4))
    )


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that can't be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Build a quoted, optionally qualified, Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class TextCategorizer:
    """Maps free text to the first category whose regex is found in the lowercased text."""

    patterns: Mapping[str, str]
    default: str = "Unknown"

    def __call__(self, text: ColumnOrName) -> Column:
        branches = (
            (F.lower(text).rlike(pattern), name)
            for name, pattern in self.patterns.items()
        )
        return case_when(branches, self.default)

    def register(self, spark: SparkSession, function_name: str) -> None:
        """Register the categorizer as a temporary SQL function, avoiding a Python UDF."""
        branches = " ".join(
            f"WHEN lower(answer) RLIKE {sql_string(pattern)} THEN {sql_string(name)}"
            for name, pattern in self.patterns.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {sql_name(function_name)}(answer STRING) "
            f"RETURNS STRING RETURN CASE {branches} ELSE {sql_string(self.default)} END"
        )
