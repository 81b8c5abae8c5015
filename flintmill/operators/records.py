"""Conversions between typed rows and record formats: fixed-width text and XML."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.text import escape_xml


@dataclass(frozen=True)
class FixedField:
    """A field of a fixed-width record. Longer values are truncated to `width` code points."""

    name: str
    width: int
    padding: str = " "
    pad_left: bool = False

    def render(self) -> Column:
        text = F.coalesce(F.col(self.name).cast("string"), F.lit(""))
        pad = F.lpad if self.pad_left else F.rpad
        return pad(F.translate(text, "\r\n", "  "), self.width, self.padding)

    def read(self, line_col: str, start: int) -> Column:
        trim = F.ltrim if self.pad_left else F.rtrim
        return trim(F.substring(line_col, start, self.width), F.lit(self.padding))


def to_fixed_width(
    df: DataFrame, layout: Sequence[FixedField], line_col: str = "value"
) -> DataFrame:
    """Format rows as fixed-width lines. Nulls are treated as empty; line breaks become spaces."""
    return df.select(F.concat(*(field.render() for field in layout)).alias(line_col))


def from_fixed_width(
    df: DataFrame, layout: Sequence[FixedField], line_col: str = "value"
) -> DataFrame:
    """Parse the records in `line_col`, adding one string column per field with padding removed."""
    columns, start = {}, 1
    for field in layout:
        columns[field.name] = field.read(line_col, start)
        start += field.width
    return df.withColumns(columns)


def nest_to_xml(
    df: DataFrame, key: str, item_col: str, root_tag: str, item_tag: str
) -> DataFrame:
    """Build one `xml` document per key, containing its `n_items` non-null items in sorted order.

    Duplicate items are shuffled as a single count and only expanded in the final document.
    """

    def render_elements(entry: Column) -> Column:
        element = F.concat(
            F.lit(f"<{item_tag}>"), escape_xml(entry[item_col]), F.lit(f"</{item_tag}>")
        )
        return F.repeat(element, entry["count"].cast("int"))

    entries = F.sort_array(F.collect_list(F.struct(item_col, "count")))
    document = F.concat(
        F.lit(f'<{root_tag} id="'),
        escape_xml(F.col(key).cast("string")),
        F.lit('">'),
        F.array_join(F.transform(entries, render_elements), ""),
        F.lit(f"</{root_tag}>"),
    )
    item_counts = df.filter(F.col(item_col).isNotNull()).groupBy(key, item_col).count()
    return item_counts.groupBy(key).agg(
        F.sum("count").alias("n_items"), document.alias("xml")
    )
