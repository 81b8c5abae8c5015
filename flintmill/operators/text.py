"""Word, n-gram and character counts, and TF-IDF weights, for a text corpus."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, array_value_counts
from flintmill.functions.text import SPACE, UNICODE_WHITE_SPACE, ngrams, tokens
from flintmill.operators.joins import with_group_totals
from flintmill.operators.skew import repartition_for_key_count
from flintmill.workspace import store_table

# `np.bincount` upcasts each code point to eight bytes; a chunk this size still fits in CPU cache.
_POINTS_PER_COUNT = 65_536
# An average word is five letters plus a space. Only used to size partitions.
_BYTES_PER_WORD = 6


def _replace_line_breaks(text: ColumnOrName, replacement: str) -> Column:
    """Replace CR and LF, since splitting on a literal is much faster than on a character class."""
    without_cr = F.replace(as_column(text), F.lit("\r"), F.lit(replacement))
    return F.replace(without_cr, F.lit("\n"), F.lit(replacement))


def count_words(
    df: DataFrame, text_col: str, min_length: int = 1, min_count: int = 1
) -> DataFrame:
    """Count `occurrences` of each `word`, splitting on spaces and line breaks."""
    return (
        df.select(
            F.explode(F.split(_replace_line_breaks(text_col, SPACE), SPACE)).alias(
                "word"
            )
        )
        .filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= min_count)
    )


def _nth_word(phrase_col: str, n: int) -> Column:
    """Return the `n`th word of a phrase (one-based). This is much faster than `split_part`."""
    return F.substring_index(F.substring_index(phrase_col, SPACE, n), SPACE, -1)


def count_ngrams(df: DataFrame, text_col: str, word_cols: Sequence[str]) -> DataFrame:
    """Count `occurrences` of n-grams of `len(word_cols)` space-separated words within a line."""
    texts = df.select(F.col(text_col).alias("text"))
    texts, _ = repartition_for_key_count(
        texts, F.octet_length("text") / _BYTES_PER_WORD
    )
    return (
        texts.select(
            F.explode(F.split(_replace_line_breaks("text", "\n"), "\n")).alias("line")
        )
        .select(tokens("line", SPACE).alias("words"))
        .select(F.inline(ngrams("words", word_cols)))
        # Words never contain spaces, and one string key is more compact than a column per word.
        .groupBy(F.concat_ws(SPACE, *word_cols).alias("phrase"))
        .agg(F.count("*").alias("occurrences"))
        .select(
            *(
                _nth_word("phrase", n).alias(name)
                for n, name in enumerate(word_cols, 1)
            ),
            "occurrences",
        )
    )


def _code_points(texts: pa.Array) -> np.ndarray:
    """Return the code points of all non-null strings, read directly from the Arrow buffer."""
    texts = texts.drop_null().cast(pa.large_binary())
    list_array = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    encoded = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))[0].as_py()
    if encoded.isascii():
        return np.frombuffer(encoded, np.uint8)
    return np.frombuffer(
        encoded.decode(errors="replace").encode("utf-32-le"), np.uint32
    )


def _count_code_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(sys.maxunicode + 1, dtype=np.int64)
    for batch in batches:
        code_points = _code_points(batch.column(0))
        for start in range(0, len(code_points), _POINTS_PER_COUNT):
            counts = np.bincount(code_points[start : start + _POINTS_PER_COUNT])
            totals[: len(counts)] += counts
    observed = np.flatnonzero(totals)
    symbols = pa.array([chr(code_point) for code_point in observed], pa.string())
    yield pa.record_batch({"symbol": symbols, "occurrences": totals[observed]})


def count_characters(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Count `occurrences` of each code point, as `symbol`, per input partition.

    Counting is vectorised to avoid exploding the text into one row per character. Callers
    normalise or filter the few resulting rows and sum the partial counts.
    """
    texts = df.select(as_column(text).alias("text"))
    return texts.mapInArrow(_count_code_points, "symbol string, occurrences bigint")


def count_visible_characters(df: DataFrame, text_col: str) -> DataFrame:
    """Count `occurrences` of each uppercased `symbol`, excluding whitespace."""
    return (
        count_characters(df, text_col)
        .select(
            F.explode(F.split(F.upper("symbol"), "")).alias("symbol"), "occurrences"
        )
        .filter(~F.col("symbol").rlike(UNICODE_WHITE_SPACE))
        .groupBy("symbol")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def group_anagrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return the `words` and `counts` for each sorted-letter `signature` shared by several words.

    Words are lowercased sequences of ASCII letters and digits.
    """
    # Count space-separated tokens first, so that the expensive steps run once per distinct token.
    alnum_token = F.explode(tokens("word", "[^A-Za-z0-9]+"))
    word = F.lower("word")
    signature = F.array_join(F.sort_array(F.split(word, "")), "")
    return (
        count_words(df, text_col)
        .select(alnum_token.alias("word"), "occurrences")
        .groupBy(signature.alias("signature"), word.alias("word"))
        .agg(F.sum("occurrences").alias("count"))
        .groupBy("signature")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("members"))
        .filter(F.size("members") > 1)
        .select(
            "signature",
            F.col("members.word").alias("words"),
            F.col("members.count").alias("counts"),
        )
    )


def compute_tf_idf(
    df: DataFrame, id_col: str, text_col: str, min_length: int = 1
) -> DataFrame:
    """Compute `tf`, `idf` = log10(documents / document frequency) and `tf_idf`.

    Returns one row per document and `word`, where `tf` is the raw term count. `id_col` must
    uniquely identify the rows of `df`. Words are separated by Unicode whitespace.
    """
    word_pattern = F.lit(f"[^{UNICODE_WHITE_SPACE}]{{{max(min_length, 1)},}}")
    words = F.regexp_extract_all(text_col, word_pattern, 0)
    term_counts = store_table(
        df.select(id_col, F.inline(array_value_counts(words, "word", "tf")))
    )
    idf = F.log10(df.agg(F.count("*")).scalar() / F.col("holders"))
    return with_group_totals(term_counts, ["word"], holders=F.count("*")).select(
        id_col, "word", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("tf_idf")
    )
