"""Word, bigram and character frequency jobs."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators import text
from flintmill.plans import job
from flintmill.plans.corpus.inputs import documents


@job
def word_count(
    spark: SparkSession, data_dir: str, *, min_length: int = 3, min_count: int = 2
) -> DataFrame:
    """Count occurrences of each word that meets `min_length` and `min_count`."""
    return text.count_words(documents(spark, data_dir), "text", min_length, min_count)


@job
def character_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each character, ignoring case and whitespace."""
    return text.count_visible_characters(documents(spark, data_dir), "text")


@job
def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word bigram, without crossing line boundaries."""
    return text.count_ngrams(
        documents(spark, data_dir), "text", ["first_word", "second_word"]
    )


@job
def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of anagrams with their frequencies."""
    return text.group_anagrams(documents(spark, data_dir), "text")


@job
def tf_idf(spark: SparkSession, data_dir: str, *, min_length: int = 3) -> DataFrame:
    """Compute the TF-IDF weight of each word in each document."""
    return text.compute_tf_idf(documents(spark, data_dir), "doc_id", "text", min_length)
