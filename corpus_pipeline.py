"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
but the last return the `documents` columns. Each result is materialized as Parquet and read back,
so an executor failure only recomputes the current stage.

Every stage handles nulls in any column and text of any length, and returns empty output for empty
input. Extra columns pass through unchanged, regardless of name, until packing drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.llm.jobs import SOURCE_WEIGHTS, default_vocabulary_path, is_held_out
from flintmill.llm.language import LanguageModel, keep_identified
from flintmill.llm.line_dedup import drop_common_lines
from flintmill.llm.mixing import Mixture, cyclic_weights
from flintmill.llm.packing import pack_documents
from flintmill.llm.simhash import drop_near_duplicates
from flintmill.sources.tables import read_table
from flintmill.workspace import store_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant known language, including those with null text or no letters.

    The model is trained on the input's `lang` labels. If there are none, all documents are dropped.
    """
    return keep_identified(docs, LanguageModel.fit(docs.filter(~is_held_out())))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    Duplicate rows count separately and no rows are dropped. Null text becomes an empty string.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    cleaned_df = drop_common_lines(nested_df, min_documents=10).select("text", "rest.*")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned_df.withColumn("n_chars", n_chars).to(docs.schema.toNullable())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest ID per group.

    Exact duplicates belong to the same group, as do all documents with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to match its weight.

    Upsampled copies keep their original ID. Documents with no words are dropped.
    """
    return Mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 2,048 and return each segment with its token IDs and checksum.

    Each copy of a document is packed separately. Null or empty text yields only the end token.
    """
    segments = pack_documents(
        docs, default_vocabulary_path(), sequence_length=2048, shuffle_seed=0
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_df = None
    for _, stage in STAGES:
        docs = materialized_df = store_table(
            stage(spark, docs, sf_dir), superseding=materialized_df
        )
    return docs
