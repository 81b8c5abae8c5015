"""Jobs that run the corpus operators on a data directory's `documents`, `pages` and `labels`.

Each job returns a report with one row per document, page or piece. Where the result can be
expressed in plain SQL, `JOB.sql` next to this module holds the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.llm.exact_dedup import exact_duplicates
from flintmill.llm.language import LanguageModel, identify_languages
from flintmill.llm.line_dedup import drop_common_lines
from flintmill.llm.mixing import Mixture, cyclic_weights
from flintmill.llm.packing import pack_documents
from flintmill.llm.quality import TextClassifier, score_with_sites
from flintmill.llm.simhash import near_duplicates
from flintmill.llm.substring_dedup import drop_repeated_passages
from flintmill.llm.syncmers import extract_anchors, to_fingerprint
from flintmill.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules
from flintmill.llm.urls import url_host, url_path, url_section
from flintmill.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out of training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def default_vocabulary_path() -> str:
    """Return the vocabulary file path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `page_id` and `url`, and parse `doc_id` from the last number in the URL path."""
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)[^0-9]*\z", 1).try_cast(
        "long"
    )
    return read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )


def _cleaned_text_digest() -> Column:
    return F.sha2("text", 256).alias("kept_sha256")


def document_languages(
    spark: SparkSession, data_dir: str, *, examples_per_language: int = 5_000
) -> DataFrame:
    """Fit a language identification model on the training split and label all documents."""
    train_docs = _read_documents(spark, data_dir, "lang").filter(~is_held_out())
    model = LanguageModel.fit(train_docs, examples_per_language)
    labelled = identify_languages(_read_documents(spark, data_dir), model)
    return labelled.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_file: str | None = None,
    sequence_length: int = 2048,
) -> DataFrame:
    """Pack all documents into token sequences and list each piece with a token ID checksum."""
    docs = _read_documents(spark, data_dir)
    pieces = pack_documents(
        docs, vocabulary_file or default_vocabulary_path(), sequence_length
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document by its closed syncmers."""
    fingerprint = to_fingerprint(extract_anchors("text")).alias("fingerprint")
    return _read_documents(spark, data_dir).select("doc_id", fingerprint)


def near_copy_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between SimHash fingerprints."""
    groups = near_duplicates(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return exact_duplicates(_read_documents(spark, data_dir))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words to sample per document, cycling source weights through 1, 2 and 3."""
    docs = _read_documents(spark, data_dir, "source")
    return Mixture(docs, cyclic_weights(SOURCE_WEIGHTS), share, max_epochs, seed).plan()


def common_line_removal(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10
) -> DataFrame:
    """Remove lines shared by many documents and report line counts and the cleaned text's hash."""
    cleaned = drop_common_lines(_read_documents(spark, data_dir), min_documents)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _cleaned_text_digest())


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Remove duplicate passages and report word counts and the cleaned text's hash."""
    cleaned = drop_repeated_passages(_read_documents(spark, data_dir), window)
    return cleaned.select("doc_id", "n_words", "n_removed", _cleaned_text_digest())


def url_verdicts(
    spark: SparkSession, data_dir: str, *, min_confidence: float = 0.8
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from the labels.

    For rule mining, a page counts as blocked if its document is labelled low quality or toxic.
    """
    pages = _read_pages(spark, data_dir)
    is_blocked = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_blocked)
    mined_rules = mine_rules(
        pages.join(labels, "doc_id"), min_confidence=min_confidence
    )
    return classify_urls(pages.drop("doc_id"), URL_RULES, mined_rules).drop("url")


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    max_examples: int = 20_000,
    min_score: float = 0.5,
) -> DataFrame:
    """Score each document by its text and site, and flag whether to keep it.

    Labels of held-out documents are excluded, and the classifier trains on at most `max_examples`
    of the rest. A document's site is the host and first path segment of one of its pages. Documents
    without a page fall back to their source as the host and their language as the path.
    """
    docs = _read_documents(spark, data_dir, "source", "lang")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    labels = labels.filter(all_not_null("label") & ~is_held_out())
    # Sample before the join to bound the broadcast size and avoid shuffling the texts.
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    classifier = TextClassifier.fit(
        docs.join(F.broadcast(sampled_labels), "doc_id"), max_examples
    )

    pages = _read_pages(spark, data_dir).filter(all_not_null("doc_id"))
    doc_metadata = (
        pages.unionByName(labels, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.min("url").alias("url"), F.min("label").alias("label"))
    )
    site_columns = {
        "host": F.when(all_not_null("url"), url_host("url")).otherwise(F.col("source")),
        "path": F.when(all_not_null("url"), url_section("url")).otherwise(
            F.col("lang")
        ),
    }
    text_scores = docs.withColumn("log_odds", classifier.log_odds()).drop("text")
    with_sites = text_scores.join(doc_metadata, "doc_id", "left").withColumns(
        site_columns
    )
    scored = score_with_sites(with_sites, classifier.base_log_odds, min_score)
    return scored.withColumn("held_out", is_held_out())


JOBS = (
    document_languages,
    packed_pieces,
    document_fingerprints,
    near_copy_groups,
    exact_copy_groups,
    source_mix,
    common_line_removal,
    repeated_passage_removal,
    url_verdicts,
    document_quality,
)
