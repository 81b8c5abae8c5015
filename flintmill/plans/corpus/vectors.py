"""Document vectorization and topic modelling jobs."""

from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flintmill.functions.text import lower_tokens
from flintmill.functions.vectors import constant_vector
from flintmill.ml import terms
from flintmill.ml.topics import fit_topics
from flintmill.ml.training import SEED, checkpoint_examples
from flintmill.ml.word_embeddings import mean_word_vectors
from flintmill.plans import job
from flintmill.plans.corpus.inputs import documents
from flintmill.sources.reports import write_report
from flintmill.workspace import resolve_output_dir, materialize

# English words too common to distinguish between documents.
STOP_WORDS = tuple("a an and as at by for in is it of on the to with".split())


def _tokenised(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select(
        "doc_id", lower_tokens("text").alias("tokens")
    )


@job
def document_term_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    vocabulary_size: int = 500,
) -> DataFrame:
    """Build sparse term count and weight vectors from a fitted vocabulary, excluding stop words."""
    doc_tokens = _tokenised(spark, data_dir)
    return terms.term_vectors(
        doc_tokens, "doc_id", vocabulary_size, min_documents=2, stop_words=stop_words
    )


@job
def hashed_term_vectors(
    spark: SparkSession, data_dir: str, *, n_slots: int = 10_000
) -> DataFrame:
    """Build fixed-size weighted term vectors using feature hashing instead of a vocabulary."""
    return terms.hashed_vectors(
        _tokenised(spark, data_dir), "doc_id", n_slots, min_documents=2
    )


@job
def word_vectors(spark: SparkSession, data_dir: str, *, size: int = 3) -> DataFrame:
    """Train word embeddings on the corpus and return the mean embedding of each document."""
    return mean_word_vectors(_tokenised(spark, data_dir), "doc_id", size)


@job
def document_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = 10,
    vocabulary_size: int = 500,
    iterations: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model and rank all terms by weight per topic.

    Each iteration is a full pass over the corpus.
    """
    term_sets, _ = checkpoint_examples(
        _tokenised(spark, data_dir).withColumn("tokens", F.array_distinct("tokens")),
        fitted_on=F.size("tokens") > 0,
    )
    doc_terms = term_sets.select(
        F.explode("tokens").alias("term"), F.lit(1).alias("term_count")
    )
    vocabulary = materialize(terms.vocabulary(doc_terms, vocabulary_size))
    ordered_terms = [row["term"] for row in sorted(vocabulary.collect())]
    vectorizer = CountVectorizerModel.from_vocabulary(
        ordered_terms, "tokens", "features"
    )

    lda = LDA(
        k=n_topics, maxIter=iterations, subsamplingRate=1.0, learningOffset=1, seed=SEED
    )
    topics = fit_topics(vectorizer.transform(term_sets), lda).tolist()
    weights = F.array(
        *(constant_vector(topic)[F.col("term_index")] for topic in topics)
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    ranked = (
        vocabulary.select(
            "term", "doc_count", F.posexplode(weights).alias("topic", "weight")
        )
        .select("topic", "term", "doc_count", "weight")
        .withColumn("term_rank", F.row_number().over(rank_window))
    )
    top_rows = sorted(
        ranked.filter("term_rank <= 3").select("topic", "term_rank", "term").collect()
    )
    top_terms = [
        [row["term"] for row in top_rows if row["topic"] == i] for i in range(n_topics)
    ]
    write_report(
        spark, resolve_output_dir(spark, "topics", output_dir), top_terms=top_terms
    )
    return ranked
