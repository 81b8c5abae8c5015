"""Count words and hashtags in a message stream, and relay records between topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flintmill.functions.text import SPACE, tokens
from flintmill.operators.ranking import top_k_per_group
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_stream
from flintmill.sources.line_formats import parse_messages
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import BatchFolders, materialize_totals, publisher
from flintmill.streaming.sources import Endpoint, stream_table
from flintmill.workspace import resolve_output_dir

RELAYED_RECORD_SCHEMA = "key string, value string, ingested_at timestamp"


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = parse_messages(topic_stream(spark, data_dir, "messages"))
    return messages.select(
        "received_at", F.explode(tokens("text", SPACE)).alias("word")
    )


@job
def stream_word_count(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute running word counts over the message stream."""
    job_dir = resolve_output_dir(spark, "word-stream", output_dir)
    counts = (
        _words(spark, data_dir).groupBy("word").agg(F.count("*").alias("occurrences"))
    )
    return materialize_totals(
        counts, ["word"], f"{job_dir}/counts", StreamRun(f"{job_dir}/checkpoint")
    )


@job
def stream_trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    n_tags: int = 10,
    length: str = "20 seconds",
    slide: str = "10 seconds",
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the top `n_tags` hashtags per sliding window in the `trending_hashtags` view."""
    job_dir = resolve_output_dir(spark, "hashtags", output_dir)
    counts = (
        _words(spark, data_dir)
        .filter(F.col("word").startswith("#"))
        .select(
            F.window("received_at", length, slide)["start"].alias("window_start"),
            "word",
        )
        .groupBy("window_start", F.lower("word").alias("tag"))
        .agg(F.count("*").alias("occurrences"))
    )

    def get_top_tags(totals: DataFrame) -> DataFrame:
        top_tags = top_k_per_group(
            totals, ["window_start"], [F.desc("occurrences"), "tag"], n_tags
        )
        return top_tags.select("window_start", "place", "tag", "occurrences")

    keys = ["window_start", "tag"]
    run = StreamRun(f"{job_dir}/checkpoint")
    return materialize_totals(
        counts, keys, f"{job_dir}/counts", run, "trending_hashtags", get_top_tags
    )


def relay(lines: DataFrame, target: Endpoint, run: StreamRun) -> None:
    """Publish streaming `msg_key` and `raw_line` as key-value records with ingestion timestamps."""
    records = lines.select(
        F.col("msg_key").alias("key"),
        F.col("raw_line").alias("value"),
        F.current_timestamp().alias("ingested_at"),
    )
    run.each_batch(records, "append", publisher(target))


@job
def stream_broker_relay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Relay every line with its ingestion timestamp to a file sink that simulates a topic.

    The `relay` command also supports Kafka, socket and rate sources, and a Kafka sink.
    """
    job_dir = resolve_output_dir(spark, "relay", output_dir)
    lines = stream_table(spark, data_dir, "topic_lines")
    relay(lines, Endpoint.parse(f"{job_dir}/topic"), StreamRun(f"{job_dir}/checkpoint"))
    sink = BatchFolders(
        spark, f"{job_dir}/topic", StructType.fromDDL(RELAYED_RECORD_SCHEMA)
    )
    return sink.read().drop("batch")
