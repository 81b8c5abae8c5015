"""Streaming sources for files, stored tables, Kafka topics, sockets and the rate generator."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.session import BYTES_PER_BATCH_TASK
from flintmill.sources.files import READ_OPTIONS, Schema
from flintmill.sources.tables import read_table, table_path


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Schema,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, oldest first."""
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = files_per_batch
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**{**READ_OPTIONS.get(file_format, {}), **options}).load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored table in place, sizing micro-batches by the cluster's parallelism."""
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, but a table may be a single file.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = spark.sparkContext.defaultParallelism * BYTES_PER_BATCH_TASK.get(
        spark
    )
    schema = read_table(spark, data_dir, name).schema
    return stream_files(
        spark, glob_pattern, "parquet", schema, maxBytesPerTrigger=batch_bytes
    )


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Return Kafka options for SASL/PLAIN authentication over TLS."""

    def quote_jaas_value(value: str) -> str:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule required"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            f"{login_module} username={quote_jaas_value(username)} password={quote_jaas_value(password)};"
        ),
    }


@dataclass(frozen=True)
class Endpoint:
    """A streaming source or sink, defined by a Spark format name and its options."""

    source: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def parse(cls, address: str, **options: str) -> Self:
        """Parse an address into an endpoint. Query parameters and `options` are passed to Spark.

        - `kafka://HOST:PORT/TOPIC[,TOPIC]`, or `kafka://HOST:PORT?subscribePattern=REGEX`
        - `socket://HOST:PORT`
        - `rate://ROWS_PER_SECOND`
        - anything else is treated as a directory path.
        """
        if not address.strip():
            raise ValueError("a stream address must not be empty")
        url = urlsplit(address)
        extra_options = {**dict(parse_qsl(url.query)), **options}
        if url.scheme == "kafka":
            topics = {"subscribe": url.path.strip("/")} if url.path.strip("/") else {}
            if not url.netloc or bool(topics) == ("subscribePattern" in extra_options):
                raise ValueError(
                    "a Kafka address needs a broker, and either topics or a pattern"
                )
            return cls(
                "kafka",
                {"kafka.bootstrap.servers": url.netloc, **topics, **extra_options},
            )
        if url.scheme == "socket":
            if not (url.hostname and url.port):
                raise ValueError("a socket address needs a host and a port")
            return cls(
                "socket", {"host": url.hostname, "port": str(url.port), **extra_options}
            )
        if url.scheme == "rate":
            if not url.netloc.isdigit():
                raise ValueError("a rate address needs a number of rows per second")
            return cls("rate", {"rowsPerSecond": url.netloc, **extra_options})
        return cls("text", {"path": address, **options})

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Return a stream of `msg_key` (null if the source has no key) and `raw_line`."""
        source_df = spark.readStream.format(self.source).options(**self.options).load()
        key = F.col("key") if "key" in source_df.columns else F.lit(None)
        return source_df.select(
            key.cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("raw_line"),
        )
