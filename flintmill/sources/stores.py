"""A common interface for object stores, document stores, key-value stores and search indexes.

Each store's Spark connector must be on the classpath, for example through `--packages`.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from flintmill.sources.files import READ_OPTIONS, WRITE_OPTIONS

_MISSING_CLASS_MESSAGES = (
    "DATA_SOURCE_NOT_FOUND",
    "ClassNotFoundException",
    "No FileSystem for",
)


class ConnectorMissingError(RuntimeError):
    """Raised when a store's connector is not on Spark's classpath."""


@dataclass(frozen=True)
class Store:
    """A Spark data source with its connection options.

    A `flat` store supports only atomic types, so nested columns are serialized as JSON strings.
    """

    source: str
    package: str
    options: Mapping[str, object] = field(repr=False)
    flat: bool = False

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Write `df` to the store."""
        encoded_df = df.withColumns(
            {f.name: F.to_json(f.name) for f in self._as_text(df.schema)}
        )
        options = {**WRITE_OPTIONS.get(self.source, {}), **self.options}
        with self._naming_missing_connector():
            encoded_df.write.format(self.source).mode(mode).options(**options).save()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the store's records with the given `schema`."""
        json_fields = self._as_text(schema)
        storage_schema = StructType(
            [
                StructField(f.name, StringType()) if f in json_fields else f
                for f in schema
            ]
        )
        options = {**READ_OPTIONS.get(self.source, {}), **self.options}
        with self._naming_missing_connector():
            df = (
                spark.read.format(self.source)
                .schema(storage_schema)
                .options(**options)
                .load()
            )
        return df.withColumns(
            {f.name: F.from_json(f.name, f.dataType) for f in json_fields}
        )

    def _as_text(self, schema: StructType) -> list[StructField]:
        return [
            f for f in schema if self.flat and not isinstance(f.dataType, AtomicType)
        ]

    @contextmanager
    def _naming_missing_connector(self) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            if any(message in str(error) for message in _MISSING_CLASS_MESSAGES):
                raise ConnectorMissingError(
                    f"add {self.package} to Spark's packages"
                ) from error
            raise


def folder_store(path: str, file_format: str = "parquet", **options: object) -> Store:
    """Create a file store at any path that Spark can access with the cluster's credentials."""
    if file_format == "csv":
        options = {"multiLine": True, **options}
    package = f"the module for {file_format} files at {path}"
    return Store(
        file_format, package, {"path": path, **options}, flat=file_format == "csv"
    )


def s3_store(
    bucket: str, prefix: str, file_format: str = "parquet", **s3a_settings: object
) -> Store:
    """Create an S3 store. Settings such as `access_key` or `endpoint` apply to this bucket only."""
    options = {
        f"fs.s3a.bucket.{bucket}.{name.replace('_', '.')}": value
        for name, value in s3a_settings.items()
    }
    store = folder_store(f"s3a://{bucket}/{prefix}", file_format, **options)
    return Store(
        store.source, "org.apache.hadoop:hadoop-aws", store.options, store.flat
    )


def oci_store(
    bucket: str,
    namespace: str,
    prefix: str,
    file_format: str = "parquet",
    **client: object,
) -> Store:
    """Create an OCI Object Storage store, with client settings like `hostname`, `auth_tenantId`."""
    options = {
        f"fs.oci.client.{name.replace('_', '.')}": value
        for name, value in client.items()
    }
    store = folder_store(f"oci://{bucket}@{namespace}/{prefix}", file_format, **options)
    return Store(
        store.source, "com.oracle.oci.sdk:oci-hdfs-connector", store.options, store.flat
    )


def mongodb_store(uri: str, database: str, collection: str, key: str) -> Store:
    """Create a MongoDB store. Documents are upserted by `key`, so task retries are idempotent."""
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "idFieldList": key,
    }
    return Store("mongodb", "org.mongodb.spark:mongo-spark-connector_2.13", options)


def redis_store(
    host: str, table: str, key: str, port: int = 6379, **options: object
) -> Store:
    """Create a Redis store that maps each row to a hash named `table:key`."""
    options = {"host": host, "port": port, "table": table, "key.column": key, **options}
    return Store(
        "org.apache.spark.sql.redis", "com.redislabs:spark-redis", options, flat=True
    )


def elasticsearch_store(
    nodes: str, index: str, key: str, port: int = 9200, **options: object
) -> Store:
    """Create an Elasticsearch store that uses the `key` column as the document ID."""
    connection = {
        "es.nodes": nodes,
        "es.port": port,
        "es.resource": index,
        "es.mapping.id": key,
    }
    package = "org.elasticsearch:elasticsearch-spark"
    return Store("org.elasticsearch.spark.sql", package, {**connection, **options})


STORE_FACTORIES = {
    "folder": folder_store,
    "s3": s3_store,
    "oci": oci_store,
    "mongodb": mongodb_store,
    "redis": redis_store,
    "elasticsearch": elasticsearch_store,
}


def store_from_config(config: Mapping[str, object]) -> Store:
    """Build a store from `config`: `kind` selects the factory and the rest are its arguments."""
    kwargs = dict(config)
    kind = kwargs.pop("kind", None)
    if kind not in STORE_FACTORIES:
        raise ValueError(
            f"store kind must be one of {sorted(STORE_FACTORIES)}, not {kind!r}"
        )
    return STORE_FACTORIES[kind](**kwargs)
