"""Reconstruct named files from their lines and build file inventories.

Spark's writers generate their own file names and its readers load whole files into memory. Tasks
therefore stream these files through Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.session import shuffle_partitions
from flintmill.sources.files import read_files, write_files
from flintmill.sources.text_files import decode_percent
from flintmill.storage import qualified_path

_READ_CHUNK_BYTES = 8 * 1024 * 1024


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI produced by `qualified_path`."""
    if not urlsplit(path).scheme:
        raise ValueError(
            f"{path} names no file system, so a task might take it for its own disk"
        )
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_file_name(file_name: str) -> str:
    """Percent-encode characters that a file system would reject or that hide a file from Spark."""
    name = quote(file_name, safe="")
    return (
        f"%{ord(name[0]):02X}{name[1:]}" if name.startswith((".", "_")) else name or "%"
    )


def restore_files(
    lines: DataFrame, root: str, name_col: str, order_col: str, line_col: str
) -> None:
    """Write each file's lines in order, as UTF-8, to hash-sharded directories under `root`.

    Lines are sorted by Spark and streamed to storage, so no file is held in memory. Each file is
    written to a temporary path and renamed once complete, which makes task retries safe.
    """
    root = qualified_path(lines.sparkSession, root)

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base_path = resolve_filesystem(root)
        chunks = (
            chunk
            for pdf in batches
            for chunk in pdf.groupby(name_col, sort=False)[line_col]
        )
        for file_name, file_chunks in groupby(chunks, key=itemgetter(0)):
            digest = hashlib.sha256(file_name.encode()).hexdigest()
            shard_dir = f"{base_path}/{digest[0]}/{digest[1]}"
            temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
            filesystem.create_dir(shard_dir)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                for _, chunk_lines in file_chunks:
                    stream.write(("\n".join(chunk_lines) + "\n").encode())
            filesystem.move(temp_path, f"{shard_dir}/{_encode_file_name(file_name)}")
            yield pd.DataFrame({"file_name": [file_name], "folder": [shard_dir]})

    manifest = (
        lines.repartition(shuffle_partitions(lines.sparkSession), name_col)
        .sortWithinPartitions(name_col, order_col)
        .select(name_col, line_col)
        .mapInPandas(write_partition, "file_name string, folder string")
    )
    write_files(manifest, f"{root}/_manifest")


def _streamed_md5(paths: pd.Series) -> pd.Series:
    def compute_md5(path: str) -> str:
        filesystem, file_path = resolve_filesystem(path)
        md5 = hashlib.md5(usedforsecurity=False)
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            while chunk := stream.read(_READ_CHUNK_BYTES):
                md5.update(chunk)
        return md5.hexdigest()

    return paths.map(compute_md5)


def file_inventory(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    in_memory_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """List the name, size, MD5 and modification time of files under `root` matching `pattern`.

    Files larger than `in_memory_bytes` are hashed in chunks instead of being loaded into memory.
    """
    files = read_files(
        spark, root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    small_df = files.where(F.col("length") <= in_memory_bytes).withColumn(
        "md5", F.md5("content")
    )
    large_df = files.where(F.col("length") > in_memory_bytes).withColumn(
        "md5", F.pandas_udf(_streamed_md5, "string")("path")
    )
    return small_df.unionByName(large_df).select(
        decode_percent(F.substring_index("path", "/", -1)).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("md5").alias("content_md5"),
        F.col("modificationTime").alias("modified_at"),
    )
