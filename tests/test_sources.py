"""Read/write round-trip tests for files, catalog tables, databases and stores."""

import hashlib
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flintmill.session import overridden
from flintmill.sources import files, stores
from flintmill.sources.catalog import Database, ScratchDatabase
from flintmill.sources.file_trees import file_inventory, resolve_filesystem
from flintmill.sources.literals import from_records
from flintmill.sources.row_writers import (
    JsonLinesWriter,
    for_each_row,
    write_partitions,
)
from flintmill.sources.snapshots import read_version, save_version
from flintmill.sources.text_files import read_csv_column, read_numbered_lines
from flintmill.storage import path_exists, qualified_path
from flintmill.workspace import (
    delete_stored_table,
    resolve_output_dir,
    shared_folder,
    store_table,
)
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_round_trip_preserves_strings_and_timestamps(spark, tmp_path, file_format):
    rows = [
        (text, "2024-03-10 02:30:00.000001") for text in [None, "\\N", *EDGE_CASE_TEXTS]
    ]
    df = from_records(spark, rows, "text string, time timestamp_ntz")
    options = {"multiLine": True, "compression": "gzip"} if file_format == "csv" else {}
    reloaded_df = files.write_and_reopen(df, str(tmp_path), file_format, **options)
    assert_same_rows(
        reloaded_df, [(text, datetime(2024, 3, 10, 2, 30, 0, 1)) for text, _ in rows]
    )


def test_parse_mode_controls_malformed_record_handling(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("a,b\n1,2\n3\nx,4\n")

    def read_rows(mode):
        return files.read_files(
            spark, str(tmp_path), "csv", "a int, b int", mode=mode
        ).collect()

    assert read_rows("DROPMALFORMED") == [(1, 2)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_rows("FAILFAST")


def test_installed_formats_are_recognised(spark):
    assert files.has_format(spark, "orc")


def test_schema_inferred_from_sample_file_applies_to_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,n\n007,1\n")
    (tmp_path / "b.csv").write_text("code,n\n08,2\n")
    sample_path = str(tmp_path / "a.csv")
    df = files.read_inferred(
        spark, str(tmp_path), keep_as_text=["code"], infer_from=sample_path
    )
    assert_same_rows(df, [("007", 1), ("08", 2)])


def test_compaction_splits_only_large_partitions(spark, tmp_path):
    df = spark.range(400).withColumn(
        "size", F.when(F.col("id") < 20, "small").otherwise("large")
    )
    compacted_df = files.compact(
        df, str(tmp_path), ["size"], df.groupBy("size").count(), 50
    )
    assert_same_rows(compacted_df, df)
    n_small, n_large = (
        len(list(tmp_path.glob(f"size={s}/*.parquet"))) for s in ("small", "large")
    )
    assert n_small == 1 < n_large


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a b.txt", "c+d.txt"):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, 300)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [(name, n, str(n)) for name in ("a b.txt", "c+d.txt") for n in range(1, 300)],
    )


def test_file_inventory_computes_md5_for_small_and_large_files(spark, tmp_path):
    contents = {"small.gz": b"abc", "very large.gz": b"abc" * 100}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    inventory_df = file_inventory(spark, str(tmp_path), in_memory_bytes=10).drop(
        "modified_at"
    )
    assert_same_rows(
        inventory_df,
        [(n, len(c), hashlib.md5(c).hexdigest()) for n, c in contents.items()],
    )


def test_earlier_versions_stay_readable(spark, tmp_path):
    for version in (1, 2):
        save_version(spark.range(version), str(tmp_path), version)
    assert [
        read_version(spark, str(tmp_path), version).count() for version in (1, 2)
    ] == [1, 2]


def test_partition_overwrite_preserves_other_partition_files(spark, tmp_path):
    database = Database.at(spark, str(tmp_path / "db"))
    schema = "month int, n int"
    database.save(from_records(spark, [(1, 10), (2, 20)], schema), "sales", ["month"])
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("db/sales/month=1/*")
    }

    database.replace_partitions(from_records(spark, [(2, 21)], schema), "sales")
    database.append(from_records(spark, [(2, 22)], schema), "sales")
    files.write_files(from_records(spark, [(30,)], "n int"), str(tmp_path / "march"))
    database.add_partition("sales", {"month": 3}, str(tmp_path / "march"))
    assert_same_rows(database.read("sales"), [(10, 1), (21, 2), (22, 2), (30, 3)])
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    with pytest.raises(ValueError, match="not an external table"):
        database.drop_external("sales")


@pytest.mark.parametrize(
    "config",
    [
        # The hosts and secret key are fake; no connection is attempted without the connector.
        {"kind": "s3", "bucket": "staff", "prefix": "all", "secret_key": "made-up"},
        {"kind": "oci", "bucket": "staff", "namespace": "tenant", "prefix": "all"},
        {
            "kind": "mongodb",
            "uri": "mongodb://db.invalid",
            "database": "d",
            "collection": "c",
            "key": "id",
        },
        {"kind": "redis", "host": "cache.invalid", "table": "staff", "key": "id"},
        {
            "kind": "elasticsearch",
            "nodes": "search.invalid",
            "index": "staff",
            "key": "id",
        },
    ],
    ids=lambda config: config["kind"],
)
def test_missing_connector_error_includes_package_name(spark, config):
    store = stores.store_from_config(config)
    assert "made-up" not in repr(store)
    with pytest.raises(stores.ConnectorMissingError, match=store.package):
        store.write(spark.range(1))


def test_s3_options_are_scoped_to_bucket():
    assert stores.s3_store("staff", "all", endpoint_region="north").options == {
        "path": "s3a://staff/all",
        "fs.s3a.bucket.staff.endpoint.region": "north",
    }


def test_outputs_and_checkpoints_use_session_shared_directory(spark, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf=conf)
    first_dir = resolve_output_dir(session, "job")
    second_dir = resolve_output_dir(session, "job")
    assert first_dir != second_dir and first_dir.startswith(str(tmp_path))
    assert str(tmp_path) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_resolve_filesystem_requires_qualified_path(spark, tmp_path):
    assert qualified_path(spark, f"{tmp_path}/a b") == f"file:{tmp_path}/a b"
    assert resolve_filesystem(f"file:{tmp_path}/a b")[1] == f"{tmp_path}/a b"
    with pytest.raises(ValueError, match="names no file system"):
        resolve_filesystem(str(tmp_path))


def test_scratch_database_deletes_only_managed_table_data(spark, tmp_path):
    files.write_files(spark.range(3), str(tmp_path / "theirs"))
    database = ScratchDatabase.at(spark, str(tmp_path))
    database.save(spark.range(2), "own")
    database.create_external("theirs", str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="not a managed table"):
        database.truncate("theirs")
    database.drop()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_writer_cleans_up_on_error_and_retries_are_idempotent(spark, tmp_path):
    class FailingWriter(JsonLinesWriter):
        def write(self, row):
            super().write(row)
            raise OSError("disk full")

    df = spark.range(3, numPartitions=1)
    output_dir = f"file:{tmp_path}"
    with pytest.raises(PythonException, match="disk full"):
        write_partitions(
            df, lambda partition_id: FailingWriter(output_dir, partition_id)
        )
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        write_partitions(
            df, lambda partition_id: JsonLinesWriter(output_dir, partition_id)
        )
    assert_same_rows(spark.read.json(output_dir), df)


def test_for_each_row_invokes_callback_on_every_row(spark, tmp_path):
    for_each_row(spark.range(4), lambda row: (tmp_path / str(row["id"])).touch())
    assert sorted(path.name for path in tmp_path.iterdir()) == list("0123")


def test_only_tables_stored_by_current_run_can_be_deleted(spark):
    stored_df = store_table(spark.range(3))
    [table_dir] = {path.rpartition("/")[0] for path in stored_df.inputFiles()}
    with pytest.raises(KeyError):
        delete_stored_table(spark.read.parquet(table_dir))
    assert store_table(stored_df.filter("id > 0"), superseding=stored_df).count() == 2
    assert not path_exists(spark, table_dir)


def test_read_csv_column_matches_spark_csv_parser(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            'Who,movieId,n\r\na,1,2\n"x,""y","2",3\n\nb,,4\nshort\nc,3\n'
        )
    expected_df = files.read_files(spark, str(tmp_path), "csv").select("movieId")
    assert_same_rows(read_csv_column(spark, str(tmp_path), "movie_id"), expected_df)
