"""Tests for cleaning, profiling, upserts, sampling and user-defined functions."""

from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flintmill.functions.json_text import parse_json_object
from flintmill.operators import cleaning, custom, profiling, sampling
from flintmill.operators.history import merge_upsert
from flintmill.operators.json_schemas import describe_fields, infer_json_schema
from flintmill.plans.flights.delays import from_first_delay
from flintmill.plans.products.sizes import steps_below
from flintmill.plans.topics.hashtags import count_hashtags
from flintmill.session import overridden
from flintmill.sources.literals import from_records, to_pandas
from tests.support import assert_same_rows

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def grouped(spark):
    key = F.when(F.col("id") > 1, F.lit(2**60 + 1))
    return spark.range(6, numPartitions=3).withColumn("key", key)


@pytest.mark.parametrize(
    "name", ["InvoiceNo", "Invoice No.", "invoice-no", "INVOICENo"]
)
def test_snake_case(name):
    assert cleaning.snake_case(name) == "invoice_no"


def test_cast_truncates_decimals_and_returns_null_for_invalid_values(spark):
    df = from_records(
        spark, [("0.04",), ("-7.9",), ("x",), ("3000000000",)], "n string"
    )
    assert_same_rows(
        cleaning.cast_columns(df, {"n": "int"}), [(0,), (-7,), (None,), (None,)]
    )


def test_flattens_nested_structs(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('c', named_struct('d', 2), 'e', 3) AS s"
    )
    assert cleaning.flatten_structs(df).first().asDict() == {
        "a.b": 1,
        "s_c_d": 2,
        "s_e": 3,
    }


def test_orphan_keys_are_counted(spark, grouped):
    assert_same_rows(
        profiling.orphan_keys(grouped, spark.range(1).toDF("key"), ["key"]),
        [(2**60 + 1, 4)],
    )


def test_upsert_rejects_duplicate_source_keys(grouped):
    with pytest.raises(ValueError, match="repeated keys"):
        merge_upsert(grouped, grouped, ["key"], ["id"])


def test_upsert_is_idempotent(spark):
    target_df = from_records(spark, [(1, "old"), (2, None)], "key int, text string")
    source_df = from_records(spark, [(1, "new"), (3, None)], "key int, text string")
    merged_df = merge_upsert(target_df, source_df, ["key"], ["text"])
    assert_same_rows(
        merged_df, [(1, "new", "updated"), (2, None, "kept"), (3, None, "inserted")]
    )
    remerged_df = merge_upsert(
        merged_df.drop("merge_action"), source_df, ["key"], ["text"]
    )
    assert_same_rows(remerged_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_sampling_is_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        sampling.mark_exact_sample(
            spark.range(50, numPartitions=n), ["id"], 7, 1, "chosen"
        ).collect()
        for n in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and sum(row.chosen for row in single_partition_rows) == 7
    )


def test_map_with_group_totals_passes_totals_to_udf(grouped):
    def compute_share(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"share": pdf["id"] / pdf["total"]})

    shares_df = custom.map_with_group_totals(
        grouped, ["key"], compute_share, "share double", total=F.sum("id")
    )
    assert_same_rows(shares_df, [(0.0,), (1.0,), *((n / 14,) for n in range(2, 6))])


def test_map_groups_enforces_max_group_rows(grouped):
    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(pdf)]})

    assert_same_rows(
        custom.map_groups(grouped, ["key"], count_rows, "n long"), [(2,), (4,)]
    )
    with pytest.raises(ValueError, match="too large"):
        custom.map_groups(grouped, ["key"], count_rows, "n long", max_group_rows=3)


def test_custom_aggregate_preserves_null_and_large_integer_keys(grouped):
    all_small_df = custom.aggregate_groups(
        grouped,
        ["key"],
        summarize=lambda groups: groups.agg(small=("id", "max")) < 5,
        merge=lambda groups: groups[["small"]].all(),
        summary_schema="small boolean",
    )
    assert_same_rows(all_small_df, [(None, True), (2**60 + 1, False)])


def test_custom_aggregate_handles_multiple_groups_per_call_and_merges_across_batches(
    spark,
):
    def summarize(groups):
        return groups.agg(total=("id", "sum")).assign(groups_in_call=groups.ngroups)

    def merge(groups):
        return groups.agg({"total": "sum", "groups_in_call": "min"})

    df = spark.range(700, numPartitions=2).withColumn("key", F.col("id") % 10)
    with overridden(spark, {ARROW_BATCH_ROWS: 7, "spark.sql.shuffle.partitions": 128}):
        summary_schema = "total long, groups_in_call long"
        totals_df = custom.aggregate_groups(
            df, ["key"], summarize, merge, summary_schema
        )
        assert_same_rows(
            totals_df, [(key, sum(range(key, 700, 10)), 7) for key in range(10)]
        )


def test_map_sorted_groups_preserves_order_across_batches(spark):
    delays_by_day = {"late": [0, 4, 0, 5, -3, 0, 1], "never": [4, 4, 4], None: [9]}
    rows = [
        (day, n, delay)
        for day, delays in delays_by_day.items()
        for n, delay in enumerate(delays)
    ]
    flights_df = from_records(
        spark, rows[::-1], "day string, crs_dep_time int, delay int"
    )
    group_func = partial(from_first_delay, threshold=5)
    schema = "day string, departure_no long, delay int"
    with overridden(spark, {ARROW_BATCH_ROWS: 2}):
        assert_same_rows(
            custom.map_sorted_groups(
                flights_df, ["day"], ["crs_dep_time"], group_func, schema
            ),
            [
                ("late", 4, 5),
                ("late", 5, -3),
                ("late", 6, 0),
                ("late", 7, 1),
                (None, 1, 9),
            ],
        )


def test_scalar_udf_results_match_in_sql_and_dataframe_api(spark):
    expected = [(None, None, None), ("", 0, 0), ("# a#b  #c\t#d #c", 3, 3)]
    df = from_records(spark, [row[:1] for row in expected], "text string")
    hashtag_udf = custom.register_scalar_function(
        spark, "tags_in", count_hashtags, "int"
    )
    assert_same_rows(
        df.select("text", hashtag_udf("text"), F.expr("tags_in(text)")), expected
    )


def test_udtf_results_match_in_sql_and_dataframe_api(spark):
    sizes_df = from_records(spark, [(2,), (2,), (0,), (-1,), (None,)], "n int")
    apply_udtf = custom.register_table_function(spark, "below", steps_below, "step int")
    expected = [(2, 0), (2, 1), (2, 0), (2, 1), (None, None)]
    assert_same_rows(apply_udtf(sizes_df, "n"), expected)
    assert_same_rows(
        spark.sql("SELECT * FROM {sizes}, LATERAL below(n)", sizes=sizes_df), expected
    )


def test_json_schema_is_inferred_from_all_records(spark):
    json_lines = [
        '{"a": 1, "A": true, "n": 1, "mix": {"below": 1}, "list": [[{"x": "1"}, {}], [], null]}',
        '{"a": 2, "a": 3, "n": 1e2, "mix": 7, "empty": {}, "none": null, "list": [[{"x": ""}]]}',
        '{"big": 9223372036854775808, "nothing": [null]}',
        '{"cut": 1',
        '{"extra": 1} 2',
        "[1]",
        None,
    ]
    df = from_records(spark, [(line,) for line in json_lines], "line string")
    parsed_df = df.select(
        parse_json_object("line", infer_json_schema(df, "line")).alias("it")
    )
    expected = [
        ("a", "bigint", 2, 2),
        ("A", "boolean", 1, 1),
        ("big", "double", 1, 1),
        ("empty", "struct", 1, 1),
        ("list", "array", 2, 2),
        ("list[]", "array", 3, 2),
        ("list[][]", "struct", 3, 2),
        ("list[][].x", "string", 2, 2),
        ("mix", "string", 2, 2),
        ("n", "double", 2, 2),
        ("nothing", "array", 1, 1),
    ]
    assert_same_rows(describe_fields(parsed_df, "it"), expected)
    with pytest.raises(ValueError, match="more than 3"):
        infer_json_schema(df, "line", max_fields=3)


def test_to_pandas_raises_instead_of_truncating(grouped):
    assert len(to_pandas(grouped, max_rows=6)) == 6
    with pytest.raises(ValueError, match="more than 5 rows"):
        to_pandas(grouped, max_rows=5)
