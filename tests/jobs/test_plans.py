"""Check that physical plans retain the optimizations that keep jobs efficient on large tables."""

import re

import pytest

from flintmill.workspace import materialize, store_table
from tests.job_runs import parametrize_jobs
from tests.support import get_physical_plan


@parametrize_jobs("most_rated_movies")
def test_top_n_prunes_columns_and_avoids_global_sort(outcome):
    plan = get_physical_plan(outcome.result)
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@parametrize_jobs(["top_products_per_day", "top_kmers", "product_snapshot_as_of"])
def test_window_group_limit_is_applied_before_shuffle(outcome):
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(outcome.result))


@parametrize_jobs(
    ["hashed_term_vectors", "orders_stratified_sample", "skewed_customer_join"]
)
def test_large_table_is_not_shuffled(outcome):
    assert "hashpartitioning" not in get_physical_plan(outcome.result)


@parametrize_jobs(["customer_month_activity", "customer_year_baskets"])
def test_date_filters_are_pushed_down(outcome):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual", get_physical_plan(outcome.result)
    )


@parametrize_jobs(
    [
        "employee_gender_classes",
        "mixed_date_parse",
        "repo_commits_flatten",
        "ip_range_lookup",
    ]
)
def test_parsing_avoids_python_udfs(outcome):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(outcome.result))


@parametrize_jobs("tf_idf")
def test_small_vocabulary_is_broadcast_without_shuffling_by_word(outcome):
    assert "hashpartitioning(word" not in get_physical_plan(outcome.result)
    assert "BroadcastHashJoin" in get_physical_plan(outcome.result)


@parametrize_jobs("customer_retention")
def test_set_operations_share_one_scan(outcome):
    assert outcome.rows and "FileScan" not in get_physical_plan(outcome.result)


def test_nested_loop_join_is_detected_before_materialization(spark):
    for materialize_fn in (materialize, store_table):
        with pytest.raises(AssertionError):
            materialize_fn(spark.range(2).crossJoin(spark.range(2).toDF("other")))
