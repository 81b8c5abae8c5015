"""Check that every job with equivalent SQL returns the same columns and rows as DuckDB."""

from flintmill.plans import all_jobs, equivalent_sql
from tests.job_runs import parametrize_jobs
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    name: sql for name, job in all_jobs().items() if (sql := equivalent_sql(job))
}

# Jobs that use different code paths for large tables or hot keys.
SIZE_DEPENDENT_JOBS = (
    "bike_round_trips",
    "binary_score_curves",
    "column_profile",
    "delay_outliers",
    "employee_mentor_pairs",
    "flight_delay_ranks",
    "flight_missing_values",
    "flight_running_delays",
    "invoice_history_join",
    "ip_floor_lookup",
    "ip_range_lookup",
    "price_buckets",
    "product_sales_totals",
    "ranking_metrics",
    "skewed_customer_join",
    "station_triangles",
    "tf_idf",
)
# Jobs with special handling for empty tables.
EMPTY_INPUT_EDGE_CASE_JOBS = (
    "column_profile",
    "delay_outliers",
    "distance_histogram",
    "fasta_base_count",
    "flight_partition_overwrite",
    "flight_table_lifecycle",
    "multiclass_metrics",
    "purchase_promotions",
    "quantity_cube",
    "revenue_rollup",
    "star_warehouse_load",
    "stream_trade_dashboard",
    "vector_column_matrix",
)


def assert_matches_sql(outcome):
    expected_columns, expected_rows = run_sql(outcome.data_dir, SQL_BY_JOB[outcome.job])
    assert outcome.result.columns == expected_columns
    assert_same_rows(outcome.rows, expected_rows)


@parametrize_jobs(sorted(SQL_BY_JOB.keys() - SIZE_DEPENDENT_JOBS))
def test_matches_sql_on_edge_case_tables(outcome):
    assert_matches_sql(outcome)


@parametrize_jobs(SIZE_DEPENDENT_JOBS, also_large=True)
def test_matches_sql_at_small_and_large_scale(outcome):
    assert_matches_sql(outcome)


@parametrize_jobs(EMPTY_INPUT_EDGE_CASE_JOBS, "empty")
def test_matches_sql_on_empty_tables(outcome):
    assert_matches_sql(outcome)


@parametrize_jobs(
    ["top_products_per_day", "stream_count_windows", "stream_active_sessions"],
    "typical",
)
def test_matches_sql_on_typical_tables(outcome):
    assert outcome.rows
    assert_matches_sql(outcome)
