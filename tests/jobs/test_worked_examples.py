"""Test tie-breaking and null handling on small tables against hand-computed results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from flintmill.plans import all_jobs
from flintmill.sources.files import write_files
from flintmill.sources.literals import from_records
from flintmill.sources.tables import table_path
from tests.support import assert_same_rows

ORDERS_SCHEMA = (
    "o_orderkey long, o_custkey long, o_orderstatus string, o_orderdate timestamp_ntz"
)


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a job on input tables, each given as ``[schema, *rows]``."""

    def run_job(job_name, **tables):
        for name, (schema, *rows) in tables.items():
            write_files(from_records(spark, rows, schema), table_path(tmp_path, name))
        return all_jobs()[job_name](spark, str(tmp_path))

    return run_job


def topic(name, *lines):
    rows = ((line_id, name, line) for line_id, line in enumerate(lines))
    return ["line_id long, topic string, raw_line string", *rows]


def test_top_products_uses_dense_rank_and_ignores_nan_prices(result_of):
    day = date(2024, 1, 2)
    prices = [
        (1, 9),
        (2, 4.5),
        (2, 4.5),
        (None, 8),
        (3, 7),
        (3, math.nan),
        (4, 6),
        (5, 5),
        (6, 4),
    ]
    result = result_of(
        "top_products_per_day",
        orders=[
            ORDERS_SCHEMA,
            (1, 1, "F", "2024-01-02 23:59"),
            (2, 1, "f", day),
            (3, 1, "F", None),
        ],
        lineitem=[
            "l_orderkey long, l_partkey long, l_extendedprice double",
            *((order_key, *price) for order_key in (1, 2, 3) for price in prices),
        ],
    )
    ranked = [(1, 9, 1), (2, 9, 1), (None, 8, 2), (3, 7, 3), (4, 6, 4), (5, 5, 5)]
    assert_same_rows(result, [(day, *row) for row in ranked])


def test_retention_handles_year_boundaries(result_of):
    orders = [
        (1, "1997-12-31 23:59:59"),
        (2, "1998-01-01"),
        (3, "1998-12-31 23:59:59"),
        (3, "1999-01-01"),
        (4, "1999-12-31 23:59:59"),
        (5, "2000-01-01"),
        (6, None),
        (None, "1998-06-01"),
    ]
    result = result_of(
        "customer_retention",
        orders=[ORDERS_SCHEMA, *((0, c, "F", t) for c, t in orders)],
    )
    active = [("active", customer) for customer in (2, 3, 4)]
    assert_same_rows(result, [*active, ("lost", 2), ("kept", 3), ("won", 4)])


def test_most_rated_movies_breaks_ties_by_id(result_of):
    ratings = [(movie, None) for movie in [*range(12, 0, -1), 12]]
    result = result_of(
        "most_rated_movies", ratings=["movie_id long, rating double", *ratings]
    )
    assert_same_rows(
        result, [(1, 12, 2), *((movie + 1, movie, 1) for movie in range(1, 10))]
    )


def test_ip_floor_lookup_breaks_ties_by_narrowest_range_then_location(result_of):
    ranges = [(5, 9, "a"), (5, 7, None), (5, 7, "c"), (5, 7, "b")]
    result = result_of(
        "ip_floor_lookup",
        topic_lines=topic(
            "access", "0.0.0.4", "0.0.0.5 -", "0.0.0.8", "0.0.0.256", None
        ),
        ip_ranges=["ip_start long, ip_end long, loc string", *ranges],
    )
    unmatched = [
        (line_id, ip, None, None, None)
        for line_id, ip in [(0, 4), (3, None), (4, None)]
    ]
    assert_same_rows(result, [(1, 5, 5, "b", True), (2, 8, 5, "b", False), *unmatched])


def test_sum_of_all_null_values_is_null(result_of):
    lines = [
        (None, "1", None, 2),
        ("x", "1", -2, 1.5),
        ("x", "1", 0, 1),
        ("x", "1", 5, None),
    ]
    schema = "country string, invoice_no string, quantity int, unit_price decimal(10,2)"
    assert_same_rows(
        result_of("invoice_totals", invoice_lines=[schema, *lines]),
        [
            (None, "1", 1, None, None, 0, 0, 0, True),
            ("x", "1", 3, 3, -3, 1, 1, 1, False),
        ],
    )


def test_tied_departures_are_ordered_by_id_but_share_range_frame(
    result_of, at_any_size
):
    flights = [
        (1, 800, "1"),
        (3, 900, "100"),
        (2, 900, "10"),
        (2, 900, "10"),
        (4, 901, "-5"),
    ]
    schema = (
        "flight_id long, crs_dep_time int, dep_delay string, arr_delay string, "
        "fl_date date, origin string, cancelled int"
    )
    rows = [(*flight, None, None, None, 0) for flight in [*flights, (5, 850, "NA")]]
    expected = [
        (1, 1, None, 10, 1, -5, 1, 1, 1),
        (2, 10, 1, 100, 1, -5, 11, 11, 111),
        (3, 100, 10, -5, 1, -5, 111, 111, 111),
        (4, -5, 100, None, 1, -5, 106, 106, 105),
    ]
    assert_same_rows(
        result_of("flight_running_delays", flights=[schema, *rows]), expected
    )


def test_idf_counts_empty_and_null_documents(result_of):
    texts = ["cat\N{NO-BREAK SPACE}cat Cat ox", "cat", "", None]
    result = result_of(
        "tf_idf", documents=["doc_id long, text string", *enumerate(texts)]
    )
    common_idf = math.log10(2)
    rare_idf = math.log10(4)
    weights = [
        (0, "cat", 2, common_idf),
        (0, "Cat", 1, rare_idf),
        (1, "cat", 1, common_idf),
    ]
    assert_same_rows(result, [(*row, row[2] * row[3]) for row in weights])


def test_push_event_parsing_tolerates_duplicate_keys_and_malformed_fields(result_of):
    # Synthetic events.
    events = topic(
        "repo_events",
        '{"id": 1, "id": 2, "repo": 5, "type": "PushEvent", "actor": {"login": "a"}}',
        '{"payload": {"commits": [7, {"message": "m", "distinct": "no"}]}, "type": "PushEvent"}',
        '{"payload": {"commits": {"a": [1]}}, "actor": {"login": "a"}, "type": "PushEvent"}',
        '{"type": "PushEvent", "actor": {"login": 7}}',
    )
    employees = ["login string", ("a",), ("a ",), ("7",), (None,)]
    pushes = result_of("employee_push_counts", topic_lines=events, employees=employees)
    assert_same_rows(pushes, [("a", 2)])
    commits = result_of("repo_commits_flatten").select(
        "commit_no", "message", "is_distinct"
    )
    assert_same_rows(commits, [(0, None, None), (1, "m", None)])


def test_lines_without_tab_delimiter_have_null_label_and_tags(result_of):
    lines = topic("messages", None, "#no tab", "\t", "ham\t# #a\t#b", "ham\t#a #a")
    assert_same_rows(
        result_of("message_tag_report", topic_lines=lines),
        [(None, None, 2), ("", 0, 1), ("ham", 2, 2)],
    )


def test_sale_span_between_month_ends_is_whole_months(result_of):
    lines = [
        (" ÉLAN o'CLOCK\tSET", "2011-01-31 10:00"),
        (" élan O'clock\tset", "2011-02-28 09:00"),
        ("mug", "2011-03-10"),
        ("mug", None),
        (None, "2012-01-01"),
    ]
    schema = "description string, invoice_date timestamp_ntz"
    expected = [
        (
            " Élan O'clock\tset",
            2,
            date(2011, 1, 31),
            date(2011, 2, 28),
            1,
            Decimal("0.42"),
        ),
        ("Mug", 1, date(2011, 3, 10), date(2011, 3, 10), 0, 0),
    ]
    assert_same_rows(
        result_of("product_sale_spans", invoice_lines=[schema, *lines]), expected
    )
