"""Small edge-case tables that jobs must handle: a hot key, nulls, duplicates and unusual values.

All values here, including identifiers and malformed lines, are synthetic test data.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-null columns, hot key columns). About a third of the rows share the hot key.
NON_NULL_AND_HOT_KEY_COLUMNS = {
    "activity_readings": (["reading_id", "arrival_time"], ["user_name", "device"]),
    "airports": ([], []),
    "bike_trips": (["trip_id"], ["bike_id"]),
    "customer": (["c_custkey"], []),
    "documents": (["doc_id"], []),
    "embeddings": (["vec_id"], []),
    "employees": (["employee_id"], ["mentors"]),
    "events": (["event_id"], ["user_id"]),
    "flights": (["flight_id"], ["fl_date", "origin"]),
    "gene_values": (["study"], ["biomarker_value"]),
    "invoice_lines": (["invoice_no"], ["customer_id", "stock_code"]),
    "ip_ranges": (["ip_start", "ip_end"], []),
    "lineitem": (["l_orderkey"], ["l_orderkey"]),
    "orders": (["o_orderkey"], ["o_custkey", "o_totalprice"]),
    "part": (["p_partkey"], ["p_type", "p_brand"]),
    "product_changes": (
        ["change_id", "changed_at", "load_no", "stock_code"],
        ["stock_code"],
    ),
    "ratings": (["user_id", "movie_id"], ["user_id"]),
    "sequence_lines": (["file_name", "line_no", "raw_line"], []),
    "supplier": (["s_suppkey"], []),
    "topic_lines": (["line_id", "received_at", "topic"], []),
}
UNCHANGED_TABLES = ("nation", "region")
TABLES_WITH_DUPLICATES = (
    "activity_readings",
    "airports",
    "events",
    "flights",
    "gene_values",
    "invoice_lines",
    "ip_ranges",
    "lineitem",
    "product_changes",
    "ratings",
)
ID_COLUMNS = (
    "reading_id",
    "trip_id",
    "doc_id",
    "vec_id",
    "employee_id",
    "flight_id",
    "o_orderkey",
    "p_partkey",
    "change_id",
    "line_id",
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " pad ",
    'a,"b"',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "NA",
    "007",
    "é😀",
    "\uffff",
]
NON_FINITE = [nan, inf, -inf]


def _make_rows(column: str, values: list, **common_fields: object) -> list[dict]:
    return [{column: value, **common_fields} for value in values]


def _make_trip(start: int, end: int, hour: int) -> dict:
    time = datetime(2023, 6, 1, hour)
    return {
        "bike_id": -1,
        "start_station": start,
        "end_station": end,
        "start_time": time,
    }


def _make_push_event(**fields: object) -> str:
    commits = [
        {"message": 'say "hi"\n', "distinct": True},
        {},
        None,
        {"distinct": "yes"},
    ]
    event = {
        "type": "PushEvent",
        "actor": {"login": "odd-one"},
        "payload": {"commits": commits},
    }
    return json.dumps({**event, "created_at": "2024-03-04T10:00:00Z", **fields})


def _make_request_log_line(time: str, url: str = "/", status: str = "200") -> str:
    return f"2024-03-10 {time} 10.0.0.1 odd-session {url} GET {status} 5"


def _make_access_log_line(address: str, referrer: str) -> str:
    return f'{address} - - [04/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "{referrer}" "x"'


EDGE_CASE_LINES = {
    "trades": [
        "2024-03-04 10:00:00,1,007,é,5,1.5,B",
        "2024-02-30 10:00:00,1,007,é,5,1.5,B",
        "2024-03-04 24:00:00,1,2,A,5,1,B",
        "2024-03-04 10:00:60,1,2,A,5,1,B",
        *(
            f"2024-03-04 10:00:00,1,2,A,5,{suffix}"
            for suffix in ("1,B\n", "1.,B", "1,b")
        ),
    ],
    "weblogs": [
        *map(
            _make_request_log_line,
            ["02:00:00.000", "02:05:00.000", "02:10:00.001", "2:00:00.0"],
        ),
        *map(_make_request_log_line, ["02:12:00.999", "02:14:01.000", "02:14:01.500"]),
        _make_request_log_line(
            "03:00:00.000", "/ads/1/2/clickfw/ads/03/4/clickfw", "0404"
        )
        + " x",
    ],
    "access": [
        *(
            _make_access_log_line(address, "-")
            for address in ["0.0.0.7", "0.0.0.8", "256.0.0.1", "001.2.3.4"]
        ),
        _make_access_log_line("::1", "a/b"),
        _make_access_log_line("x", "HTTP://x:1/y/z"),
        "255.255.255.255",
    ],
    "repo_events": [
        *(
            template.replace("_", _make_push_event())
            for template in ["_", " _ ", "_ x", "_]", "[_]", "_,_", "null"]
        ),
        _make_push_event(actor={"login": 7}),
        _make_push_event(created_at="2024-02-30T00:00:00Z"),
        _make_push_event(payload={"commits": 1}),
    ],
    "messages": ["no tab", "ham\t", "\t#A  #a #É\tb #", "SPAM\tx"],
}
EDGE_CASE_ROWS = {
    "activity_readings": [
        *_make_rows("x", NON_FINITE),
        {"x": 0.0, "y": 0.0, "z": 0.0},
        *_make_rows("activity", ["", "STAIRSUP"]),
    ],
    "bike_trips": [
        *[_make_trip(-1, -2, hour=1)] * 2,
        _make_trip(-2, -1, hour=1),
        _make_trip(-2, -1, hour=2),
        _make_trip(-1, -1, hour=3),
        _make_trip(-7, -7, hour=4),
        _make_trip(2**63 - 1, -(2**63), hour=5),
    ],
    "documents": _make_rows(
        "text", [*EDGE_CASE_TEXTS, "Straße\u00a0stop\u2003pots\ttops 😀😀😀 😀😀😀\x0b"]
    ),
    "embeddings": _make_rows(
        "embedding", [[], [1.0] * 63, [nan] * 64, [None] * 64, [0.0] * 64]
    ),
    "employees": [
        *(
            {"first_name": text, "country": text, "gender": text}
            for text in EDGE_CASE_TEXTS
        ),
        {
            "employee_id": -5,
            "first_name": None,
            "second_name": None,
            "login": " odd-one ",
        },
        {
            "employee_id": 0,
            "floor_no": 2**31 - 1,
            "login": "odd-one",
            "mentors": ["odd-one"] * 2,
        },
        *_make_rows("gender", ["F ", "f\n", "F\rM", "f\nm", "M"]),
        *_make_rows(
            "salary_text",
            [" -$1,2,3.4567 ", "$,", ",5", "1.", "1234567890123", "5\n", "$-5"],
        ),
        *_make_rows(
            "unique_id", ["000-00-0012", "12345678", "123456789\n", "١٢٣٤٥٦٧٨٩"]
        ),
        *_make_rows(
            "hired_text",
            ["2020-2-30", "2020-02-29 24:00", "2020-001-01", " mAY 5, 2020 07:08 "],
        ),
        *_make_rows(
            "hired_text",
            ["1/2/99", "1/2/2020", "Sept 1 2020", "3-10-2024 02:30:59", "0000-1-1"],
        ),
        *_make_rows(
            "birth_year",
            [" 019 ", "20", "2100", "19999", "-1"],
            birth_day="29",
            birth_month="2",
        ),
        {
            "emails": [None, "a", "a"],
            "phones": [("home", "+01 02 3 004"), ("", "+1 2 3 4\n")],
        },
        {"emails": [], "phones": None, "address": None},
    ],
    "events": [
        *_make_rows("value", [*NON_FINITE, 2.675, -0.005, 1e12]),
        *_make_rows(
            "ts",
            [datetime(1969, 12, 31, 23, 59, 58, 500_000), datetime(2024, 3, 10, 2, 30)],
        ),
        {"ts": datetime(2023, 11, 30), "value": -0.03, "props": "{"},
    ],
    "flights": [
        *(
            {"carrier": text, "origin": text}
            for text in ["", " pad ", "a/b=c%", "007", 'a,"b"']
        ),
        *_make_rows("dep_delay", ["+5", "5.0", " 5", "5\n", "1234567890", "-0", "007"]),
        {
            "fl_date": date(2007, 1, 1),
            "carrier": "ONE",
            "dep_delay": "1",
            "arr_delay": "1",
        },
        {"carrier": "GAPS", "dep_delay": "NA", "arr_delay": "", "crs_dep_time": -50},
        *_make_rows("crs_dep_time", [-(2**31), 2**31 - 1]),
    ],
    "gene_values": [
        {"gene_id": gene, "patient_id": f"odd{n}", "biomarker_value": Decimal(value)}
        for n in range(45)
        for gene, value in [
            ("flat", 1),
            ("coarse", n % 3),
            ("rising", n),
            ("falling", -n * n),
        ]
        if (n + len(gene)) % 7
    ],
    "invoice_lines": [
        *({"description": text, "country": text} for text in EDGE_CASE_TEXTS),
        {"invoice_no": '<"&\x01>', "description": "BLACK&WHITE <BORED>\x02\t"},
        {"quantity": 2**31 - 1, "unit_price": Decimal("99999999.99")},
        *_make_rows(
            "unit_price",
            [Decimal(price) for price in ("-1", "-1.01", "5", "600", "600.01")],
        ),
        *_make_rows(
            "invoice_date",
            [datetime(2010, 1, 2), datetime(2009, 12, 31, 23, 59, 59, 999_999)],
        ),
        *_make_rows("quantity", [3, -3], customer_id=-1, stock_code=None),
    ],
    "ip_ranges": [
        {"ip_start": start, "ip_end": end}
        for start, end in [
            (-(2**63), 5),
            (2**31, 2**63 - 1),
            (7, 7),
            (9, 8),
            (0, 2**28),
        ]
    ],
    "lineitem": [
        *_make_rows("l_extendedprice", [*NON_FINITE, 1.005, -2.675, 1e17]),
        *_make_rows("l_quantity", [nan, inf, 5.0], l_partkey=81),
        *_make_rows("l_quantity", [nan, 1.0, 2.0], l_partkey=25),
        {"l_orderkey": -1},
        {"l_partkey": -1, "l_suppkey": -1},
    ],
    "orders": [
        *_make_rows("o_totalprice", NON_FINITE),
        *_make_rows("o_orderstatus", [*EDGE_CASE_TEXTS, "a|b", "F "]),
    ],
    "part": [
        *_make_rows("p_retailprice", NON_FINITE),
        {"p_brand": "only one", "p_type": ""},
    ],
    "product_changes": [
        *_make_rows("brand", ["", "a/b"]),
        {
            "stock_code": "new",
            "load_no": 30,
            "description": "RED",
            "list_price": Decimal("-0.10"),
        },
    ],
    "ratings": [
        {"user_id": 2**63 - 1, "movie_id": -(2**63)},
        *_make_rows("rated_at", [-5, 2**63 - 1]),
    ],
    "sequence_lines": [
        {"file_name": name, "line_no": n, "raw_line": line}
        for name in ["a b+%41/é:.fasta", "_hidden.fasta", "loud.FASTA", "cut.fastq"]
        for n, line in enumerate(
            [">x", " >acgtn-*é😀😀😀😀 ", "", "@ACGT", "ac\ngt", "ACGTAC"], 1
        )
    ],
    "topic_lines": [
        {"topic": topic, "raw_line": line}
        for topic in EDGE_CASE_LINES
        for line in [
            *EDGE_CASE_LINES[topic],
            None,
        ]
    ],
}


def _inject_edge_cases(table_name: str, rows: list[dict]) -> list[dict]:
    non_null_columns, hot_key_columns = NON_NULL_AND_HOT_KEY_COLUMNS[table_name]
    rng = random.Random(table_name)
    # Rows sharing an ID must stay identical, so add duplicates only after injecting skew and nulls.
    rows = list({repr(row): row for row in rows}.values())
    template_row = dict(next(row for row in rows if None not in row.values()))
    for row in rows:
        if rng.random() < 1 / 3:
            row.update({column: template_row[column] for column in hot_key_columns})
        row.update(
            {c: None for c in row if c not in non_null_columns and rng.random() < 0.02}
        )
    for n, overrides in enumerate(EDGE_CASE_ROWS.get(table_name, [])):
        new_ids = {
            column: 10**12 + n for column in ID_COLUMNS if column in template_row
        }
        rows.append({**template_row, **new_ids, **overrides})
    if table_name in TABLES_WITH_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 20)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write a copy of each table with edge cases injected, as a directory of two Parquet files."""
    for name in (*NON_NULL_AND_HOT_KEY_COLUMNS, *UNCHANGED_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = (
            table.to_pylist()
            if name in UNCHANGED_TABLES
            else _inject_edge_cases(name, table.to_pylist())
        )
        schema = pa.schema(field.with_nullable(True) for field in table.schema)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in (*NON_NULL_AND_HOT_KEY_COLUMNS, *UNCHANGED_TABLES):
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)
