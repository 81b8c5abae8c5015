"""Tests for the command-line interface, using small synthetic input files."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from flintmill.cli import main
from flintmill.plans import all_jobs
from tests.support import assert_same_rows, read_parquet_rows, read_text_lines

ACCESS_LOG_LINE = '1.2.3.4 - - [04/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "http://a.example/b" "x"\n'
INVOICES_CSV = (
    "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country\n"
    '1,A,"RED ""mug"",\nlarge",2,2010-01-01 10:00:00,1.50,,North\n'
    "1,B,BLUE,-1,2010-01-01 10:00:00,0,7,South\n"
)
FASTQ = "@r1\nACca\n+\n@AAA\n@r2\nCC"

# Maps each command line to its input files and expected output rows.
FILE_COMMANDS = {
    "respondents IN": (
        {"a.csv": "Age,Country\n39,X\n40,X\n,X\n20,\n"},
        [("X", 1), (None, 1)],
    ),
    "referrers IN": (
        {"a.log": ACCESS_LOG_LINE + "cut\n", "b.log.gz": ACCESS_LOG_LINE},
        [("http://a.example", 2), ("", 1)],
    ),
    "invoice-totals IN": (
        {"a.csv": INVOICES_CSV},
        [
            ("North", "1", 1, 2, 3, 0, 0, 1, True),
            ("South", "1", 1, -1, 0, 1, 0, 0, False),
        ],
    ),
    "colour-totals IN --country North": (
        {"a.csv": INVOICES_CSV},
        [("North", "RED", 1, 2)],
    ),
    "top-movies 2 IN --input-format csv": (
        {"a.csv": "userId,movieId\n1,10\n1,9\n1,30\n2,30\n"},
        [(1, 30, 2), (2, 9, 1)],
    ),
    "word-count IN 2 2": ({"a.txt": "to be a\na to"}, [("to", 2)]),
    "tf-idf IN": (
        {"a b.txt": "cat cat", "c.txt": "cat a"},
        [("a b.txt", "cat", 2, 0, 0), ("c.txt", "cat", 1, 0, 0)],
    ),
    "fasta-counts IN": (
        {"a": ">cat\nAa n\n"},
        [("a", 2, True), ("n", 1, False), ("sequences", 1, False)],
    ),
    "fastq-counts IN": ({"a": FASTQ}, [("a", 2), ("c", 4), ("reads", 2)]),
    "top-kmers IN 2 1": ({"a.fastq": FASTQ}, [("fastq", 2, 1, "AC", 1)]),
    "rank-product IN OUT": (
        {"s1": "g1,5\ng2,1\n", "s2": "g1,1\ng2,-5\n"},
        [("g1", 2, 2**0.5), ("g2", 2, 2**0.5)],
    ),
    "pagerank IN 1": ({"a": "x,y\nx,y\n"}, [("x", 0.15), ("y", 1.0)]),
    "activity-counts IN OUT CHECKPOINT": (
        {"a.json": '{"activity": "sit"}\n{}\n'},
        [("sit", 1), (None, 1)],
    ),
}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that resolves upper-case arguments to paths under ``tmp_path``."""

    def run_command(command_line, files=None):
        (tmp_path / "IN").mkdir(exist_ok=True)
        for name, text in (files or {}).items():
            content = (
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
            (tmp_path / "IN" / name).write_bytes(content)
        main(
            [
                str(tmp_path / arg) if arg.isupper() else arg
                for arg in command_line.split()
            ]
        )

    return run_command


@pytest.mark.parametrize("line", FILE_COMMANDS)
def test_file_commands_write_expected_rows(command, tmp_path, line):
    files, expected = FILE_COMMANDS[line]
    command(f"{line} --output RESULT", files)
    assert_same_rows(read_parquet_rows(tmp_path / "RESULT"), expected)


def test_push_counts_are_written_in_descending_order(command, tmp_path):
    (tmp_path / "STAFF").write_text("ann \nbo\nbo\n")
    push_events = (
        json.dumps({"type": "PushEvent", "actor": {"login": login}})
        for login in ("ann", "bo", "bo", "x")
    )
    command("push-counts IN STAFF RESULT csv", {"events.json": "\n".join(push_events)})
    assert read_text_lines(tmp_path / "RESULT") == ["login,pushes", "bo,2", "ann,1"]


def test_desk_report_applies_config_and_overwrites_previous_report(
    command, tmp_path, data_dirs
):
    (tmp_path / "CONFIG").write_text('{"steps_per_floor": 0}')
    employees_path = f"{data_dirs['typical']}/employees.parquet"
    command(f"desk-report {employees_path} REPORT")
    n_lines = len(read_text_lines(tmp_path / "REPORT" / "desks"))
    command(f"desk-report {employees_path} REPORT --config CONFIG")
    steps = [
        line.rpartition(",")[2]
        for line in read_text_lines(tmp_path / "REPORT" / "desks")
    ]
    assert len(steps) == n_lines and set(steps) == {"steps_to_desk", "0", ""}


def test_existing_output_is_not_overwritten(command, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        command("word-count IN 1 1 --output IN", {"a.txt": "keep me"})
    assert (tmp_path / "IN" / "a.txt").exists()


def test_session_counts_resume_from_checkpoint(command, tmp_path):
    def make_log_line(time, session_id):
        return f"2024-01-01 10:{time}.000 10.0.0.1 {session_id} / GET 200 1\n"

    command_line = "active-sessions IN OUT CHECKPOINT --timeout 1"
    command(
        command_line,
        {"first": make_log_line("01:00", "a") + make_log_line("01:01", "a")},
    )
    command(f"{command_line} --output RESULT", {"late": make_log_line("00:00", "b")})
    assert [active for _, active in sorted(read_parquet_rows(tmp_path / "RESULT"))] == [
        1,
        2,
        1,
    ]


def test_trade_dashboard_is_written_after_each_batch(command, tmp_path):
    for name, hour in (("first", 10), ("second", 11)):
        command(
            "trade-dashboard IN OUT CHECKPOINT",
            {name: f"2024-01-01 {hour}:00:00,1,07,{name},2,3,B"},
        )
    expected = [
        ("BUYS", 1, None, 2),
        ("SELLS", 1, None, 0),
        ("TOP5CLIENTS", 1, "7", 12),
        ("TOP5STOCKS", 1, "second", 2),
    ]
    assert_same_rows(
        read_parquet_rows(tmp_path / "OUT" / "dashboard" / "batch=1"), expected
    )


def test_relay_forwards_only_new_lines(command, tmp_path):
    for name in ("first", "second"):
        command("relay IN OUT CHECKPOINT", {name: name})
    assert_same_rows(
        [row[:2] for row in read_parquet_rows(tmp_path / "OUT")],
        [(None, "first"), (None, "second")],
    )


def test_run_command_passes_parameters_to_job(command, tmp_path, data_dirs):
    command(f"run most_rated_movies {data_dirs['odd']} n=3 --output RESULT")
    assert [row[0] for row in read_parquet_rows(tmp_path / "RESULT")] == [1, 2, 3]


def test_sql_command_queries_tables_in_directory(spark, tmp_path):
    spark.sql("SELECT 'woman' AS answer").write.parquet(
        str(tmp_path / "answers.parquet")
    )
    query = "SELECT gender_class(answer) AS class FROM answers"
    main(["sql", str(tmp_path), query, "--output", str(tmp_path / "result")])
    assert read_parquet_rows(tmp_path / "result") == [("Female",)]


def test_transfer_between_configured_stores(command, tmp_path):
    config = {
        "schema": "id int, tags array<string>",
        "from": {"kind": "folder", "path": str(tmp_path / "IN"), "file_format": "json"},
        "to": {"kind": "folder", "path": str(tmp_path / "OUT")},
    }
    (tmp_path / "CONFIG").write_text(json.dumps(config))
    command("transfer CONFIG", {"a.json": '{"id": 1, "tags": ["x"]}'})
    assert read_parquet_rows(tmp_path / "OUT") == [(1, ["x"])]


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(f"{name}(" in listing and f"`{name}`" in job_docs for name in all_jobs())


@pytest.mark.parametrize(
    "line",
    [
        "respondents",
        "run no_such_job data",
        "top-movies 0 ratings",
        "web-metrics logs out",
        "web-metrics logs out logs/",
        "web-metrics kafka://broker out checkpoint",
        "active-sessions logs out checkpoint --timeout 0",
    ],
)
def test_invalid_arguments_exit_with_usage_message(capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code != 0 and "usage:" in capsys.readouterr().err
