"""Batch and streaming parsers for raw text records. Malformed lines never raise errors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, evaluate_once
from flintmill.functions.dates import CLOCK_TIME, ISO_DATE
from flintmill.functions.json_text import json_value, parse_json_object

# time,order id,client id,symbol,amount,price,side
_TRADE = (
    rf"\A{ISO_DATE} {CLOCK_TIME},[0-9]{{1,18}},[0-9]{{1,18}},[^,]+,"
    r"[0-9]{1,9},[0-9]{1,8}(?:\.[0-9]{1,2})?,[BS]\z"
)
# date time ip session url method status milliseconds, plus optional trailing fields
_WEB_REQUEST = rf"\A{ISO_DATE} {CLOCK_TIME}\.[0-9]{{3}}(?: [^ ]++){{4}}(?: [0-9]{{1,9}}){{2}}(?: |\z)"
# The Combined Log Format pattern and the capture group index of each field.
_ACCESS_LOG = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "([^"]*)'
_ACCESS_LOG_GROUPS = {
    "address": 1,
    "time_text": 4,
    "method": 5,
    "request": 6,
    "status": 8,
    "referrer": 10,
    "agent": 11,
}
_IPV4 = r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"
# Commits are parsed individually so that one malformed commit doesn't invalidate the array.
_REPO_EVENT_SCHEMA = (
    "type variant, actor struct<login: variant>, repo struct<name: variant>, "
    "created_at variant, payload struct<commits: array<string>>"
)
_COMMIT_SCHEMA = "message variant, distinct variant"
_UTC_TIME = rf"\A({ISO_DATE}T{CLOCK_TIME})Z\z"


def _split_matching(
    lines: DataFrame, line_col: str, pattern: str, separator: str
) -> DataFrame:
    """Split lines matching `pattern` into a `_fields` array, which is null for other lines."""
    tokens = F.when(F.col(line_col).rlike(pattern), F.split(line_col, separator))
    return lines.withColumn("_fields", evaluate_once(tokens))


def _with_validated_fields(
    lines: DataFrame, ts: Column, fields: Mapping[str, Column]
) -> DataFrame:
    """Add `is_valid` and `fields`. Rows with a null timestamp are invalid and get null fields."""
    is_valid = ts.isNotNull()
    validated_fields = {name: F.when(is_valid, value) for name, value in fields.items()}
    return lines.withColumns({"is_valid": is_valid, **validated_fields}).drop("_fields")


def parse_trades(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse comma-separated stock orders into typed columns and an `is_valid` flag."""
    tokens = F.col("_fields")
    ts = tokens[0].try_cast("timestamp_ntz")
    fields = {
        "trade_time": ts,
        "order_id": tokens[1].cast("bigint"),
        "client_id": tokens[2].cast("bigint"),
        "symbol": tokens[3],
        "amount": tokens[4].cast("int"),
        "price": tokens[5].cast("decimal(10,2)"),
        "is_buy": tokens[6] == "B",
    }
    return _with_validated_fields(
        _split_matching(lines, line_col, _TRADE, ","), ts, fields
    )


def parse_web_requests(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse space-separated application log lines into typed columns and an `is_valid` flag."""
    tokens = F.col("_fields")
    ts = F.concat(tokens[0], F.lit(" "), tokens[1]).try_cast("timestamp_ntz")
    fields = {
        "request_time": ts,
        "ip": tokens[2],
        "session": tokens[3],
        "url": tokens[4],
        "method": tokens[5],
        "status": tokens[6].cast("int"),
        "response_ms": tokens[7].cast("int"),
    }
    return _with_validated_fields(
        _split_matching(lines, line_col, _WEB_REQUEST, " "), ts, fields
    )


def parse_access_log(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse Combined Log Format lines into string columns, which are empty for malformed lines."""
    text = F.coalesce(line_col, F.lit(""))
    return lines.withColumns(
        {
            name: F.regexp_extract(text, _ACCESS_LOG, n)
            for name, n in _ACCESS_LOG_GROUPS.items()
        }
    )


def parse_messages(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Split lines at their first tab into `label` and `text`, dropping those without a tab."""
    tokens = F.split(line_col, "\t", 2)
    valid_df = lines.filter(F.col(line_col).contains("\t"))
    return valid_df.withColumns({"label": F.get(tokens, 0), "text": F.get(tokens, 1)})


def parse_repo_events(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse JSON repository events into columns. Missing or unparseable fields are null."""
    created_at = F.regexp_extract(json_value("_event.created_at"), _UTC_TIME, 1)

    def extract_commit_fields(commit: Column) -> Column:
        return F.struct(
            json_value(commit["message"]).alias("message"),
            json_value(commit["distinct"], "boolean").alias("distinct"),
        )

    commits = F.transform(
        "_event.payload.commits", lambda text: F.from_json(text, _COMMIT_SCHEMA)
    )
    fields = {
        "event_type": json_value("_event.type"),
        "login": json_value("_event.actor.login"),
        "repo_name": json_value("_event.repo.name"),
        "created_at": created_at.try_cast("timestamp_ntz"),
        "commits": F.transform(commits, extract_commit_fields),
    }
    parsed = lines.withColumn(
        "_event", evaluate_once(parse_json_object(line_col, _REPO_EVENT_SCHEMA))
    )
    return parsed.withColumns(fields).drop("_event")


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid."""
    address = as_column(address)
    a, b, c, d = (
        F.split_part(address, F.lit("."), F.lit(n)).try_cast("long")
        for n in (1, 2, 3, 4)
    )
    is_valid = address.rlike(_IPV4) & (F.greatest(a, b, c, d) <= 255)
    return F.when(is_valid, ((a * 256 + b) * 256 + c) * 256 + d)
