"""Referrer counts and IP range lookups for web access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.operators.range_joins import join_asof, join_range
from flintmill.operators.ranking import top_k_per_group
from flintmill.plans import job
from flintmill.plans.topics.inputs import topic_lines
from flintmill.sources.line_formats import ipv4_number, parse_access_log
from flintmill.sources.tables import read_table
from flintmill.workspace import materialize

_NO_REFERRER = "-"


def count_referrers(lines: DataFrame) -> DataFrame:
    """Count hits per referring site in `raw_line`, grouping malformed lines under an empty site."""
    site = F.col("referrer_site")
    # Exclude direct hits with count_if instead of a filter so each line is parsed only once.
    return (
        parse_access_log(lines)
        .select(F.substring_index("referrer", "/", 3).alias("referrer_site"))
        .groupBy(site)
        .agg(F.count_if(site != _NO_REFERRER).alias("hits"))
        .filter(F.col("hits") > 0)
    )


@job
def access_log_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per referring site in Combined Log Format access logs."""
    return count_referrers(topic_lines(spark, data_dir, "access"))


def _request_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each request's `ip_number` so joins don't rescan the full log lines."""
    ip_number = ipv4_number(F.substring_index("raw_line", " ", 1)).alias("ip_number")
    return materialize(
        topic_lines(spark, data_dir, "access").select("line_id", ip_number)
    )


@job
def ip_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each request to every IP range that contains its address."""
    ranges = read_table(spark, data_dir, "ip_ranges").distinct()
    requests = _request_addresses(spark, data_dir)
    joined = join_range(requests, ranges, "ip_number", "ip_start", "ip_end")
    return joined.select("line_id", "ip_number", "ip_start", "ip_end", "loc")


@job
def ip_floor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to the nearest IP range starting at or below its address."""
    narrowest_first = ["ip_end", F.asc_nulls_last("loc")]
    ranges = read_table(spark, data_dir, "ip_ranges")
    deduped_ranges = top_k_per_group(ranges, ["ip_start"], narrowest_first, 1).drop(
        "place"
    )
    joined = join_asof(
        _request_addresses(spark, data_dir), deduped_ranges, "ip_number", "ip_start"
    )
    is_in_range = (F.col("ip_number") <= F.col("ip_end")).alias("is_inside")
    return joined.select("line_id", "ip_number", "ip_start", "loc", is_in_range)
