"""Stock order ingestion and a streaming trade dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import record
from flintmill.functions.dates import epoch_seconds
from flintmill.functions.numbers import MONEY, money_sum, null_to_zero
from flintmill.operators.cleaning import parse_delimited
from flintmill.operators.ranking import top_k
from flintmill.plans import job
from flintmill.plans.topics.inputs import (
    topic_lines,
    topic_stream,
    drop_malformed_lines,
)
from flintmill.sources.files import read_files, write_files
from flintmill.sources.line_formats import parse_trades
from flintmill.sources.reports import write_report
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import BatchFolders, LiveTable
from flintmill.workspace import resolve_output_dir, materialize

_KINDS = ("side", "client", "stock")
_TOP_N = 5
_RECENT_SECONDS = 3600


@job
def trade_checked_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw stock orders into typed columns, which are null for malformed lines.

    Accepted and rejected records are written to separate partitions in a single pass, and
    rejected records retain their raw text. The report includes both counts.
    """
    output_path = resolve_output_dir(spark, "trade-load", output_dir)
    is_valid = F.col("is_valid")
    validated_df = (
        parse_trades(topic_lines(spark, data_dir, "trades"))
        .withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        .withColumn("outcome", F.when(is_valid, "accepted").otherwise("rejected"))
    )
    write_files(validated_df, f"{output_path}/trades", partition_by=["outcome"])
    loaded_df = read_files(spark, f"{output_path}/trades", schema=validated_df.schema)
    n_read, n_accepted = loaded_df.agg(F.count("*"), F.count_if(is_valid)).first()
    write_report(
        spark,
        output_path,
        read=n_read,
        accepted=n_accepted,
        rejected=n_read - n_accepted,
    )
    return loaded_df.drop("raw_line", "outcome")


@job
def trade_reject_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parseable fields of each malformed stock order to help trace its sender."""
    rejected_df = parse_trades(topic_lines(spark, data_dir, "trades")).filter(
        ~F.col("is_valid")
    )
    field_types = {
        "time_text": "string",
        "order_id": "bigint",
        "client_id": "bigint",
        "symbol": "string",
    }
    return parse_delimited(
        rejected_df.select("line_id", "raw_line"), "raw_line", ",", field_types
    )


def _extract_trade_metrics(trades: DataFrame) -> DataFrame:
    """Explode each trade into its contributions to `total`, by `kind`, `item` and `second`."""

    def build_metric(
        kind: str, item: Column, total: Column, second: Column | int = 0
    ) -> Column:
        return record(
            kind=F.lit(kind),
            item=item.cast("string"),
            second=F.lit(second).cast("long"),
            total=total.cast(MONEY),
        )

    metrics = F.array(
        build_metric(
            "side", F.when(F.col("is_buy"), "BUYS").otherwise("SELLS"), F.lit(1)
        ),
        build_metric("client", F.col("client_id"), F.col("amount") * F.col("price")),
        build_metric(
            "stock", F.col("symbol"), F.col("amount"), epoch_seconds("trade_time")
        ),
    )
    return trades.select(F.inline(metrics))


def _build_dashboard(totals: DataFrame) -> DataFrame:
    sides, clients, stocks = (totals.filter(F.col("kind") == kind) for kind in _KINDS)

    def count_orders(side: str) -> Column:
        count = null_to_zero(money_sum(F.when(F.col("item") == side, F.col("total"))))
        return record(
            metric=F.lit(side),
            place=F.lit(1),
            item=F.lit(None).cast("string"),
            total=count,
        )

    def get_top_items(
        metric_name: str, candidates: DataFrame, tie_breaker: Column
    ) -> DataFrame:
        top_df = top_k(candidates, [F.desc("total"), tie_breaker], _TOP_N)
        return top_df.select(
            F.lit(metric_name).alias("metric"), "place", "item", "total"
        )

    recent_volumes = stocks.groupBy("item").agg(money_sum("total").alias("total"))
    side_counts = sides.agg(
        F.array(count_orders("BUYS"), count_orders("SELLS")).alias("both")
    )
    panels = [
        side_counts.select(F.inline("both")),
        get_top_items("TOP5CLIENTS", clients, F.col("item").try_cast("long")),
        get_top_items("TOP5STOCKS", recent_volumes, F.col("item")),
    ]
    return reduce(DataFrame.unionByName, panels)


def _sum_totals(*dfs: DataFrame) -> DataFrame:
    grouped = reduce(DataFrame.unionByName, dfs).groupBy("kind", "item", "second")
    return grouped.agg(money_sum("total").alias("total"))


def _filter_dashboard_candidates(totals: DataFrame) -> DataFrame:
    """Return the totals that could appear on a later dashboard without further updates.

    These are the buy and sell counts, the last hour's volumes and, because totals never
    decrease, only the current top clients.
    """
    sides, clients, stocks = (totals.filter(F.col("kind") == kind) for kind in _KINDS)
    latest_second = stocks.agg(F.max("second")).scalar()
    recent_volumes = stocks.filter(F.col("second") > latest_second - _RECENT_SECONDS)
    top_clients = clients.orderBy(
        F.desc("total"), F.col("item").try_cast("long")
    ).limit(_TOP_N)
    return sides.union(recent_volumes).union(top_clients)


def watch_trades(lines: DataFrame, output_path: str, run: StreamRun) -> DataFrame:
    """Write a dashboard after each micro-batch of a `raw_line` stream and return the last one.

    Each batch reads only the totals of its own clients and the dashboard candidates saved by the
    previous batch, so its cost doesn't grow with the stream's history.
    """
    spark = lines.sparkSession
    metrics = _extract_trade_metrics(drop_malformed_lines(parse_trades(lines)))
    clients = LiveTable(spark, f"{output_path}/clients", metrics.schema, ["item"])
    candidates = BatchFolders(spark, f"{output_path}/shortlist", metrics.schema)
    is_client = F.col("kind") == "client"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(_sum_totals(batch_df))
        deltas = batch_totals.filter(is_client)
        clients.update(
            _sum_totals(deltas, clients.touched_by(deltas, batch_id - 1)), batch_id
        )

        updated_clients = clients.changes.read([batch_id])
        previous_df = candidates.before(batch_id)
        unchanged_clients = previous_df.filter(is_client).join(
            updated_clients, "item", "left_anti"
        )
        other_df = previous_df.union(batch_totals).filter(~is_client)
        totals = materialize(
            _sum_totals(updated_clients.drop("batch"), unchanged_clients, other_df)
        )
        candidates.write(_filter_dashboard_candidates(totals), batch_id)
        dashboard = _build_dashboard(candidates.read([batch_id]))
        BatchFolders(spark, f"{output_path}/dashboard", dashboard.schema).write(
            dashboard, batch_id
        )

    run.each_batch_reported(metrics, "append", process_batch, output_path)
    return _build_dashboard(candidates.read(sorted(candidates.batch_ids())[-1:]))


@job
def stream_trade_dashboard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report buy and sell counts, the top five clients and the last hour's top five symbols."""
    output_path = resolve_output_dir(spark, "trade-dashboard", output_dir)
    lines = topic_stream(spark, data_dir, "trades")
    return watch_trades(lines, output_path, StreamRun(f"{output_path}/checkpoint"))
