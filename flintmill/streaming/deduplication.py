"""Streaming deduplication with bounded state."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def distinct_events(
    stream: DataFrame, keys: Sequence[str], time_col: str, watermark_delay: str
) -> DataFrame:
    """Return distinct `keys` and `time_col` values, evicting state older than `watermark_delay`.

    Streaming deduplication has no map-side step, so a heavily duplicated event would skew the
    shuffle towards one task. Each input task therefore deduplicates its own Arrow batches first.
    """
    events_df = stream.select(*keys, time_col)
    locally_deduped_df = events_df.mapInArrow(
        _deduplicate_batches, events_df.schema.toNullable()
    )
    return locally_deduped_df.withWatermark(time_col, watermark_delay).dropDuplicates(
        [*keys, time_col]
    )
