"""Read and write the summary metrics of a job run."""

import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flintmill.sources.files import write_files

log = logging.getLogger("flintmill")


def write_report(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Log the metrics and write them as a single JSON object under `folder`/report."""
    payload = json.dumps(metrics, default=str)
    log.info("%s: %s", folder, payload)
    write_files(
        spark.range(1, numPartitions=1).select(F.lit(payload)),
        f"{folder}/report",
        "text",
    )


def read_report(spark: SparkSession, folder: str) -> dict:
    """Return the metrics reported by the latest run in `folder`."""
    return json.loads(spark.read.text(f"{folder}/report").first()["value"])
