"""XML serialization of invoices."""

from pyspark.sql import DataFrame, SparkSession

from flintmill.operators.records import nest_to_xml
from flintmill.plans import job
from flintmill.plans.invoices.inputs import invoice_lines


@job
def invoice_xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one XML document per invoice, listing its line item descriptions."""
    lines = invoice_lines(spark, data_dir)
    return nest_to_xml(
        lines, "invoice_no", "description", root_tag="invoice", item_tag="item"
    )
