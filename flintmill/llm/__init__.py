"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented
otherwise, null text is treated as empty, each row is a separate document even if its id is null or
duplicated, and other columns pass through. Output columns overwrite input columns of the same name.

`flintmill.llm.jobs` applies each operator to the tables in a data directory. No other part of the
library depends on this package.
"""
