"""Composite keys for documents whose ids may be null or duplicated."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts by id, nulls last. Rows with the same id and text get the same key."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
