"""Join selections computed on narrow tables back to the full documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(*content_cols: str) -> Column:
    """Build a compact key from doc_id and a hash of ``content_cols``, so ids may be null or duplicated.

    Keys sort by id, with null ids last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        F.xxhash64(*content_cols).alias("content"),
    )


def select_document_copies(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """For each (row, copies) in ``copy_counts``, return that many copies of the document whose ``key`` equals ``row``.

    All columns are preserved, regardless of name. The texts are shuffled once, on a key that only exact duplicates
    share, before they are replicated.
    """
    # Cast both join keys to string so their types match. A struct-to-struct cast would add a shuffle for the window.
    keyed_docs = docs.select(
        key.cast("string").alias("row"), F.struct("*").alias("document")
    )
    selected = keyed_docs.join(
        copy_counts.select(F.col("row").cast("string"), "copies"), "row"
    )
    deduplicated = selected.withColumn(
        "twin", F.row_number().over(Window.partitionBy("row").orderBy("row"))
    ).filter("twin = 1")
    return deduplicated.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
