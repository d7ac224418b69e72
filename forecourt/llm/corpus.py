"""Corpus column names, and helpers to join per-document results back to the source rows.

Operators work on narrow projections that exclude the text. Their results use ``row_key`` as the
join key, since ids may be null or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.names import as_column
from forecourt.llm.text import text_or_empty
from forecourt.runtime import materialize


@dataclass(frozen=True)
class CorpusColumns:
    """Names of the input id and text columns. The output id column is always ``doc_id``."""

    id: str = "doc_id"
    text: str = "text"

    def doc_id(self) -> Column:
        return as_column(self.id).alias("doc_id")

    def row_key(self, *extra_cols: Column | str) -> Column:
        """Build a non-null key that is equal for rows with the same id, text and ``extra_cols``."""
        key_cols = [
            as_column(column).cast("string") for column in (self.id, *extra_cols)
        ]
        content_hash = F.hex(
            F.xxhash64(text_or_empty(self.text), F.to_json(F.array(*key_cols)))
        )
        return F.concat_ws(":", content_hash, key_cols[0]).alias("row_key")


def deduplicate_by_key(docs: DataFrame, row_key: Column) -> DataFrame:
    """Return one full ``row`` per ``row_key``. Duplicates are dropped before the shuffle.

    Input columns are nested in the ``row`` struct to avoid name collisions with temporary columns.
    """
    row_hash = F.xxhash64(*(as_column(name).cast("string") for name in docs.columns))
    keyed = docs.select(
        row_key, F.struct("*").alias("row"), row_hash.alias("tie_break")
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    return (
        keyed.withColumn("place", row_number)
        .filter("place = 1")
        .select("row_key", "row")
    )


def filter_by_keys(
    docs: DataFrame, row_key: Column, selected: DataFrame, *, once: bool
) -> DataFrame:
    """Return the original rows whose ``row_key`` is in ``selected``, one per key if ``once``."""
    keys = selected.select("row_key").distinct()
    if once:
        rows = deduplicate_by_key(docs, row_key)
    else:
        # Materialize the keys so that AQE can split partitions skewed by heavily duplicated rows.
        rows = docs.select(row_key, F.struct("*").alias("row"))
        keys = materialize(keys)
    return rows.join(keys.hint("merge"), "row_key", "left_semi").select("row.*")
