"""Exact deduplication against a persistent index of every text seen so far."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.corpus import CorpusColumns, filter_by_keys
from forecourt.llm.groups import SaltedGroups, with_row_id
from forecourt.llm.text import collapse_whitespace
from forecourt.runtime import materialize
from forecourt.session import SHUFFLE_PARTITIONS
from forecourt.sources.store import exists, read_text, write_text

BUCKETS_FILE = "buckets"
ENTRY_SCHEMA = "digest binary, keep_id bigint, batch string"


class DigestIndex:
    """A Parquet table of text digests in ``index_dir``, bucketed and sorted by digest.

    New digests are repartitioned to match the buckets and sort-merge joined with the stored ones,
    so the index is never shuffled, regardless of its size. ``n_buckets`` defaults to the session's
    shuffle partition count; an existing index keeps its original bucket count. Concurrent writers
    are not supported.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, n_buckets: int | None = None
    ):
        buckets_path = f"{index_dir}/{BUCKETS_FILE}"
        if not exists(spark, buckets_path):
            write_text(
                spark,
                buckets_path,
                str(n_buckets or int(spark.conf.get(SHUFFLE_PARTITIONS))),
            )
        self.spark = spark
        self.n_buckets = int(read_text(spark, buckets_path))
        # Use a fully qualified URI: the catalog resolves relative paths against the warehouse.
        (buckets_uri,) = spark.read.text(buckets_path).inputFiles()
        location = f"{unquote(buckets_uri).removesuffix(BUCKETS_FILE)}digests"
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} ({ENTRY_SCHEMA})
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS
            LOCATION {{location}}""",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Return each text's ``digest``, canonical ID (``keep_id``) and first-seen ``batch``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(
        self, docs: DataFrame, batch: str, columns: CorpusColumns = CorpusColumns()
    ) -> DataFrame:
        """Append the batch's new texts to the index and flag which rows to keep.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text),
        ``kept``, ``text_sha256`` and ``row_key``. A text's canonical document is the one with the
        smallest integer ID (nulls last) in the first batch that contains it. Null and empty texts
        are treated as equal. Rows with the same ID and text are all counted and get the same
        ``kept`` value. Texts are hashed without truncation, other columns are ignored regardless
        of name, and an empty batch returns an empty result.

        Adding the same batch under the same name is idempotent and returns the same result, so a
        job interrupted at any point can safely be rerun.
        """
        digest = F.unhex(F.sha2(collapse_whitespace(columns.text), 256)).alias("digest")
        hashed_df = with_row_id(
            docs.select(columns.doc_id(), columns.row_key(), digest), "row"
        )
        digest_groups = SaltedGroups(hashed_df, ["digest"], "row")
        digests_df = digest_groups.summary(
            F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
        )
        digests_df = materialize(digests_df).repartition(self.n_buckets, "digest")

        new_digests_df = digests_df.join(
            self.entries().hint("merge"), "digest", "left_anti"
        )
        new_digests_df.select("digest", "first_id", F.lit(batch)).write.insertInto(
            self.table
        )

        joined_df = digest_groups.attach(
            digests_df.join(self.entries().hint("merge"), "digest")
        )
        is_kept = (F.col("batch") == batch) & F.col("doc_id").eqNullSafe(
            F.col("keep_id")
        )
        text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            text_sha256,
            "row_key",
        )

    def deduplicate(
        self, docs: DataFrame, batch: str, columns: CorpusColumns = CorpusColumns()
    ) -> DataFrame:
        """Index the batch and return exactly one unchanged row per text first seen in it."""
        canonical_df = self.add(docs, batch, columns).filter("kept")
        row_keys_df = canonical_df.groupBy("text_sha256").agg(
            F.min("row_key").alias("row_key")
        )
        return filter_by_keys(docs, columns.row_key(), row_keys_df, once=True)
