"""Mix corpus sources according to target weights, with word-level precision."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.functions.names import as_column
from forecourt.functions.numeric import clamp
from forecourt.llm.corpus import CorpusColumns, deduplicate_by_key
from forecourt.llm.groups import SaltedGroups, with_row_id, with_exclusive_prefix_sums
from forecourt.llm.text import first_words, word_count
from forecourt.runtime import materialize
from forecourt.session import SHUFFLE_PARTITIONS

# Rows are replicated in batches of about this total size, subject to a minimum number of copies.
PORTION_SIZE = 100_000
MIN_REPLICATION_BATCH_SIZE = 8


def _replicate_rows(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each ``row`` ``n_whole`` times, plus once with ``n_words`` set if ``rest`` > 0.

    Rows that need more copies than one batch (``portion``) are repartitioned across tasks before
    replication. All other rows are replicated directly after the join, with no extra shuffle.
    """
    copy_counts = materialize(
        copy_counts.withColumn("n_copies", F.expr("n_whole + int(rest > 0)"))
    )

    def explode_batches(condition: str) -> DataFrame:
        joined = rows.join(copy_counts.filter(condition).hint("merge"), "row_key")
        return joined.withColumn(
            "first", F.expr("explode(sequence(1L, n_copies, portion))")
        )

    # Batches are small until exploded, so set the partition count to stop AQE coalescing them.
    n_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    repartitioned = explode_batches("n_copies > portion").repartition(
        n_partitions, "row_key", "first"
    )
    last_copy = F.expr("least(first + portion - 1, n_copies)")
    return (
        explode_batches("n_copies BETWEEN 1 AND portion")
        .union(repartitioned)
        .withColumn("copy", F.explode(F.sequence("first", last_copy)))
        .selectExpr("row", "if(copy > n_whole, rest, NULL) AS n_words")
    )


@dataclass(frozen=True)
class SourceMixture:
    """A weighted mixture of corpus sources for a training run.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, its weights
    are assigned round-robin to the sources in code point order. Null is a separate source and sorts
    last. The total budget is ``share`` of the corpus size, allocated by weight. Each source is
    capped at ``max_epochs`` times its size, and any shortfall is redistributed by weight to the
    other sources, up to their caps.

    Sizes are word counts, unless ``size`` names a column, such as a token count. Null and negative
    sizes are treated as 0, and documents of size 0 are never sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    source: str = "source"
    size: str | None = None
    seed: int = DEFAULT_SEED
    columns: CorpusColumns = CorpusColumns()

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Compute how much of each row to sample.

        Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``
        (including repeats), ``source`` and ``row_key``. A source's budget is its rounded target. It
        is filled with full epochs, then with documents in seeded hash order, truncating the last
        one. Duplicate rows count separately. The result is deterministic under any partitioning.

        Null and empty texts have size 0, and a text longer than the budget is truncated as usual.
        Other columns are ignored regardless of name. Empty input produces an empty plan.
        """
        source = as_column(self.source).cast("string").alias("source")
        doc_sizes = docs.select(
            self.columns.doc_id(), self._row_key(), source, self._size()
        )
        doc_sizes = with_row_id(
            doc_sizes.withColumn("group", F.struct("source")), "row"
        )
        by_source = SaltedGroups(doc_sizes, ["group"], "row")
        sources = materialize(by_source.summary(F.sum("size").alias("source_size")))
        rows = by_source.attach(self._with_targets(self._with_weights(sources)))

        hashed = rows.withColumn("draw", F.xxhash64(F.lit(self.seed), "row_key"))
        sort_keys = ["draw", "row_key", "row"]
        with_offsets = with_exclusive_prefix_sums(
            hashed, {"before": "size"}, sort_keys, by=["source"]
        )
        budget = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        partial_epoch = clamp(
            F.expr(f"{budget} % {epoch_size} - before"), 0, F.col("size")
        )
        sampled_size = (
            F.expr(f"{budget} div {epoch_size} * size") + partial_epoch
        ).alias("taken")
        return with_offsets.select(
            "doc_id", "size", "source_size", "target", sampled_size, "source", "row_key"
        )

    def apply(self, docs: DataFrame, *, cut_texts: bool = False) -> DataFrame:
        """Return the mixed corpus with the input columns, replicating rows according to the plan.

        The document that crosses a source's budget is included in full if at least half of it
        fits. With ``cut_texts``, its text is truncated to the remaining word budget instead.
        Copies of heavily upsampled rows are distributed across tasks.
        """
        if cut_texts and self.size:
            raise ValueError("Texts can be cut only where sizes are word counts")
        full_copies_sql = (
            "taken div size" if cut_texts else "(2 * taken + size) div (2 * size)"
        )
        copy_counts = (
            self.plan(docs)
            .filter("taken > 0")
            .groupBy("row_key")
            .agg(
                F.expr(f"sum({full_copies_sql}) AS n_whole"),
                F.expr(f"max(if({cut_texts}, taken % size, 0)) AS rest"),
                F.expr(
                    f"greatest({PORTION_SIZE} div max(size), {MIN_REPLICATION_BATCH_SIZE}) AS portion"
                ),
            )
        )
        copies = _replicate_rows(deduplicate_by_key(docs, self._row_key()), copy_counts)
        fields = {name: F.col("row").getField(name) for name in docs.columns}
        if cut_texts:
            text = fields[self.columns.text]
            n_words = F.col("n_words")
            truncated = F.when(n_words.isNull(), text).otherwise(
                first_words(text, n_words)
            )
            fields[self.columns.text] = truncated
        return copies.select(*(value.alias(name) for name, value in fields.items()))

    def _row_key(self) -> Column:
        return self.columns.row_key(self.source)

    def _size(self) -> Column:
        size = (
            as_column(self.size).cast("bigint")
            if self.size
            else word_count(self.columns.text)
        )
        return F.greatest(size, F.lit(0)).alias("size")

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        source_name = F.col("group.source")
        if isinstance(self.weights, Mapping):
            keys = F.array(
                *(F.array(F.lit(source).cast("string")) for source in self.weights)
            )
            weights = F.map_from_arrays(
                keys, F.lit(list(map(float, self.weights.values())))
            )
            return sources.withColumn(
                "weight", F.zeroifnull(weights[F.array(source_name)])
            )
        with_ones = sources.withColumn("one", F.lit(1))
        ranked = with_exclusive_prefix_sums(
            with_ones, {"rank": "one"}, [source_name.asc_nulls_last()]
        )
        weight_index = (F.col("rank") % len(self.weights)).cast("int")
        return materialize(
            ranked.withColumn(
                "weight", F.lit(list(map(float, self.weights)))[weight_index]
            )
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Allocate target sizes by weighted water-filling, subject to each source's cap.

        Sources saturate in order of cap / weight. Assuming the first k are saturated gives a level
        (size per unit weight) for the rest, and the true level is the maximum over all k. This
        needs a single sort, regardless of the number of sources or redistribution rounds.
        """
        sources = sources.withColumn("most", F.col("source_size") * self.max_epochs)
        total_size = sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
        active_sources = sources.filter("weight > 0")
        total_weight = active_sources.agg(F.zeroifnull(F.sum("weight"))).first()[0]
        sort_keys = [F.col("most") / F.col("weight"), "group"]
        prefix_sums = with_exclusive_prefix_sums(
            active_sources, {"given": "most", "spent": "weight"}, sort_keys
        )
        remaining_budget = self.share * total_size - F.col("given")
        levels = F.try_divide(remaining_budget, total_weight - F.col("spent"))
        level = prefix_sums.agg(F.zeroifnull(F.max(levels))).first()[0]
        target = F.least(F.col("most").cast("double"), F.col("weight") * level).alias(
            "target"
        )
        return sources.select("group", "_salts", "source_size", target)
