"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed by every (coordinate, value) key of its signature. With keys sorted rarest
   first, two nodes with enough collisions must share a key in their prefixes (prefix filtering).
   Frequent boilerplate keys sort last, and most nodes are pruned for having too few shared keys.
3. Each prefix posting list uses the node with the highest total key frequency as its hub. Lists
   with the same hub form a neighbourhood, so a cluster of near-duplicates is shuffled once rather
   than once per key.
4. Each task merges the posting lists of one bounded tile of a neighbourhood, counts collisions and
   verifies pairs above the threshold against their full shingle sets. It emits one edge per node
   rather than every pair.
5. Connected components are computed over the edges from all tiles.

A neighbourhood too large for one tile is split into blocks, with the hub and a few other pivots
replicated to each. Nodes connected to the same pivot need no comparison, so a very large cluster of
near-duplicates takes linear work. All other cross-block pairs are compared in a second set of
tiles. Candidates are never capped, so many documents that all fall just below the similarity
threshold still take quadratic work in those tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.corpus import CorpusColumns, filter_by_keys, deduplicate_by_key
from forecourt.llm.groups import SaltedGroups, with_row_id
from forecourt.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashConfig,
    MinHashSketcher,
    TileSimilarityJoin,
)
from forecourt.llm.per_text import map_texts
from forecourt.llm.text import text_or_empty
from forecourt.runtime import materialize

# Approximate block size in shingles, including a fixed overhead per document.
BLOCK_SHINGLES = 400_000
SHINGLES_PER_DOCUMENT = 400
MAX_PIVOTS = 8
NO_ANCHOR = -1


def _find_candidates(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return nodes with enough shared ``keys`` (rarest first) and their total frequency, ``typical``."""
    postings = signatures.select("node", F.explode("signature").alias("key"))
    by_key = SaltedGroups(postings, ["key"], "node")
    return (
        by_key.attach(by_key.summary(F.count("*").alias("length")).filter("length > 1"))
        .groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(length, key))).key AS keys"),
            F.sum("length").alias("typical"),
        )
        .filter(F.size("keys") >= min_collisions)
    )


def _assign_neighbourhoods(candidates: DataFrame, min_collisions: int) -> DataFrame:
    """Map each ``node`` to the ``hub`` of every prefix posting list it shares with another node."""
    prefix = F.expr(f"slice(keys, 1, size(keys) - {min_collisions} + 1)")
    postings = candidates.select(
        "node", "typical", "load", F.explode(prefix).alias("key")
    )
    by_key = SaltedGroups(postings, ["key"], "node")
    hubs = by_key.summary(
        F.expr("max(struct(typical, node)).node AS hub"), F.expr("count(*) AS n")
    )
    return by_key.attach(hubs.filter("n > 1")).select("hub", "node", "load").distinct()


def _block_count_sql(block_shingles: int) -> str:
    return f"least(ceil(sum(load) / {block_shingles}), count(*))"


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Collect each node's block assignment and pivot flag per neighbourhood into ``seats``."""
    with_counts = SaltedGroups(members, ["hub"], "node").with_aggregates(
        F.expr("count(*) AS n"),
        F.expr(f"{_block_count_sql(block_shingles)} AS n_blocks"),
    )
    n_pivots = f"least({MAX_PIVOTS}, n div n_blocks div 4)"
    assignment_sql = f"""struct(
        hub, n_blocks, pmod(xxhash64(node, 'block'), n_blocks) AS home,
        node = hub OR pmod(xxhash64(node, 'pivot'), n) < {n_pivots} AS is_pivot)"""
    return with_counts.groupBy("node").agg(
        F.expr(f"collect_list({assignment_sql}) AS seats")
    )


def _link_within_blocks(members: DataFrame, tile_join: TileSimilarityJoin) -> DataFrame:
    """Find each member's ``root`` within its block and its ``anchor``, a pivot with the same root."""

    def link_block(block: pa.Table) -> pa.Table:
        block = tile_join.link(block)
        pivots = block.filter(block["is_pivot"]).sort_by("node")
        anchor_by_root = dict(
            zip(pivots["root"].to_pylist(), pivots["node"].to_pylist())
        )
        anchors = [
            anchor_by_root.get(root, NO_ANCHOR) for root in block["root"].to_pylist()
        ]
        return block.append_column("anchor", [np.array(anchors, np.int64)])

    blocks = members.selectExpr(
        "*",
        "node AS root",
        "node AS side",
        "explode(if(is_pivot, sequence(0, n_blocks - 1), array(home))) AS block",
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*blocks.dtypes, ("anchor", "bigint")]
    )
    payload_sql = (
        "if(n_blocks > 1 AND block = home, struct(home, load, keys, text), NULL)"
    )
    return (
        blocks.groupBy("hub", "block")
        .applyInArrow(link_block, schema)
        .selectExpr("hub", "node", "root", "anchor", f"{payload_sql} AS unfinished")
    )


def _link_between_blocks(
    linked: DataFrame, tile_join: TileSimilarityJoin, block_shingles: int
) -> DataFrame:
    """Partition multi-block neighbourhoods by anchor and compare the parts not yet connected."""
    members = (
        linked.filter("unfinished IS NOT NULL")
        .select("*", "unfinished.*")
        .drop("unfinished")
    )
    by_hub = SaltedGroups(members, ["hub"], "node")
    anchor_groups = (
        members.groupBy("hub", "anchor")
        .agg(F.expr(f"{_block_count_sql(block_shingles)} AS n_parts"))
        .groupBy("hub")
        .agg(F.expr("collect_list(struct(anchor, n_parts)) AS camps"))
    )

    def part_count_sql(condition: str) -> str:
        return (
            f"aggregate(camps, 0L, (n, camp) -> n + if({condition}, camp.n_parts, 0))"
        )

    needs_comparison = (
        f"anchor = {NO_ANCHOR} OR other NOT BETWEEN n_before AND n_before + n_own - 1"
    )
    tiles = (
        by_hub.attach(by_hub.summary().join(anchor_groups.hint("merge"), "hub"))
        .withColumn("n_before", F.expr(part_count_sql("camp.anchor < anchor")))
        .withColumn("n_own", F.expr(part_count_sql("camp.anchor = anchor")))
        .withColumn("part", F.expr("n_before + pmod(xxhash64(node, 'part'), n_own)"))
        .withColumn("others", F.expr(f"sequence(0, {part_count_sql('true')} - 1)"))
        .withColumn(
            "partner", F.explode(F.expr(f"filter(others, other -> {needs_comparison})"))
        )
        .selectExpr(
            "hub",
            "least(part, partner) AS low",
            "greatest(part, partner) AS high",
            f"if(anchor = {NO_ANCHOR}, root, anchor) AS node",
            "if(part = partner, home, part) AS side",
            "keys",
            "text",
        )
    )

    def link_parts(tile: pa.Table) -> pa.Table:
        return tile_join.link(tile.append_column("root", tile["node"])).select(
            ["node", "root"]
        )

    return tiles.groupBy("hub", "low", "high").applyInArrow(
        link_parts, "node bigint, root bigint"
    )


def _build_similarity_edges(
    sketches: DataFrame, texts: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Build enough verified edges between distinct shingle sets to connect all similar ones."""
    tile_join = TileSimilarityJoin(config)
    distinct_sets = sketches.groupBy("set_digest").agg(
        F.min("node").alias("node"), F.first("signature").alias("signature")
    )
    node_metadata = sketches.selectExpr(
        "node", "row_key", f"n_shingles + {SHINGLES_PER_DOCUMENT} AS load"
    )
    candidates = _find_candidates(distinct_sets, tile_join.min_collisions)
    candidates = materialize(candidates.join(node_metadata.hint("merge"), "node"))
    members = (
        _assign_blocks(
            _assign_neighbourhoods(candidates, tile_join.min_collisions), block_shingles
        )
        .join(candidates.hint("merge"), "node")
        .join(texts.hint("merge"), "row_key")
        .select("node", "load", "keys", "text", F.inline("seats"))
    )
    within_blocks = materialize(_link_within_blocks(members, tile_join))
    between_blocks = _link_between_blocks(within_blocks, tile_join, block_shingles)
    return (
        within_blocks.select("node", "root")
        .union(between_blocks)
        .withColumnRenamed("root", "other")
    )


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    columns: CorpusColumns = CorpusColumns(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components of the similarity graph.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its cluster), ``kept`` (whether the row has that id) and ``row_key``. A text that is null or
    has no words forms a singleton cluster. Null ids sort last, and all rows that share their
    cluster's smallest id are marked as kept. ``block_shingles`` bounds per-task memory and does not
    affect the result.

    Texts are compared without truncation, and the similarity threshold is inclusive. Other columns
    are ignored regardless of name. Empty input produces an empty result.
    """
    sketch = map_texts(
        lambda: MinHashSketcher(config), columns.text, SKETCH_SCHEMA
    ).alias("sketch")
    sketches = docs.select(columns.doc_id(), columns.row_key(), sketch)
    sketches = with_row_id(sketches.select("doc_id", "row_key", "sketch.*"), "node")
    non_empty = sketches.filter("n_shingles > 0")

    keyed_texts = docs.select(
        columns.row_key(), text_or_empty(columns.text).alias("text")
    )
    texts = deduplicate_by_key(keyed_texts, F.col("row_key"))
    texts = texts.select("row_key", F.make_valid_utf8("row.text").alias("text"))
    components = connected_components(
        _build_similarity_edges(non_empty, texts, config, block_shingles)
    )

    by_set = SaltedGroups(
        non_empty.withColumnRenamed("node", "row"), ["set_digest"], "row"
    )
    shingle_sets = (
        by_set.summary(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
        .join(components.hint("merge"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    by_component = SaltedGroups(materialize(shingle_sets), ["component"], "node")
    clustered = by_set.attach(
        by_component.with_aggregates(F.min("first_id").alias("component_id"))
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn(
        "component_id", F.col("doc_id")
    )
    output_exprs = (
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "row_key",
    )
    return clustered.selectExpr(*output_exprs).union(
        empty_docs.selectExpr(*output_exprs)
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged. Duplicate rows appear once."""
    representatives = find_near_duplicates(docs, config, columns).filter("kept")
    return filter_by_keys(docs, columns.row_key(), representatives, once=True)
