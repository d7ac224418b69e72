"""Aggregate tree contributions into out-of-fold predictions for a hyperparameter search.

Contributions are shuffled as packed binary records, each covering one bucket of rows (the
``stretch`` column). Each cell batch rewrites totals only for the candidates it contributes to.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Set
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.kernels.arrays import to_binary_array, unpack_binary_column
from forecourt.models.base import FoldError
from forecourt.runtime import materialize

GROUP = ["candidate", "fold", "stretch"]
CONTRIBUTIONS_SCHEMA = "candidate bigint, fold bigint, stretch bigint, shares binary"
TOTALS_SCHEMA = f"{CONTRIBUTIONS_SCHEMA}, n bigint, squares double"
# A held-out row's offset within its bucket, its label, and a contribution to its prediction.
CONTRIBUTION_DTYPE = np.dtype([("place", "u2"), ("label", "f8"), ("share", "f8")])
ROWS_PER_BUCKET = 1 << 16


def pack_contributions(
    rows: np.ndarray, fold: int, shares: Mapping[int, np.ndarray]
) -> pa.Table:
    """Pack each candidate's contributions for rows of one fold as ``CONTRIBUTIONS_SCHEMA`` records."""
    order = np.argsort(rows["point"])
    template = np.empty(len(rows), CONTRIBUTION_DTYPE)
    tables = []
    bucket_ids, template["place"] = np.divmod(rows["point"][order], ROWS_PER_BUCKET)
    template["label"] = rows["label"][order]
    buckets, sizes = np.unique_counts(bucket_ids)
    for candidate_id, contributions in shares.items():
        packed = template.copy()
        packed["share"] = contributions[order]
        group_keys = [
            np.full(len(sizes), candidate_id),
            np.full(len(sizes), fold),
            buckets,
        ]
        tables.append(
            pa.table([*group_keys, to_binary_array(packed, sizes)], [*GROUP, "shares"])
        )
    return pa.concat_tables(tables)


def _sum_contributions(records: pa.Table) -> pa.Table:
    """Sum a group's contributions into one record, with the squared error of the totals so far."""
    contributions = unpack_binary_column(records["shares"], CONTRIBUTION_DTYPE)
    offsets = contributions["place"].astype(np.intp)
    labels = np.empty(ROWS_PER_BUCKET)
    unique_offsets, labels[offsets] = (
        np.flatnonzero(np.bincount(offsets)),
        contributions["label"],
    )
    totals = np.empty(len(unique_offsets), CONTRIBUTION_DTYPE)
    totals["place"], totals["label"] = unique_offsets, labels[unique_offsets]
    totals["share"] = np.bincount(offsets, contributions["share"])[unique_offsets]
    sse = np.square(totals["share"] - totals["label"]).sum()
    aggregates = {"shares": [totals.tobytes()], "n": [len(totals)], "squares": [sse]}
    return pa.table({name: records[name][:1] for name in GROUP} | aggregates)


def _filter_candidates(totals_df: DataFrame, candidate_ids: Set[int]) -> DataFrame:
    return totals_df.filter(F.col("candidate").isin(sorted(candidate_ids)))


def compute_fold_errors(
    batches: Iterable[tuple[DataFrame, Set[int]]],
) -> list[FoldError]:
    """Compute the MSE per candidate and fold from batches of (contributions, candidate IDs)."""
    # Each entry pairs a totals DataFrame with the IDs of the candidates it is up to date for.
    latest_totals: list[tuple[DataFrame, Set[int]]] = []
    for batch_df, updated_ids in batches:
        previous_dfs = [
            _filter_candidates(df, ids & updated_ids)
            for df, ids in latest_totals
            if ids & updated_ids
        ]
        combined_df = reduce(
            DataFrame.union,
            (df.select(batch_df.columns) for df in previous_dfs),
            batch_df,
        )
        totals_df = materialize(
            combined_df.groupBy(GROUP).applyInArrow(_sum_contributions, TOTALS_SCHEMA)
        )
        latest_totals = [
            (df, ids - updated_ids) for df, ids in latest_totals if ids - updated_ids
        ] + [(totals_df, updated_ids)]
    final_df = reduce(
        DataFrame.union, (_filter_candidates(*entry) for entry in latest_totals)
    )
    # Sum in sorted order so candidates with identical predictions get exactly the same MSE.
    mse_expr = (
        "aggregate(sort_array(collect_list(squares)), 0D, (a, b) -> a + b) / sum(n)"
    )
    errors_df = final_df.groupBy("candidate", "fold").agg(F.sum("n"), F.expr(mse_expr))
    return [FoldError(*row) for row in errors_df.collect()]
