"""Advancing many support-vector fits by the same passes over the rows.

In each pass every part of the table is summed for every fit that is still under way, and fits with
the same basis share its evaluation. Each fit's sums are then merged and solved for its next state.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.kernels.arrays import unpack
from forecourt.kernels.histograms import RankedFeatures
from forecourt.kernels.tube import FAILED, UNDER_WAY, KernelBasis, NewtonSolver
from forecourt.operators.blocks import (
    RESULTS_SCHEMA,
    Blocks,
    order_by_partition,
    tree_merge_results,
    read_blocks,
)
from forecourt.runtime import materialize, parallelism

CHUNK_ROWS = 1_280
# A task keeps the sums of this many fits at a time.
MAX_FITS_PER_BATCH = 12


class FitGroup(NamedTuple):
    """The numbers of some ``fits`` that have the same basis and leave out the same fold."""

    basis: KernelBasis
    held_out: int
    fits: Sequence[int]


def _iter_row_chunks(rows: np.ndarray, chosen: np.ndarray) -> Iterator[np.ndarray]:
    """Few enough ``chosen`` rows to expand at once, so alike that most landmarks vanish on them."""
    if not len(members := np.flatnonzero(chosen)):
        return
    judged = rows.take(members[:: math.ceil(len(members) / CHUNK_ROWS)])
    widest = rows["features"][:, judged["features"].var(axis=0).argmax()]
    (ranks,) = RankedFeatures.of(widest[members, None]).ranks
    in_order = members[np.argsort(ranks, kind="stable")]
    yield from map(
        rows.take, np.array_split(in_order, math.ceil(len(members) / CHUNK_ROWS))
    )


def _sum_results(results: pa.ChunkedArray) -> np.ndarray:
    return sum(map(unpack, results))


class _TrainingPass(NamedTuple):
    """One pass. If there are more cores than parts of the table, lanes take turns at the teams."""

    teams: Sequence[FitGroup]
    states: Mapping[int, NewtonSolver]
    n_lanes: int
    n_parts: int

    def _team_sums(
        self, team: FitGroup, blocks: Iterable[np.ndarray]
    ) -> dict[int, np.ndarray]:
        sums = {}
        for rows in blocks:
            for piece in _iter_row_chunks(rows, rows["fold"] != team.held_out):
                basis, used = team.basis.around(piece["features"])
                values = basis.expand(piece["features"])
                labels = piece["label"].copy()
                for fit in team.fits:
                    sums[fit] = self.states[fit].add_sums(
                        sums.get(fit), values, labels, used
                    )
        return sums

    def _next_state(self, fit: int, sums: np.ndarray, penalty: np.ndarray) -> bytes:
        return pickle.dumps(tuple(self.states[fit].advance(sums, penalty)))

    def _sum_part(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part's sums. Those of a table's only part are complete, and are solved on the spot."""
        if (first := next(batches, None)) is None:
            return
        part = first["part"][0].as_py()
        teams = self.teams[first["lane"][0].as_py() :: self.n_lanes]
        width = self.teams[0].basis.width
        blocks = (rows for _, rows in read_blocks(chain(iter([first]), batches), width))
        del first
        # Several teams read the part in turn, which takes less memory than all their sums would.
        blocks = list(blocks) if len(teams) != 1 else blocks
        for team in teams:
            penalty = team.basis.penalty() if self.n_parts == 1 else None
            for fit, sums in self._team_sums(team, blocks).items():
                result = (
                    sums.tobytes()
                    if penalty is None
                    else self._next_state(fit, sums, penalty)
                )
                yield pa.record_batch(
                    {"key": [fit], "part": [part], "result": [result]}
                )

    def _solve(self, parts: pa.Table) -> pa.Table:
        fit = parts["key"][0].as_py()
        sums = _sum_results(order_by_partition(parts))
        penalty = next(team for team in self.teams if fit in team.fits).basis.penalty()
        return pa.table(
            {"key": [fit], "result": [self._next_state(fit, sums, penalty)]}
        )

    def run(self, lanes: DataFrame) -> dict[int, NewtonSolver]:
        """Every fit's next state. Only the few merged sums of a lone fit are ever collected."""
        results = tree_merge_results(
            lanes.mapInArrow(self._sum_part, RESULTS_SCHEMA), self.n_parts, _sum_results
        )
        if self.n_parts == 1:
            solved = results.toArrow()
        elif len(self.states) == 1:
            solved = self._solve(results.toArrow())
        else:
            by_fit = results.groupBy("key")
            schema = "key bigint, result binary"
            solved = by_fit.applyInArrow(
                lambda parts: self._solve(parts), schema
            ).toArrow()
        return {
            row["key"]: NewtonSolver(*pickle.loads(row["result"]))
            for row in solved.to_pylist()
        }


def _replicate_blocks(blocks: Blocks, n_lanes: int) -> DataFrame:
    """The blocks once per lane, each part and lane in a partition of its own."""
    lanes = blocks.table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1)))
    )
    if n_lanes == 1:
        return lanes
    task = F.col("part") * n_lanes + F.col("lane")
    return materialize(lanes.repartitionById(blocks.n_parts * n_lanes, task))


def optimize_fits(
    blocks: Blocks, teams: Sequence[FitGroup], starts: Sequence[NewtonSolver]
) -> list[NewtonSolver]:
    """Run all fits, which are numbered by their place in ``starts``, to their ends."""
    teams = [
        team._replace(fits=team.fits[at : at + MAX_FITS_PER_BATCH])
        for team in teams
        for at in range(0, len(team.fits), MAX_FITS_PER_BATCH)
    ]
    n_lanes = min(
        math.ceil(parallelism(blocks.table.sparkSession) / blocks.n_parts), len(teams)
    )
    lanes, states = _replicate_blocks(blocks, n_lanes), dict(enumerate(starts))
    while active := {
        fit: state for fit, state in states.items() if state.phase in UNDER_WAY
    }:
        teams = [
            team._replace(fits=[fit for fit in team.fits if fit in active])
            for team in teams
        ]
        teams = [team for team in teams if team.fits]
        states |= _TrainingPass(teams, active, n_lanes, blocks.n_parts).run(lanes)
    return list(states.values())


def compute_validation_errors(
    blocks: Blocks, teams: Sequence[FitGroup], ends: Sequence[NewtonSolver]
) -> dict[int, float]:
    """The sum of squared errors on the fold it left out, for each fit that has not failed."""
    width = blocks.width

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in read_blocks(batches, width):
            for basis, held_out, fits in teams:
                fits = [fit for fit in fits if ends[fit].phase != FAILED]
                weights = np.array([ends[fit].weights for fit in fits]).T
                for piece in (
                    _iter_row_chunks(rows, rows["fold"] == held_out) if fits else ()
                ):
                    errors = (
                        piece["label"][:, None]
                        - basis.expand(piece["features"]) @ weights
                    )
                    yield pa.record_batch(
                        {"fit": fits, "squares": np.square(errors).sum(axis=0)}
                    )

    squares = blocks.table.mapInArrow(score, "fit bigint, squares double")
    return dict(squares.groupBy("fit").sum("squares").collect())
