"""Per-block statistics for fitting support vector regression (SVR).

The fit minimises ``w'Pw / 2 + C * sum(max(0, |label - prediction| - epsilon))``. The loss is
smoothed near the edges of the epsilon tube so that Newton's method applies (Chapelle, 2007). Every
quantity a step needs is a sum over rows, so each block can be aggregated locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

STEP_SIZES = 2.0 ** np.arange(-12, 5, 0.5)
# Above this many monomials, the cubic kernel is approximated with landmarks instead.
MAX_MONOMIALS = 1_600
# Number of permutations of three factors, keyed by the number of distinct factors.
PERMUTATION_COUNTS = {1: 1, 2: 3, 3: 6}
N_LANDMARK_PROPOSALS = 48
MAX_DAMPING = 0.3
ZERO_TOLERANCE = 1e-12
# Prediction only skips kernel values that are far below the rounding error of the sum.
NEGLIGIBLE_THRESHOLD = 1e-18
SLABS_PER_REACH, SLABS_ACROSS_LANDMARKS = 8, 128

# Active solver phases (initialisation, Newton direction, line search) and terminal states.
STARTING, AIMING, STEPPING = UNDER_WAY = "starting", "aiming", "stepping"
CONVERGED = "converged"
OUT_OF_STEPS = "out of steps"
FAILED = "failed"


def _augment_rows(kernel: str, rows: np.ndarray) -> np.ndarray:
    """Augment rows so that multiplying by the landmark matrix gives the full kernel argument."""
    squared_norms = [np.einsum("ij,ij->i", rows, rows)] if kernel == "rbf" else []
    return np.column_stack([rows, *squared_norms, np.ones(len(rows))])


def _build_landmark_matrix(kernel: str, gamma: float, points: np.ndarray) -> np.ndarray:
    """Build one column per point, plus an intercept column whose kernel value is always 1."""
    if kernel == "poly":
        columns = np.pad(gamma * points.T, (0, 1))
        columns[-1, -1] = 1
    else:
        parts = (
            2 * points.T,
            -np.ones(len(points)),
            -np.einsum("ij,ij->i", points, points),
        )
        columns = np.zeros((points.shape[1] + 2, len(points) + 1))
        np.multiply(gamma, np.vstack(parts), out=columns[:, :-1])
    return np.ascontiguousarray(columns)


def _kernel_values(kernel: str, arguments: np.ndarray) -> np.ndarray:
    if kernel == "poly":
        return np.multiply(np.square(arguments), arguments, out=arguments)
    # Clamp the exponent to avoid underflow in later products, which CPUs handle very slowly.
    if arguments.min(initial=0) < -100:
        np.maximum(arguments, -100, out=arguments)
    return np.exp(arguments, out=arguments)


def _cubic_monomials(features: np.ndarray, gamma: float) -> np.ndarray:
    """Return the cubic kernel's explicit feature map (scaled monomials), plus a column of ones."""
    triples = list(combinations_with_replacement(range(features.shape[1]), 3))
    columns = features.T * np.sqrt(gamma)
    products = np.empty((len(triples) + 1, len(features)))
    columns, products[-1] = np.ascontiguousarray(columns), 1
    for product, (a, b, c) in zip(products, triples):
        np.multiply(columns[a] * columns[b], columns[c], out=product)
        product *= PERMUTATION_COUNTS[len({a, b, c})] ** 0.5
    return products.T


class KernelBasis(NamedTuple):
    """A model's basis functions, followed by a constant for the intercept.

    With landmarks, they are kernel values against those points (the Nystroem method; Williams and
    Seeger, 2001). Otherwise they are the raw features or the cubic kernel's exact monomials.
    """

    kernel: str
    gamma: float
    width: int
    landmarks: np.ndarray | None = None

    def expand(self, features: np.ndarray, repeatable: bool = False) -> np.ndarray:
        """Evaluate the basis for each row. If ``repeatable``, results do not depend on batching."""
        if self.landmarks is not None:
            rows = _augment_rows(self.kernel, features)
            matrix = _build_landmark_matrix(self.kernel, self.gamma, self.landmarks)
            arguments = (
                np.einsum("ij,jk->ik", rows, matrix) if repeatable else rows @ matrix
            )
            return _kernel_values(self.kernel, arguments)
        if self.kernel == "poly":
            return _cubic_monomials(features, self.gamma)
        return _augment_rows(self.kernel, features)

    def around(self, features: np.ndarray) -> tuple[KernelBasis, np.ndarray | None]:
        """Return the basis subset active in the rows' bounding box, and its mask (None if all)."""
        if self.kernel != "rbf":
            return self, None
        columns = np.ascontiguousarray(features.T)
        offsets = self.landmarks - self.landmarks.clip(
            columns.min(axis=1), columns.max(axis=1)
        )
        is_far = self.gamma * np.einsum("ij,ij->i", offsets, offsets) > -np.log(
            ZERO_TOLERANCE
        )
        if not is_far.any():
            return self, None
        return self._replace(landmarks=self.landmarks[~is_far]), np.append(
            ~is_far, True
        )

    def penalty(self) -> np.ndarray:
        """Return the regularisation matrix for the model's squared norm, excluding the intercept."""
        if self.landmarks is not None:
            return np.pad(self.expand(self.landmarks)[:, :-1], (0, 1))
        return np.pad(
            np.eye(self.expand(np.empty((0, self.width))).shape[1] - 1), (0, 1)
        )

    def slabs(
        self, features: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, KernelBasis, np.ndarray]]:
        """Yield the row indices, active basis functions and weights of each slab of feature space.

        Slabs depend only on the basis, so a row uses the same functions regardless of batching.
        """
        if self.kernel != "rbf" or self.gamma <= 0:
            yield np.arange(len(features)), self, weights
            return
        axis = self.landmarks.var(axis=0).argmax()
        radius = np.sqrt(-np.log(NEGLIGIBLE_THRESHOLD) / self.gamma)
        span = np.ptp(self.landmarks[:, axis])
        slab_width = max(radius / SLABS_PER_REACH, span / SLABS_ACROSS_LANDMARKS)
        row_slabs, landmark_slabs = (
            x[:, axis] // slab_width for x in (features, self.landmarks)
        )
        # Rows beyond the cutoff radius of all landmarks share one slab at each end.
        margin = SLABS_PER_REACH + 1
        row_slabs = row_slabs.clip(
            landmark_slabs.min() - margin, landmark_slabs.max() + margin
        )
        for slab in np.unique(row_slabs):
            is_near = np.abs(landmark_slabs - slab) < margin
            local_basis = self._replace(landmarks=self.landmarks[is_near])
            yield np.flatnonzero(row_slabs == slab), local_basis, weights[
                np.append(is_near, True)
            ]

    def predict(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.ascontiguousarray(self.expand(features, repeatable=True))
        return np.multiply(values, weights, out=values).sum(axis=1)


def needs_landmarks(kernel: str, width: int) -> bool:
    n_monomials = width * (width + 1) * (width + 2) // 6
    return kernel == "rbf" or (kernel == "poly" and n_monomials > MAX_MONOMIALS)


def choose_landmarks(
    sample: np.ndarray, kernel: str, gamma: float, most: int, seed: int
) -> np.ndarray:
    """Sample up to ``most`` landmarks, weighting each point by its current approximation error.

    This is randomly pivoted Cholesky (Chen, Epperly, Tropp and Webber, 2023). Unlike uniform
    sampling, it does not concentrate the landmarks in the largest cluster of similar rows.
    """
    rng = np.random.default_rng(seed)
    matrix = _build_landmark_matrix(kernel, gamma, sample)
    squared_norms = np.einsum("ij,ij->i", sample, sample)
    residual_diag = (
        (gamma * squared_norms) ** 3 if kernel == "poly" else np.ones(len(sample))
    )
    tolerance = 1e-7 * residual_diag.sum()
    factor = np.empty((min(most, len(sample)), len(sample)))
    pivots = []
    while len(pivots) < len(factor) and residual_diag.sum() > tolerance:
        # Propose pivots in batches, then apply rejection sampling against the updated residuals.
        proposed = rng.choice(
            len(sample), N_LANDMARK_PROPOSALS, p=residual_diag / residual_diag.sum()
        )
        thresholds = rng.random(N_LANDMARK_PROPOSALS) * residual_diag[proposed]
        prev_rank = len(pivots)
        residuals = _kernel_values(
            kernel, _augment_rows(kernel, sample[proposed]) @ matrix
        )[:, :-1]
        residuals -= factor[:prev_rank, proposed].T @ factor[:prev_rank]
        for pivot, residual, threshold in zip(proposed, residuals, thresholds):
            if residual_diag[pivot] > threshold and (rank := len(pivots)) < len(factor):
                residual -= factor[prev_rank:rank, pivot] @ factor[prev_rank:rank]
                factor[rank] = residual / np.sqrt(residual_diag[pivot])
                residual_diag = np.maximum(residual_diag - factor[rank] ** 2, 0)
                pivots.append(pivot)
    return sample[pivots]


def _weighted_gram_matrix(values: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the rows' outer products, flattened."""
    scaled = np.einsum("ij,i->ij", values, np.sqrt(row_weights))
    return (scaled.T @ scaled).ravel()


def _least_squares_stats(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[labels @ labels], labels @ values, (values.T @ values).ravel()]
    )


def _smoothed_edge_distances(
    residuals: np.ndarray, epsilon: float, softness: float
) -> list[np.ndarray]:
    """Return smoothed distances to both tube edges. Their mean minus epsilon is the smooth loss."""
    distances = [residuals - epsilon, residuals + epsilon]
    for distance in distances:
        distance *= distance
        distance += softness**2
        np.sqrt(distance, out=distance)
    return distances


def _newton_stats(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    epsilon: float,
    softness: float,
    caution: float,
) -> np.ndarray:
    """Return the exact loss, smoothing error, and the smooth loss's negative gradient and Hessian.

    ``caution`` is the damping factor. It blends in an upper bound on the Hessian, which makes steps
    shorter but more stable.
    """
    residuals = labels - values @ weights
    upper, lower = _smoothed_edge_distances(residuals, epsilon, softness)
    slope = ((residuals - epsilon) / upper + (residuals + epsilon) / lower) / 2
    loss = np.maximum(np.abs(residuals) - epsilon, 0).sum()
    smoothing_error = loss - (slope * residuals - epsilon * np.abs(slope)).sum()
    curvature = sum(
        (caution + (1 - caution) * (softness / d) ** 2) / d for d in (upper, lower)
    )
    return np.concatenate(
        [
            [loss, smoothing_error],
            slope @ values,
            _weighted_gram_matrix(values, curvature / 2),
        ]
    )


def _line_search_stats(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    epsilon: float,
    softness: float,
    direction: np.ndarray,
) -> np.ndarray:
    """Return the change in the smooth loss for each of ``STEP_SIZES`` along ``direction``."""
    residuals = np.multiply.outer(
        np.concatenate([[0], -STEP_SIZES]), values @ direction
    )
    residuals += labels - values @ weights
    distance_sum, lower = _smoothed_edge_distances(residuals, epsilon, softness)
    distance_sum += lower
    return np.subtract(distance_sum[1:], distance_sum[0], out=lower[1:]).sum(axis=1) / 2


def _solve(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    scale = 1 / np.sqrt(np.diag(matrix))
    scaled = matrix * scale * scale[:, None]
    scaled.flat[:: len(scale) + 1] += 1e-13
    return scale * np.linalg.solve(scaled, target * scale)


class NewtonSolver(NamedTuple):
    """The state of a damped Newton solver between passes over the data.

    Each pass aggregates ``sums`` over all blocks and gives the result to ``advance``. The state is
    small and holds no rows, so any number of fits can share a pass. A fit converges once neither
    another step nor less smoothing would reduce its objective beyond the relative ``tolerance``.
    """

    c: float
    epsilon: float
    tolerance: float
    steps_left: int
    phase: str = STARTING
    weights: np.ndarray | None = None
    direction: np.ndarray | None = None
    n_rows: float = 0.0
    softness: float = 0.0
    caution: float = MAX_DAMPING
    loss: float = 0.0
    blur: float = 0.0

    def sums(self, values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute a block's partial sums for the current pass from its basis values and labels."""
        if self.phase == STARTING:
            return _least_squares_stats(values, labels)
        args = values, labels, self.weights, self.epsilon, self.softness
        if self.phase == AIMING:
            return _newton_stats(*args, self.caution)
        return _line_search_stats(*args, self.direction)

    def add_sums(
        self,
        total: np.ndarray | None,
        values: np.ndarray,
        labels: np.ndarray,
        active: np.ndarray | None,
    ) -> np.ndarray:
        """Add a block's sums to ``total``. ``values`` covers only the ``active`` basis functions."""
        if active is None or self.phase == STEPPING:
            partial = self._narrowed(active).sums(values, labels)
            return partial if total is None else np.add(total, partial, out=total)
        partial = self._narrowed(active).sums(values, labels)
        size = len(active)
        n_active = values.shape[1]
        n_scalars = len(partial) - n_active * (n_active + 1)
        total = np.zeros(n_scalars + size * (size + 1)) if total is None else total
        total[:n_scalars] += partial[:n_scalars]
        # The remaining sums are a vector with one entry per basis function, then a square matrix.
        idx = np.add.outer(
            np.flatnonzero(np.append(True, active)) * size, np.flatnonzero(active)
        )
        np.add.at(total[n_scalars:], idx.ravel(), partial[n_scalars:])
        return total

    def _narrowed(self, active: np.ndarray | None) -> NewtonSolver:
        if active is None or self.weights is None:
            return self
        direction = None if self.direction is None else self.direction[active]
        return self._replace(weights=self.weights[active], direction=direction)

    def advance(self, sums: np.ndarray, penalty: np.ndarray) -> NewtonSolver:
        """Return the state after a pass. Overflow or a singular system fails only this fit."""
        handler = {STARTING: self._start, AIMING: self._aim, STEPPING: self._step}[
            self.phase
        ]
        if np.isfinite(sums).all():
            with suppress(np.linalg.LinAlgError):
                return handler(sums, penalty)
        return self._replace(phase=FAILED)

    def _start(self, sums: np.ndarray, penalty: np.ndarray) -> NewtonSolver:
        """Initialise the weights from a least-squares fit with comparable regularisation."""
        (yty,), xty, gram = np.split(sums, [1, 1 + len(penalty)])
        n_rows = gram[-1]
        gram = gram.reshape(penalty.shape)
        label_std = np.sqrt(max(yty / n_rows - (xty[-1] / n_rows) ** 2, 1e-18))
        loss_scale = self.c / (label_std + self.epsilon)
        weights = _solve(penalty + loss_scale * gram, loss_scale * xty)
        mse = (yty - 2 * weights @ xty + weights @ gram @ weights) / n_rows
        smoothing = (np.sqrt(max(mse, 1e-6 * label_std**2)) + self.epsilon) / 5
        return self._replace(
            phase=AIMING, weights=weights, n_rows=n_rows, softness=smoothing
        )

    def _aim(self, sums: np.ndarray, penalty: np.ndarray) -> NewtonSolver:
        (loss, smoothing_error), neg_gradient, loss_hessian = np.split(
            self.c * sums, [2, 2 + len(penalty)]
        )
        hessian = penalty + loss_hessian.reshape(penalty.shape)
        direction = _solve(hessian, neg_gradient - penalty @ self.weights)
        return self._replace(
            phase=STEPPING, direction=direction, loss=loss, blur=smoothing_error
        )

    def _step(self, sums: np.ndarray, penalty: np.ndarray) -> NewtonSolver:
        weights = self.weights
        direction = self.direction
        penalty_gradient = penalty @ self.weights
        changes = self.c * sums + STEP_SIZES * (direction @ penalty_gradient)
        changes += STEP_SIZES**2 * (direction @ penalty @ direction) / 2
        step = STEP_SIZES[changes.argmin()]
        improvement = max(-changes.min(), 0)
        objective = weights @ penalty_gradient / 2 + self.loss
        abs_tolerance = self.tolerance * objective + 1e-15 * self.c * self.n_rows
        phase = AIMING if self.steps_left > 1 else OUT_OF_STEPS
        if max(4 * improvement, self.blur) <= abs_tolerance and step <= 2:
            phase = CONVERGED
        # Reduce smoothing when its error dominates, and reduce damping after a full step.
        is_oversmoothed = self.blur > max(improvement / 4, abs_tolerance)
        damping = self.caution / (2 * step) if step >= 0.7 else self.caution * 2
        return self._replace(
            phase=phase,
            steps_left=self.steps_left - 1,
            weights=weights + step * direction if improvement > 0 else weights,
            direction=None,
            softness=self.softness / 3 if is_oversmoothed else self.softness,
            caution=min(damping, MAX_DAMPING),
        )
