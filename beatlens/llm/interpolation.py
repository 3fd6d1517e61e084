"""Deleted interpolation (Jelinek and Mercer, 1980): mixing n-gram estimates by learned weights.

Each order's maximum-likelihood estimate is mixed with the mixture of all lower orders, down to a
uniform floor. Its weight depends on how often the context was seen, in buckets of powers of two.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatlens.llm.parcels import pack_records, unpack_records

CONTEXT_BUCKETS = 64
UNSEEN_CONTEXT_BUCKET = 0
ESTIMATES_SCHEMA = "estimates binary"
ESTIMATE_LAYOUT = {"bucket": np.uint8, "likelihood": np.float32}
EXPECTATION_SCHEMA = (
    "order long, bucket long, chosen double, reached double, log10 double"
)


@dataclass(frozen=True)
class NgramEstimates:
    """For each order (row) and token (column): the context's bucket and the relative frequency."""

    buckets: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def from_counts(
        cls, grams: Sequence[np.ndarray], contexts: Sequence[np.ndarray]
    ) -> Self:
        buckets = np.frexp(contexts)[1].astype(np.uint8)
        return cls(buckets, np.array(grams) / np.maximum(contexts, 1))

    @classmethod
    def from_bytes(cls, stored: bytes, order: int) -> Self:
        return cls(
            *(
                column.reshape(order, -1)
                for column in unpack_records([stored], ESTIMATE_LAYOUT).values()
            )
        )

    def to_table(self) -> pa.Table:
        """One row of ``ESTIMATES_SCHEMA``, or none if there are no tokens."""
        records = {
            "bucket": self.buckets.ravel(),
            "likelihood": self.likelihoods.ravel(),
        }
        stored = pack_records(records, ESTIMATE_LAYOUT, sorted({0, self.buckets.size}))
        return pa.table({"estimates": pa.array(stored, pa.binary())})


@dataclass(frozen=True)
class InterpolationMixture:
    """``weights[n - 1, bucket]`` is the trust in order n; ``floor`` is the uniform probability."""

    weights: np.ndarray
    floor: float

    @classmethod
    def from_expectations(
        cls, chosen: np.ndarray, reached: np.ndarray, floor: float
    ) -> Self:
        """The weights that best explain how often each order was reached and was chosen.

        Each bucket adds one observation at the weight of the bucket below, so that an empty bucket
        inherits that weight and no weight reaches 1.
        """
        weights = np.zeros(chosen.shape)
        below = np.full(len(weights), 0.5)
        for bucket in range(UNSEEN_CONTEXT_BUCKET + 1, CONTEXT_BUCKETS):
            below = np.minimum(
                (chosen[:, bucket] + below) / (reached[:, bucket] + 1), 1 - 1e-9
            )
            weights[:, bucket] = below
        return cls(weights, floor)

    @property
    def order(self) -> int:
        return len(self.weights)

    def probabilities(self, estimates: NgramEstimates) -> np.ndarray:
        return sum(self._contributions(estimates))

    def expectations(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """The E-step over a task's stored estimates, summed by order and bucket."""
        chosen, reached, log10 = np.zeros((3, *self.weights.shape))
        for stored in (
            value.as_py() for batch in batches for value in batch["estimates"]
        ):
            estimates = NgramEstimates.from_bytes(stored, self.order)
            shares = np.array(list(self._contributions(estimates)))[::-1]
            totals = shares.sum(axis=0)
            shares /= totals
            up_to = shares.cumsum(axis=0)
            log10[0] += np.bincount(
                estimates.buckets[0], np.log10(totals), CONTEXT_BUCKETS
            )
            for n, buckets in enumerate(estimates.buckets):
                chosen[n] += np.bincount(buckets, shares[n + 1], CONTEXT_BUCKETS)
                reached[n] += np.bincount(buckets, up_to[n + 1], CONTEXT_BUCKETS)
        cells = np.nonzero(reached)
        columns = [*cells, chosen[cells], reached[cells], log10[cells]]
        yield pa.record_batch(
            columns, ["order", "bucket", "chosen", "reached", "log10"]
        )

    def _contributions(self, estimates: NgramEstimates) -> Iterator[np.ndarray]:
        """Each order's part of the tokens' probabilities, from the highest down to the floor."""
        rest = 1.0
        for n in reversed(range(self.order)):
            weight = self.weights[n][estimates.buckets[n]]
            yield rest * weight * estimates.likelihoods[n]
            rest = rest * (1 - weight)
        yield rest * self.floor


def fit_mixture(
    estimates: DataFrame,
    order: int,
    floor: float,
    tolerance: float = 1e-3,
    max_steps: int = 30,
) -> InterpolationMixture:
    """Maximise the likelihood of held-out tokens by expectation-maximisation, a job per step.

    It stops when a step gains less than ``tolerance`` in log10 probability per token.
    """
    mixture = InterpolationMixture.from_expectations(
        *np.zeros((2, order, CONTEXT_BUCKETS)), floor
    )
    previous = -np.inf
    for _ in range(max_steps):
        sums = np.zeros((3, order, CONTEXT_BUCKETS))
        expected = estimates.mapInArrow(mixture.expectations, EXPECTATION_SCHEMA)
        cells = expected.groupBy("order", "bucket").sum("chosen", "reached", "log10")
        for n, bucket, *values in cells.collect():
            sums[:, n, bucket] = values
        chosen, reached, log10 = sums
        mixture = InterpolationMixture.from_expectations(chosen, reached, floor)
        per_token = log10.sum() / max(reached[-1].sum(), 1)
        if per_token - previous < tolerance:
            break
        previous = per_token
    return mixture
