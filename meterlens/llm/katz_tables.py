"""Probability calculations and n-gram table sharding for the Katz backoff model (Katz, 1987).

    P(w | h) = c*(h w) / c(h)                  if h w was seen,
    P(w | h) = backoff(h) P(w | h without its first word)  otherwise.

`c*` is the Good-Turing discounted count. The backoff weight redistributes exactly the probability
mass freed by discounting to words not seen after `h`, so each context's probabilities sum to 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline

from meterlens.llm import arrays
from meterlens.llm.packets import (
    Columns,
    hashes_to_buckets,
    row_hashes,
    row_keys,
    run_starts,
    unpack,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Logarithms are summed as fixed-point integers with this scale, so results do not depend on summation order.
LOG_FIXED_POINT_SCALE = 1 << 32

# One row per shard: sorted n-grams with counts (`grams`), each context's total and backoff weight (`contexts`),
# partial sums for skewed contexts that are split across all shards (`spread`), and hashes of the n-grams that
# become skewed contexts at the next order (`frequent`).
SHARD_SCHEMA = (
    "shard long, grams binary, contexts binary, tokens long, frequent array<long>, "
    "spread array<struct<context: long, total: long, freed: double, lower: double>>, "
    "shards long, discounts array<double>"
)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the discounts to subtract from counts 0, 1, 2, ..., given the number of n-grams with each count.

    Counts up to k are discounted, where k is the largest cutoff up to `MAX_DISCOUNTED_COUNT` for
    which all of them decrease but remain positive. If the corpus is too small or too repetitive
    for any k, fall back to subtracting 0.5 from singleton counts.
    """
    n = [*counts_of_counts, *[0] * (MAX_DISCOUNTED_COUNT + 2)]
    for k in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if all(n[1 : k + 2]) and (cutoff_correction := (k + 1) * n[k + 1] / n[1]) < 1:
            ratios = [
                ((r + 1) * n[r + 1] / (r * n[r]) - cutoff_correction)
                / (1 - cutoff_correction)
                for r in range(1, k + 1)
            ]
            if all(0 < ratio < 1 for ratio in ratios):
                return np.array(
                    [0, *(r * (1 - ratio) for r, ratio in enumerate(ratios, 1)), 0]
                )
    return np.array([0, 0.5, 0])


def lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the discount to subtract from each count."""
    return discounts.take(counts, mode="clip")


def compute_backoff_weights(
    total: np.ndarray, discount_sum: np.ndarray, lower_prob_sum: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and log backoff weight for each context.

    The inputs are sums of counts, discounts and lower-order probabilities over the words seen after
    each context. If discounting frees no probability mass, one pseudocount is reserved for unseen
    words so that no text has probability 0.
    """
    total = total + (discount_sum == 0)
    return total, fixed_point_log10(
        np.where(discount_sum == 0, 1, discount_sum) / total / (1 - lower_prob_sum)
    )


def fixed_point_log10(
    values: np.ndarray, exponents: np.ndarray | int = 1
) -> np.ndarray:
    """Return `log10(values ** exponents)` as integers scaled by `LOG_FIXED_POINT_SCALE`."""
    return np.rint(np.log10(values) * LOG_FIXED_POINT_SCALE * exponents).astype(
        np.int64
    )


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning the indices of the matches in `keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    match_idx = np.flatnonzero(np.append(sorted_keys, -1)[positions] == keys)
    return match_idx, positions[match_idx]


def find_with_prefilter(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run `find` on hashes with a low hit rate, using a bitmap prefilter to skip most binary searches."""
    bitmap = np.zeros(64 * len(sorted_hashes) + 1, bool)
    bitmap[hashes_to_buckets(sorted_hashes, len(bitmap))] = True
    candidate_idx = np.flatnonzero(bitmap[hashes_to_buckets(hashes, len(bitmap))])
    match_idx, positions = find(sorted_hashes, hashes[candidate_idx])
    return candidate_idx[match_idx], positions


def assign_shards(
    ngrams: Columns, num_shards: int, skewed_contexts: np.ndarray
) -> np.ndarray:
    """Hash-partition n-grams by context, or by the full n-gram if the context hash is in `skewed_contexts`."""
    hashes = row_hashes(ngrams[:-1])
    skewed_idx, _ = find_with_prefilter(skewed_contexts, hashes)
    hashes[skewed_idx] = row_hashes([column[skewed_idx] for column in ngrams])
    return hashes_to_buckets(hashes, num_shards)


@dataclass(frozen=True)
class Level:
    """Metadata for one order's n-gram table, sent to every task. Its size scales with the number of shards.

    A shard that receives a disproportionate share of tokens because of a very frequent n-gram is
    replicated across several slots.
    """

    discounts: np.ndarray
    first_slots: np.ndarray
    spread: np.ndarray
    spread_totals: np.ndarray
    spread_backoffs: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> "Level":
        """Collect metadata from a table with `SHARD_SCHEMA`."""
        num_shards, discounts = table.select("shards", "discounts").first() or (
            1,
            [0.0],
        )
        shard_loads = table.select("shard", "tokens").toArrow()
        shard_tokens = np.bincount(
            shard_loads["shard"].to_numpy(),
            shard_loads["tokens"].to_numpy(),
            num_shards,
        )
        replica_counts = np.maximum(
            1, np.rint(shard_tokens / max(1, shard_tokens.mean()))
        ).astype(np.int64)
        partials_by_context = table.select(inline("spread")).groupBy("context")
        context_sums = (
            partials_by_context.sum("total", "freed", "lower")
            .toArrow()
            .sort_by("context")
        )
        skewed_contexts, *context_sums = (
            column.to_numpy() for column in context_sums.columns
        )
        return cls(
            np.array(discounts),
            arrays.lengths_to_offsets(replica_counts),
            skewed_contexts,
            *compute_backoff_weights(*context_sums),
        )

    @property
    def slots(self) -> int:
        """Total number of slots, one per shard replica."""
        return int(self.first_slots[-1])

    def slot_of(self, ngrams: Columns, salt: np.ndarray) -> np.ndarray:
        """Return the slot for each n-gram, using `salt` to choose among its shard's replicas."""
        replica_counts = np.diff(self.first_slots)
        shard_ids = assign_shards(ngrams, len(replica_counts), self.spread)
        if len(replica_counts) == self.slots:
            return shard_ids
        return self.first_slots[shard_ids] + hashes_to_buckets(
            row_hashes([salt]), replica_counts[shard_ids]
        )

    def in_slots(self, table: DataFrame) -> DataFrame:
        """Replicate each shard of the table to its assigned slots."""
        shard_ids = np.repeat(
            np.arange(len(self.first_slots) - 1), np.diff(self.first_slots)
        )
        slot_mapping = table.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(self.slots), "shard": shard_ids})
        )
        return table.join(broadcast(slot_mapping), "shard").select(
            "slot", "grams", "contexts"
        )

    def look_up(self, shard: dict, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's count and its context's denominator and log backoff weight. Unseen entries are 0."""
        counts, totals, backoffs = results = np.zeros((3, ngrams.shape[1]), np.int64)
        if shard.get("grams"):
            shard_rows = unpack(shard["grams"])
            context_starts = run_starts(shard_rows[:-2])
            keys = row_keys(
                np.concatenate(
                    [shard_rows[:-2].take(context_starts, axis=1), ngrams[:-1]], axis=1
                )
            )
            query_idx, context_idx = find(
                keys[: len(context_starts)], keys[len(context_starts) :]
            )
            totals[query_idx], backoffs[query_idx] = unpack(shard["contexts"]).take(
                context_idx, axis=1
            )
            key_stride = max(shard_rows[-2].max(), ngrams[-1].max()) + 1
            keys = (
                np.repeat(
                    np.arange(len(context_starts)) * key_stride,
                    np.diff(context_starts, append=shard_rows.shape[1]),
                )
                + shard_rows[-2]
            )
            match_idx, positions = find(
                keys, context_idx * key_stride + ngrams[-1][query_idx]
            )
            counts[query_idx[match_idx]] = shard_rows[-1][positions]
        match_idx, positions = find_with_prefilter(self.spread, row_hashes(ngrams[:-1]))
        totals[match_idx], backoffs[match_idx] = (
            self.spread_totals[positions],
            self.spread_backoffs[positions],
        )
        return results
