"""Restricted Boltzmann machines over 0/1 votes: three update rules, one model.

A model is W (visible x hidden), visible bias a and hidden bias b.  With
p+ = sigmoid(vW + b), h a 0/1 sample of p+, a reconstruction v- and
p- = sigmoid(v-W + b), an update over n rows is

    W += rate (v'p+ - v-'p-) / n,  a += rate sum(v - v-) / n,  b += rate sum(p+ - p-) / n.

A row of 16 votes is one of 65,536 patterns.  Spark counts the patterns of all
rows; the contrastive rules then need no row again.  A pattern's rows fall on the
few hidden states in one multinomial draw, and a reconstruction depends on the
hidden state alone, so an update costs the same however many rows there are.

Persistent training takes its batches of a few rows strictly in turn.  Rows are
sorted by a keyed draw and cut into blocks; one task after another runs the
batches of its block and hands on model and chains, so the result does not depend
on the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000_000
UNPACKED_BATCHES = 10_000


@dataclass
class RbmModel:
    """Weights (visible x hidden), visible bias and hidden bias."""

    weights: np.ndarray
    visible_bias: np.ndarray
    hidden_bias: np.ndarray

    def rows(self) -> list[tuple[str, int, int, float]]:
        """``(kind, i, j, value)`` for every parameter; biases use -1 for the missing index."""
        rows = [("weight", i, j, float(v)) for (i, j), v in np.ndenumerate(self.weights)]
        rows += [("visible_bias", i, -1, float(v)) for i, v in enumerate(self.visible_bias)]
        return rows + [("hidden_bias", -1, j, float(v)) for j, v in enumerate(self.hidden_bias)]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), "kind string, i int, j int, value double")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def init_model(rule: str, visible: int, hidden: int, seed: int) -> RbmModel:
    """Starting values of each rule (uniform ±0.1·√(6/(v+h)), uniform [0, 0.1), or normal 0.01)."""
    rng = np.random.default_rng(seed)
    if rule == "cd":
        bound = 0.1 * math.sqrt(6.0 / (visible + hidden))
        return RbmModel(rng.uniform(-bound, bound, (visible, hidden)), np.zeros(visible), np.zeros(hidden))
    if rule == "sampled":
        return RbmModel(
            rng.uniform(0.0, 0.1, (visible, hidden)), rng.uniform(0.0, 0.1, visible), rng.uniform(0.0, 0.1, hidden)
        )
    return RbmModel(rng.normal(0.0, 0.01, (visible, hidden)), np.zeros(visible), np.zeros(hidden))


def vote_pattern(votes: Column, width: int) -> Column:
    """The 0/1 array as one number; vote i is bit i."""
    bits = [F.shiftleft(F.get(votes, i).cast("int"), i) for i in range(width)]
    return sum(bits[1:], bits[0])


def unpack(patterns: np.ndarray, width: int) -> np.ndarray:
    """The 0/1 rows behind pattern numbers."""
    return (patterns[:, None] >> np.arange(width) & 1).astype(np.float64)


def pattern_counts(patterns: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per ``batch``, in order: the different values of ``pattern`` and how many rows have each."""
    counts = patterns.groupBy("batch", "pattern").agg(F.count("*").alias("n")).toPandas().sort_values(["batch", "pattern"])
    return [(part["pattern"].to_numpy(np.int64), part["n"].to_numpy(np.int64)) for _, part in counts.groupby("batch")]


def _sample_patterns(rng: np.random.Generator, n: int, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of n independent 0/1 rows with the given chance of each one, and their counts."""
    patterns, counts = np.zeros(1, dtype=np.int64), np.array([n])
    for unit, chance in enumerate(chances):
        ones = rng.binomial(counts, chance)
        patterns, counts = np.concatenate([patterns, patterns | 1 << unit]), np.concatenate([counts - ones, ones])
        patterns, counts = patterns[counts > 0], counts[counts > 0]
    return patterns, counts


def fit_patterns(
    batches: Sequence[tuple[np.ndarray, np.ndarray]], hidden: int, visible: int, rule: str = "cd", steps: int = 1000, rate: float = 0.1, seed: int = 42
) -> RbmModel:
    """Train on pattern counts; update t uses batch t mod the number of batches.

    With ``cd`` the reconstruction is v- = sigmoid(hW' + a), with ``sampled`` a
    0/1 sample of it.  Both draw for every row: a pattern's count is dealt over
    all 2**hidden hidden states, so ``hidden`` must be small.
    """
    model = init_model(rule, visible, hidden, seed)
    w, a, b = model.weights, model.visible_bias, model.hidden_bias
    states = unpack(np.arange(1 << hidden), hidden)
    rows = [(unpack(patterns, visible), counts) for patterns, counts in batches]
    for step in range(steps if rows else 0):
        rng = np.random.default_rng([seed, step])
        v, counts = rows[step % len(rows)]
        n = counts.sum()
        positive = sigmoid(v @ w + b)
        chances = np.prod(np.where(states[None] == 1, positive[:, None], 1 - positive[:, None]), axis=2)
        dealt = rng.multinomial(counts, chances / chances.sum(axis=1, keepdims=True)).sum(axis=0)
        back, weights = sigmoid(states @ w.T + a), dealt
        if rule == "sampled":
            samples = [_sample_patterns(rng, total, chance) for total, chance in zip(dealt, back) if total]
            back, weights = unpack(np.concatenate([s[0] for s in samples]), visible), np.concatenate([s[1] for s in samples])
        negative = sigmoid(back @ w + b)
        w += rate * ((v.T * counts) @ positive - (back.T * weights) @ negative) / n
        a += rate * (counts @ v - weights @ back) / n
        b += rate * (counts @ positive - weights @ negative) / n
    return model


def reconstruction_error(patterns: np.ndarray, counts: np.ndarray, model: RbmModel) -> float:
    """Summed squared difference between all rows and sigmoid(p+W' + a)."""
    v = unpack(patterns, len(model.visible_bias))
    back = sigmoid(sigmoid(v @ model.weights + model.hidden_bias) @ model.weights.T + model.visible_bias)
    return float(counts @ ((v - back) ** 2).sum(axis=1))


@dataclass
class PersistentRbm:
    """A model with its persistent chains (hidden states) and the number of updates made."""

    model: RbmModel
    chains: np.ndarray
    updates: int = 0
    seed: int = 42

    @staticmethod
    def start(hidden: int, visible: int, n_chains: int = 10, seed: int = 42) -> PersistentRbm:
        return PersistentRbm(init_model("pcd", visible, hidden, seed), np.zeros((n_chains, hidden)), 0, seed)

    def update(self, patterns: np.ndarray, counts: np.ndarray | None = None, rate: float = 0.1) -> None:
        """One update from a batch of vote patterns; visible, then hidden states of the chains are drawn anew."""
        w, a, b = self.model.weights, self.model.visible_bias, self.model.hidden_bias
        rng = np.random.default_rng([self.seed, self.updates])
        v = unpack(patterns, len(a))
        share = np.full(len(v), 1 / len(v)) if counts is None else counts / counts.sum()
        positive = sigmoid(v @ w + b)
        back = (rng.random((len(self.chains), len(a))) < sigmoid(self.chains @ w.T + a)).astype(np.float64)
        negative = sigmoid(back @ w + b)
        w += rate * ((v.T * share) @ positive - back.T @ negative / len(back))
        a += rate * (share @ v - back.mean(axis=0))
        b += rate * (share @ positive - negative.mean(axis=0))
        self.chains = (rng.random(negative.shape) < negative).astype(np.float64)
        self.updates += 1

    def update_in_turn(self, patterns: np.ndarray, batch_size: int, rate: float = 0.1) -> None:
        """One :meth:`update` for each ``batch_size`` patterns, which must fill all batches.

        Batch and chains share one matrix, with a column of ones for the hidden
        biases, so an update takes half as many array operations.
        """
        w, a, n = np.vstack([self.model.weights, self.model.hidden_bias]), self.model.visible_bias, batch_size
        visible, chains = len(a), self.chains.copy()
        states = np.ones((n + len(chains), visible + 1))
        rates = np.repeat([rate / n, -rate / len(chains)], [n, len(chains)])[:, None]
        votes = unpack(patterns, visible)
        for start in range(0, len(votes), n):
            rng = np.random.default_rng([self.seed, self.updates])
            states[:n, :-1] = votes[start : start + n]
            states[n:, :-1] = rng.random((len(chains), visible)) < sigmoid(chains @ w[:-1].T + a)
            hidden = states @ w
            hidden *= 0.5
            np.tanh(hidden, out=hidden)
            hidden += 1.0
            hidden *= 0.5
            change = states * rates
            w += change.T @ hidden
            a += change[:, :-1].sum(axis=0)
            chains[:] = rng.random(chains.shape) < hidden[n:]
            self.updates += 1
        self.model.weights[:], self.model.hidden_bias[:], self.chains = w[:-1], w[-1], chains

    def fit_epoch(self, rows: DataFrame, epoch: int = 0, rate: float = 0.1, batch_size: int = 10, block_rows: int = BLOCK_ROWS) -> PersistentRbm:
        """The state after one pass over (``key``, ``pattern``) in batches, in an order drawn for the epoch."""
        spark = rows.sparkSession
        drawn = rows.select(F.xxhash64(F.lit(self.seed), F.lit(epoch), "key").alias("order"), "pattern")
        blocks = max(1, math.ceil(rows.count() / block_rows))
        ordered = drawn.repartitionByRange(blocks, "order", "pattern").sortWithinPartitions("order", "pattern")
        patterns = ordered.rdd.mapPartitions(lambda part: [np.array([r["pattern"] for r in part], dtype=np.int64)])
        patterns.persist(StorageLevel.MEMORY_AND_DISK)
        # All blocks are sorted side by side; only the updates wait for each other.
        patterns.count()
        state, rest = self, np.zeros(0, dtype=np.int64)

        def run(part):
            waiting = np.concatenate([rest, *part])
            whole = len(waiting) // batch_size * batch_size
            for start in range(0, whole, batch_size * UNPACKED_BATCHES):
                state.update_in_turn(waiting[start : min(whole, start + batch_size * UNPACKED_BATCHES)], batch_size, rate)
            return [(state, waiting[whole:])]

        for block in range(patterns.getNumPartitions()):
            ((state, rest),) = spark.sparkContext.runJob(patterns, run, [block])
        patterns.unpersist()
        if len(rest):
            state.update(rest, rate=rate)
        return state
