"""Training restricted Boltzmann machines on the taste votes.

Valid votes are rows of exactly 16 values, each 0 or 1.  Every trainer
returns the fitted model as ``(kind, i, j, value)`` rows: ``weight`` for
W[i][j], ``visible_bias`` (j = -1) and ``hidden_bias`` (i = -1).
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.keyed import keyed_uniform
from quarry.ml.rbm import PersistentRbm, RbmModel, fit_patterns, pattern_counts, vote_pattern
from quarry.plans.votes import WIDTH, is_valid_votes, valid_votes
from quarry.streaming.snapshots import file_stream, job_folder, latest_snapshot, run_available

PERSISTENT_HIDDEN = 256
# Each file has at most 65,536 vote patterns, so these bound what one micro-batch counts.
FILES_PER_TRIGGER = 16
STATE_SCHEMA = "kind string, i int, j int, value double"


def vote_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid votes as (``key``, ``pattern``)."""
    return valid_votes(spark, folder).select(F.col("user_id").alias("key"), vote_pattern(F.col("v"), WIDTH).alias("pattern"))


def rbm_train_cd_patterns(spark: SparkSession, folder: str, epochs: int = 1000, seed: int = 42) -> DataFrame:
    """2 hidden units, full-batch one-step contrastive divergence, rate 0.1, from the counts of vote patterns.

    User ids and row order play no part.
    """
    counts = pattern_counts(vote_patterns(spark, folder).withColumn("batch", F.lit(0)))
    return fit_patterns(counts, 2, WIDTH, "cd", epochs, 0.1, seed).table(spark)


def rbm_train_cd(spark: SparkSession, folder: str, epochs: int = 1000, seed: int = 42) -> DataFrame:
    """2 hidden units, full-batch one-step contrastive divergence, rate 0.1."""
    return rbm_train_cd_patterns(spark, folder, epochs, seed)


def rbm_train_sampled(
    spark: SparkSession, folder: str, iterations: int = 1000, batches: int = 10, seed: int = 42
) -> DataFrame:
    """2 hidden units, sampled reconstructions, one keyed mini-batch per update, rate 0.1."""
    batch = F.floor(keyed_uniform(seed, F.col("key")) * batches)
    counts = pattern_counts(vote_patterns(spark, folder).withColumn("batch", batch))
    return fit_patterns(counts, 2, WIDTH, "sampled", iterations, 0.1, seed).table(spark)


def rbm_train_pcd(spark: SparkSession, folder: str, epochs: int = 10, seed: int = 42) -> DataFrame:
    """256 hidden units, persistent contrastive divergence, batches of 10, 10 chains, 10 epochs."""
    rows = vote_patterns(spark, folder)
    state = PersistentRbm.start(PERSISTENT_HIDDEN, WIDTH, seed=seed)
    for epoch in range(epochs):
        state = state.fit_epoch(rows, epoch)
    return state.model.table(spark)


def rbm_partial_fit(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The model after one incremental pass over every batch of the valid votes."""
    state = PersistentRbm.start(PERSISTENT_HIDDEN, WIDTH, seed=seed)
    return state.fit_epoch(vote_patterns(spark, folder)).model.table(spark)


VOTES_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("likes", T.ArrayType(T.IntegerType()))]
)


def save_state(spark: SparkSession, state: PersistentRbm, path: str, batch_id: int) -> None:
    """Store model, chains and number of updates as the state after one micro-batch."""
    rows = state.model.rows() + [("chain", i, j, float(v)) for (i, j), v in np.ndenumerate(state.chains)]
    rows.append(("updates", -1, -1, float(state.updates)))
    spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def load_state(spark: SparkSession, path: str, seed: int, before: int | None = None) -> PersistentRbm | None:
    """The state after the last micro-batch (before the given one), or ``None``."""
    values = latest_snapshot(spark, path, STATE_SCHEMA, before).toPandas()
    if values.empty:
        return None

    def matrix(kind: str) -> np.ndarray:
        part = values[values["kind"] == kind].sort_values(["i", "j"])
        return part["value"].to_numpy().reshape(part["i"].nunique(), -1)

    model = RbmModel(matrix("weight"), matrix("visible_bias").ravel(), matrix("hidden_bias").ravel())
    return PersistentRbm(model, matrix("chain"), int(matrix("updates")[0, 0]), seed)


def run_rbm_stream_training(spark: SparkSession, folder: str, work: str, seed: int = 42) -> DataFrame:
    """Stream the votes; each file makes one persistent update from all its rows, older files first.

    Several files share a micro-batch, since starting one and storing its state
    takes far longer than an update.  Every micro-batch starts from the state stored after the one before it and
    stores its own.  A run on the same ``work`` folder therefore goes on where
    the last one stopped, and a micro-batch that is replayed counts once.
    """
    states = os.path.join(work, "state")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = batch.where(is_valid_votes(F.col("likes")))
        counts = pattern_counts(valid.select(F.col("file").alias("batch"), vote_pattern(F.col("likes"), WIDTH).alias("pattern")))
        if counts:
            state = load_state(session, states, seed, before=batch_id) or PersistentRbm.start(PERSISTENT_HIDDEN, WIDTH, seed=seed)
            for patterns, n in counts:
                state.update(patterns, n)
            save_state(session, state, states, batch_id)

    votes = file_stream(spark, folder, "taste_votes", VOTES_SCHEMA, files_per_trigger=FILES_PER_TRIGGER)
    file = F.format_string("%020d %s", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_path")
    run_available(votes.select("likes", file.alias("file")).writeStream.foreachBatch(update), os.path.join(work, "checkpoint"))
    state = load_state(spark, states, seed)
    return state.model.table(spark) if state else spark.createDataFrame([], STATE_SCHEMA)


def rbm_stream_training(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """The model after streaming every taste-vote file through incremental updates."""
    return run_rbm_stream_training(spark, folder, job_folder(spark, "rbm-stream"), seed)
