"""Training from pattern counts, in blocks and over a stream.  Small vote tables are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.ml import rbm
from quarry.plans import rbm_training


def _values(table):
    return {(r["kind"], r["i"], r["j"]): r["value"] for r in table.collect()}


def _model(values, hidden):
    weights = np.array([[values["weight", i, j] for j in range(hidden)] for i in range(16)])
    biases = [np.array([values[kind, i, j] for i, j in at]) for kind, at in (("visible_bias", [(i, -1) for i in range(16)]), ("hidden_bias", [(-1, j) for j in range(hidden)]))]
    return rbm.RbmModel(weights, *biases)


@pytest.mark.parametrize("job", [rbm_training.rbm_train_cd_patterns, rbm_training.rbm_train_cd, rbm_training.rbm_train_sampled])
def test_training_beats_the_start_and_the_means(spark, sf001, job):
    values = _values(job(spark, sf001))
    assert len(values) == 50 and np.isfinite(list(values.values())).all()
    ((patterns, counts),) = rbm.pattern_counts(rbm_training.vote_patterns(spark, sf001).withColumn("batch", F.lit(0)))
    votes = rbm.unpack(patterns, 16)
    mean = counts @ votes / counts.sum()
    error = rbm.reconstruction_error(patterns, counts, _model(values, 2))
    assert error < counts @ ((votes - mean) ** 2).sum(axis=1)
    assert error < rbm.reconstruction_error(patterns, counts, rbm.init_model("cd", 16, 2, 42))


def test_pattern_of_votes(spark):
    votes = [[1, 0] * 8, [0] * 15 + [1]]
    frame = spark.createDataFrame([(v,) for v in votes], "likes array<int>").select(rbm.vote_pattern(F.col("likes"), 16).alias("p"))
    assert rbm.unpack(np.array([r["p"] for r in frame.collect()]), 16).tolist() == votes


def test_sampled_patterns_have_the_given_chances():
    chances = np.array([0.1, 0.5, 0.9, 0.0])
    patterns, counts = rbm._sample_patterns(np.random.default_rng(1), 200_000, chances)
    assert counts.sum() == 200_000 and len(set(patterns)) == len(patterns) == 8
    assert counts @ rbm.unpack(patterns, 4) / 200_000 == pytest.approx(chances, abs=0.005)


def test_persistent_epoch_does_not_depend_on_blocks(spark):
    rows = spark.range(1_003).select(F.col("id").alias("key"), (F.xxhash64("id") % 65_536).cast("int").alias("pattern"))
    rows = rows.withColumn("pattern", F.abs("pattern"))
    one, many = (rbm.PersistentRbm.start(8, 16).fit_epoch(rows, block_rows=n) for n in (10_000, 150))
    assert one.updates == many.updates == 101
    assert (one.model.weights == many.model.weights).all() and (one.chains == many.chains).all()


def test_stream_training_goes_on_after_a_stop(spark, sf0001, tmp_path):
    votes = spark.read.parquet(f"{sf0001}/taste_votes.parquet")
    table, half = str(tmp_path / "taste_votes.parquet"), F.col("user_id") % 2 == 0
    votes.where(half).coalesce(1).write.mode("append").parquet(table)
    first = _values(rbm_training.run_rbm_stream_training(spark, str(tmp_path), str(tmp_path / "stopped")))
    votes.where(~half).coalesce(1).write.mode("append").parquet(table)
    resumed = _values(rbm_training.run_rbm_stream_training(spark, str(tmp_path), str(tmp_path / "stopped")))
    assert first != resumed == _values(rbm_training.run_rbm_stream_training(spark, str(tmp_path), str(tmp_path / "whole")))
    assert rbm_training.load_state(spark, str(tmp_path / "stopped" / "state"), 42).updates == 2


def test_stream_training_takes_several_files_into_one_micro_batch(spark, sf0001, tmp_path):
    votes = spark.read.parquet(f"{sf0001}/taste_votes.parquet")
    votes.repartition(3).write.parquet(str(tmp_path / "taste_votes.parquet"))
    rbm_training.run_rbm_stream_training(spark, str(tmp_path), str(tmp_path / "work"))
    assert rbm_training.load_state(spark, str(tmp_path / "work" / "state"), 42).updates == 3
    assert len(list((tmp_path / "work" / "state").glob("batch=*"))) == 1


def test_updates_in_turn_equal_single_updates():
    patterns = np.random.default_rng(3).integers(0, 65_536, 200)
    single, in_turn = (rbm.PersistentRbm.start(8, 16) for _ in range(2))
    for start in range(0, 200, 10):
        single.update(patterns[start : start + 10])
    in_turn.update_in_turn(patterns, 10)
    assert single.updates == in_turn.updates == 20 and (single.chains == in_turn.chains).all()
    for name in ("weights", "visible_bias", "hidden_bias"):
        assert np.allclose(getattr(single.model, name), getattr(in_turn.model, name), atol=1e-12)
