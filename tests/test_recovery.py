"""Jobs that run again after a stop, and values at the edge of what they accept."""

import os

import pytest
from pyspark.sql import functions as F

from billweave.functions.numbers import to_amount, to_integer
from billweave.operators.graph import key_components
from billweave.plans import maintenance
from billweave.session import new_run_dir


def test_a_line_break_after_digits_is_not_a_number(spark):
    rows = spark.createDataFrame([("123",), ("123\r",), ("123\n",)], "t string").select(
        to_integer(F.col("t")).alias("i"), to_amount(F.col("t")).alias("a")).collect()
    assert [(r.i, r.a is None) for r in rows] == [(123, False), (None, True), (None, True)]


def test_a_batch_is_corrected_once_whatever_it_is_combined_with(spark, sf0001):
    root = new_run_dir(spark, "units")
    maintenance.correct_batch_units(spark, sf0001, [-9, -10], root=root)
    with pytest.raises(RuntimeError, match="batch -9"):
        maintenance.correct_batch_units(spark, sf0001, [-9], root=root)


def test_a_stopped_commit_does_not_block_later_ones(spark, sf0001):
    root = new_run_dir(spark, "stopped")
    first = maintenance.open_targets(spark, sf0001, "stopped", root)
    first.commit("before the stop")
    # made up for the test: what a run leaves that stops while it publishes
    os.makedirs(f"{first._manifest_path.removeprefix('file:')}/version={first.version + 1}/_temporary")
    again = maintenance.open_targets(spark, sf0001, "stopped", root)
    again.commit("after the stop")
    assert {"before the stop", "after the stop"} <= set(maintenance.open_targets(spark, sf0001, "stopped", root).notes())


def test_a_long_chain_in_a_bad_order_is_one_cluster(spark):
    ids = [i // 2 if i % 2 else 299 - i // 2 for i in range(300)]
    edges = [(row, f"k{k}") for at, row in enumerate(ids) for k in (at, at + 1)]
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    got = key_components(spark.createDataFrame(edges, "id long, key string"), rows).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 300)}
