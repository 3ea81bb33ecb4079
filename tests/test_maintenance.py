"""Changes to target tables: the one-off unit correction and batch purges."""

import tempfile

import pytest
from pyspark.sql import functions as F

from billweave.plans import maintenance


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/targets"


def test_unit_correction_runs_once(spark, sf001):
    targets = maintenance.open_targets(spark, sf001, "unit_fix", _root())
    before = {r.id: r.units for r in targets.read("bill_line").collect()}
    maintenance.correct_units(targets)
    targets.commit()
    after = {r.id: r.units for r in targets.read("bill_line").collect()}
    bills = {r.id: r.batch_id for r in targets.read("bill").collect()}
    lines = {r.id: r.bill_id for r in targets.read("bill_line").collect()}
    for line_id, units in before.items():
        hit = bills.get(lines[line_id]) in (-9, -10)
        assert after[line_id] == ((units / 100).quantize(units) if hit and units is not None else units)
    with pytest.raises(RuntimeError):
        maintenance.correct_units(targets)


def test_purge_removes_the_batch_from_every_table(spark, sf001):
    root = _root()
    targets = maintenance.open_targets(spark, sf001, "purge", root)
    counts = {n: targets.read(n).count() for n in maintenance.TARGETS}
    removed = {r.target: r.rows for r in maintenance.purge_import_batch(spark, sf001, root=root).collect()}
    after = maintenance.open_targets(spark, sf001, "purge", root)
    for name in maintenance.TARGETS:
        assert after.read(name).count() == counts[name] - removed[name], name
    assert after.read("bill").where(F.col("batch_id") == -7).count() == 0
    assert after.read("import_batch").where(F.col("id") == -7).count() == 0
    assert removed["bill"] > 0


def test_batch_registers_once(spark, sf001):
    targets = maintenance.open_targets(spark, sf001, "register", _root())
    batch = dict(maintenance.IMPORT_BATCH, id=-99)
    assert maintenance.register_batch(targets, batch).count() == 1
    targets.commit()
    assert maintenance.register_batch(targets, batch).count() == 0
    assert targets.read("import_batch").where(F.col("id") == -99).count() == 1
