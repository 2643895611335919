"""The current-state upsert: idempotent, and independent of export order."""

import tempfile

from pyspark.sql import functions as F

from leadspark.operators.contact_state import current_state, merge_export
from leadspark.sources.contacts import read_contacts


def test_merge_is_idempotent_and_order_free(spark, odd):
    raw = read_contacts(spark, odd)
    weeks = [r[0] for r in raw.select(F.to_date("exported_at")).distinct().orderBy(1).collect()]
    early = raw.where(F.to_date("exported_at") <= weeks[len(weeks) // 2])
    late = raw.where(F.to_date("exported_at") > weeks[len(weeks) // 2])
    a = tempfile.mkdtemp(prefix="state-a-")
    merge_export(spark, a, early)
    merge_export(spark, a, late)
    state_a = merge_export(spark, a, late)  # applied again: no change
    assert spark.read.parquet(f"{a}/state").select("version").distinct().count() == 2
    b = tempfile.mkdtemp(prefix="state-b-")
    merge_export(spark, b, late)
    state_b = merge_export(spark, b, early)
    expect = current_state(raw)
    for got in (state_a, state_b):
        assert got.count() == expect.count()
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
