"""Writes that compute their input once, and merges that fail half-way."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leadspark.operators.contact_state import current_state, merge_export
from leadspark.sources.contacts import read_contacts, write_checked
from leadspark.sources.stored import read_if_stored


def test_checked_write_computes_its_input_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            calls.add(len(batch))
            yield batch

    rows = spark.range(20).mapInPandas(count, "id long")
    assert write_checked(rows, str(tmp_path / "rows")).count() == 20
    assert calls.value == 20


def test_failed_merge_loses_no_contact(spark, odd, tmp_path, monkeypatch):
    raw = read_contacts(spark, odd)
    half = F.xxhash64("lead_id") % 2 == 0
    root, write = str(tmp_path / "state"), DataFrameWriter.parquet

    def fail_on_state(writer, path, *args, **kwargs):
        if path.endswith("/state"):
            raise OSError("made up for the test: the disk is full")
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_state)
    with pytest.raises(OSError):
        merge_export(spark, root, raw.where(half))
    monkeypatch.undo()
    merge_export(spark, root, raw.where(~half))
    found = merge_export(spark, root, raw.where(half))
    want = current_state(raw)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    with pytest.raises(Exception):
        read_if_stored(spark, str(tmp_path / "bad"))


def test_jobs_extend_their_own_tables(spark, small):
    from leadspark.plans import contacts, logs
    for job in (logs.archive_prediction_log, logs.archive_request_log, contacts.latest_contact_state):
        first = job(spark, small)
        before = first.collect()
        again = job(spark, small)
        assert sorted(map(str, again.collect())) == sorted(map(str, before)) and before
