"""One current row per contact, merged from weekly exports.

A contact (``_id``) can appear in several exports with new ``lead_id``s.
The current row is the one from the latest export (ties: larger lead_id).
The merge is an upsert into a stored state table:

* ``state``  - one row per ``_id``: the kept row, ``first_exported_at`` and
  ``n_exports``;
* ``ledger`` - the ``lead_id``s already merged.

Incoming rows already in the ledger are skipped, so applying an export again
changes nothing, and because every combination rule (latest, earliest,
count) is associative and commutative, exports may arrive in any order.
Each merge of new rows writes a new state version; nothing is rewritten in place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators.labels import engagement_label
from leadspark.sources.stored import read_if_stored

_CARRY = ["lead_id", "exported_at", "lastState", "status"]


def _collapse(rows: DataFrame) -> DataFrame:
    """Combine partial states per _id (map-side partial aggregation applies)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in _CARRY]),
                      F.struct("exported_at", "lead_id"))
    agg = rows.groupBy("_id").agg(
        latest.alias("_k"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.sum("n_exports").alias("n_exports"),
    )
    return agg.select("_id", "_k.lead_id", "_k.exported_at", "first_exported_at",
                      "n_exports", "_k.lastState", "_k.status")


def current_state(contacts: DataFrame) -> DataFrame:
    """The current-state table of a set of export rows."""
    rows = contacts.select("_id", *_CARRY,
                           F.col("exported_at").alias("first_exported_at"),
                           F.lit(1).cast("long").alias("n_exports"))
    return _collapse(rows)


def merge_export(spark: SparkSession, root: str, export: DataFrame) -> DataFrame:
    """Upsert ``export`` into the state stored under ``root``; return the new state.

    The state table is partitioned by ``version``; each merge appends the
    next version and the newest one is read back by partition pruning.
    Idempotent: rows whose lead_id is already in the ledger are ignored.
    """
    state_path = os.path.join(root, "state")
    ledger_path = os.path.join(root, "ledger")
    stored = read_if_stored(spark, state_path)
    if stored is not None:
        version = stored.agg(F.max("version")).first()[0]
        state = stored.where(F.col("version") == version).drop("version", "merge")
        saved = stored.select("merge").distinct()  # one id per merge
        ledger = spark.read.parquet(ledger_path).join(F.broadcast(saved), "merge", "left_semi")
        fresh = export.join(ledger.select("lead_id"), "lead_id", "left_anti")
        if fresh.isEmpty():
            return state
    else:
        version, state, fresh = 0, None, export
    nxt = version + 1
    merge = uuid.uuid4().hex
    # Ledger entries carry the id of their merge and count only once a state
    # with that id is saved.  The entries of a merge that failed half-way are
    # ignored for good, whichever export is merged next.
    (fresh.select("lead_id").withColumn("merge", F.lit(merge))
     .write.mode("append").parquet(ledger_path))
    incoming = fresh.select("_id", *_CARRY,
                            F.col("exported_at").alias("first_exported_at"),
                            F.lit(1).cast("long").alias("n_exports"))
    merged = incoming if state is None else incoming.unionByName(state)
    (_collapse(merged).withColumn("version", F.lit(nxt)).withColumn("merge", F.lit(merge))
     .write.mode("append").partitionBy("version").parquet(state_path))
    return spark.read.parquet(state_path).where(F.col("version") == nxt).drop("version", "merge")


LATEST_CONTACT_STATE_SQL = """
SELECT _id, lead_id, exported_at, first_exported_at, n_exports, lastState, status FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC, lead_id DESC) AS rn,
         min(exported_at) OVER (PARTITION BY _id) AS first_exported_at,
         count(*) OVER (PARTITION BY _id) AS n_exports
  FROM contacts)
WHERE rn = 1
"""


def state_history(contacts: DataFrame) -> DataFrame:
    """Per contact, its campaign state in each export, and when its outcome closed.

    A contact has one row per export, so its history stays short.
    """
    closed = F.when(engagement_label("lastState", "status").isNotNull(), F.col("exported_at"))
    rows = F.sort_array(F.collect_list(F.struct("exported_at", "lead_id", "lastState")))
    return contacts.groupBy("_id").agg(rows.alias("_rows"), F.min(closed).alias("closed_at")).select(
        "_id", F.col("_rows.exported_at").alias("exports"), F.col("_rows.lastState").alias("states"), "closed_at")


LEAD_STATE_HISTORY_SQL = """
SELECT _id, list(exported_at ORDER BY exported_at, lead_id) AS exports,
       list(lastState ORDER BY exported_at, lead_id) AS states,
       min(CASE WHEN lastState IN ('linkedinReplied', 'linkedinInterested') OR status = 'done' THEN exported_at END)
         AS closed_at
FROM contacts GROUP BY _id
"""
