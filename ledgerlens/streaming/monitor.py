"""What the streaming fraud monitor does with each micro-batch of daily totals.

The stream keeps count, total and latest event time of every account-day in its
checkpointed aggregation state and hands over the account-days that a micro-batch
changed. From these the monitor writes, each as the batch's own partition:

* ``activity`` - the latest totals and flag of every changed account-day,
* ``detections`` - account-days that breach the limits and are not recorded by an
  earlier batch, with the totals and event time at which the breach was seen,
* ``outbox`` - an alert for each detection whose account had none in the cooldown.

Everything a batch consults comes from batches before it, so a replayed batch
writes the same rows again in place of its first ones.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import fraud
from ledgerlens.sources.schemas import ACTIVITY_SCHEMA, ALERT_SCHEMA, DETECTION_SCHEMA
from ledgerlens.sources.sinks import BATCH_COLUMN, read_batch, read_batches, write_batch_partition

LATEST_TIME = "latest_timestamp"
# A batch's own activity files also hold the time from which its detections are dated.
CHANGED_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField(LATEST_TIME, T.TimestampType())])


def monitor_tables(folder: str) -> dict[str, str]:
    return {"activity": f"{folder}/activity", "detections": f"{folder}/detections",
            "outbox": f"{folder}/outbox"}


def record_detections(flagged: DataFrame, path: str, batch_id: int, detected_at: Column) -> None:
    """Record the breaching account-days that no earlier batch has recorded.

    Of the recorded ones, only the dates that this batch touches are read.
    """
    breaching = flagged.where("is_fraud")
    first, last = breaching.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if first is None:
        return
    known = read_batches(flagged.sparkSession, path, DETECTION_SCHEMA).where(
        (F.col(BATCH_COLUMN) < batch_id) & F.col("transaction_date").between(first, last))
    found = breaching.select(*fraud.DAY_KEY, F.col("daily_transaction_count").alias("daily_count"),
                             F.col("daily_transaction_amount").alias("daily_amount"),
                             detected_at.alias("detected_at"))
    write_batch_partition(fraud.new_detections(found, known), path, batch_id)


def send_alerts(detections: DataFrame, path: str, batch_id: int, cooldown: timedelta,
                memory: timedelta) -> None:
    """Put the alerts for one batch's detections into the outbox.

    An account's last alert counts only if it is less than ``memory`` older than
    the batch's first detection, or later than it.
    """
    first = detections.agg(F.min("detected_at")).first()[0]
    if first is None:
        return
    sent = read_batches(detections.sparkSession, path, ALERT_SCHEMA).where(
        (F.col(BATCH_COLUMN) < batch_id) & (F.col("detected_at") > F.lit(first - memory)))
    last = sent.groupBy(F.col("sender_account_id").alias("account_id")).agg(
        F.max("detected_at").alias("last_notified_at"))
    write_batch_partition(fraud.cooldown_alerts(detections, min(cooldown, memory), last), path, batch_id)


def monitor_batch(totals: DataFrame, batch_id: int, folder: str, *, max_count: int, max_amount: Decimal,
                  cooldown: timedelta, memory: timedelta = fraud.ALERT_MEMORY,
                  processing_clock: bool = False, session: SparkSession | None = None) -> None:
    """Write one micro-batch's activity, detections and alerts; an empty one writes nothing.

    A detection is timed by the account-day's latest event, or with
    ``processing_clock`` by the time at which the batch is processed. Detections and
    alerts are worked out in ``session``: a stream with state runs its micro-batches in one
    without adaptive execution, which would write a small file per shuffle partition.
    """
    spark, tables = session or totals.sparkSession, monitor_tables(folder)
    # The totals come out of the stream's state, so they are computed once, by this write; the rest reads its files.
    flagged = fraud.flag_days(totals, max_count, max_amount).select(*CHANGED_SCHEMA.fieldNames())
    write_batch_partition(flagged, tables["activity"], batch_id)
    changed = read_batch(spark, tables["activity"], CHANGED_SCHEMA, batch_id)
    if changed is None:
        return
    record_detections(changed, tables["detections"], batch_id,
                      F.current_timestamp() if processing_clock else F.col(LATEST_TIME))
    recorded = read_batch(spark, tables["detections"], DETECTION_SCHEMA, batch_id)
    if recorded is not None:
        send_alerts(recorded, tables["outbox"], batch_id, cooldown, memory)
