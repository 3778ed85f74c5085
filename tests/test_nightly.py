"""Nightly runs over a growing topic end where one run over the whole topic would."""

import tempfile

from ledgerlens.plans import inputs
from ledgerlens.sources.schemas import TOPIC_SCHEMA
from ledgerlens.streaming import jobs
from support import data_dir


def test_nights_add_up_and_an_empty_delivery_changes_nothing(spark):
    root = data_dir("sf0.001")
    records = inputs.messages(spark, root)

    def night(base, delivered):
        delivered.coalesce(1).write.mode("append").parquet(f"{base}/txn_messages.parquet")
        tables = jobs.run_nightly(spark, jobs.topic_stream(spark, base), inputs.accounts(spark, root),
                                  inputs.customers(spark, root), f"{base}/run")
        return {r.table_name: (r.row_count, r.total_amount) for r in tables.collect()}

    nightly, at_once = (tempfile.mkdtemp(prefix="ledgerlens-nightly-") for _ in range(2))
    first = night(nightly, records.where("kafka_ts < '2024-12-16'"))
    second = night(nightly, records.where("kafka_ts >= '2024-12-16'"))
    assert len(first) == 12 and 0 < first["transactions"][0] < second["transactions"][0]
    assert night(nightly, spark.createDataFrame([], TOPIC_SCHEMA)) == second
    assert night(at_once, records) == second
