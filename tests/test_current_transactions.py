"""The table of current transactions is the same however its topic is split, stopped or replayed."""

import datetime as dt
import json
import random
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.sources.schemas import TOPIC_SCHEMA
from ledgerlens.sources.topic import read_topic_stream
from ledgerlens.streaming import current

START = dt.datetime(2025, 1, 1)


def resent_feed():
    """Invented records: ids come several times, corrected, out of order, and some unreadable."""
    rnd = random.Random(11)
    records = []
    for i in range(300):
        body = {"transaction_id": rnd.choice(["", *(f"t{k}" for k in range(40))]), "amount": rnd.randrange(1, 9000) / 100,
                "timestamp": (START + dt.timedelta(hours=rnd.randrange(99))).isoformat(),
                "sender_account_id": rnd.choice("ABC"), "location": rnd.choice([None, "Oslo"])}
        value = b"{" if i % 29 == 0 else json.dumps(body).encode()
        # Append times tie within and across partitions.
        records.append((i % 3, i // 3, START + dt.timedelta(minutes=rnd.randrange(60)), value))
    return records


def expected_rows(records):
    found = {}
    for partition, offset, at, value in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        try:
            body = json.loads(value)
        except ValueError:
            continue
        _, count, first = found.get(body["transaction_id"], (None, 0, at))
        found[body["transaction_id"]] = (body, at), count + 1, first
    return {key: (dt.datetime.fromisoformat(body["timestamp"]), body["sender_account_id"],
                  Decimal(str(body["amount"])).quantize(Decimal("0.01")), body["location"], count, first, last)
            for key, ((body, last), count, first) in found.items()}


def current_rows(spark, path):
    return {r.transaction_id: (r.timestamp, r.sender_account_id, r.amount, r.location, r.deliveries,
                               r.first_delivered_at, r.last_delivered_at)
            for r in current.read_current(spark, path).collect()}


def deliver(spark, topic, records):
    spark.createDataFrame(records, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


@pytest.mark.parametrize("pieces, stops", [(1, False), (4, False), (4, True)])
def test_splits_and_stops_give_one_table(spark, pieces, stops):
    base, records = tempfile.mkdtemp(prefix="ledgerlens-current-"), resent_feed()

    def run():
        raw = read_topic_stream(spark, folder=f"{base}/topic")
        current.keep_current(raw, f"{base}/table", f"{base}/checkpoint").awaitTermination()

    for i in range(pieces):
        deliver(spark, f"{base}/topic", records[i::pieces])
        if stops:
            run()
            assert current.compact_current(spark, f"{base}/table")  # a merge between two runs changes nothing either
            assert not current.compact_current(spark, f"{base}/table")
    run()
    assert current_rows(spark, f"{base}/table") == expected_rows(records)
    assert current.read_current(spark, f"{base}/table").count() == len(expected_rows(records))


def test_a_replayed_batch_counts_once(spark):
    path, records = tempfile.mkdtemp(prefix="ledgerlens-replay-"), resent_feed()
    for batch_id, part in [(0, records[:100]), (1, records[100:]), (1, records[100:])]:
        versions = current.delivered_versions(spark.createDataFrame(part, TOPIC_SCHEMA))
        current.write_batch_partition(current.latest_versions(versions), path, batch_id)
        if batch_id:  # the second time, the batch is already merged
            current.compact_current(spark, path)
    assert current_rows(spark, path) == expected_rows(records)
