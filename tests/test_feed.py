"""Publishing the ledger as messages and reading them back with the ingest rules."""

import json
import os
import tempfile

from support import assert_same_rows, data_dir

from ledgerlens.operators.feed import feed_health
from ledgerlens.plans import messages as jobs
from ledgerlens.sources import messages as codec


def test_published_feed_reads_back_as_the_round_trip(spark):
    root = data_dir("sf0.001")
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-feed-"), "topic")
    published = jobs.publish_transaction_feed(spark, root, folder=folder)
    ledger_rows = spark.read.parquet(os.path.join(root, "bank_transactions.parquet")).count()
    assert published.count() == ledger_rows
    first = json.loads(published.first().value)
    assert len(first) == 13
    back = codec.valid_transactions(codec.decode_messages(published))
    expected = jobs.message_round_trip(spark, root)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in expected.collect()])


def test_gaps_between_blocks_of_offsets_are_found(spark):
    at = "timestamp '2025-01-01 10:00:00'"
    raw = spark.sql(f"""select cast(p as int) kafka_partition, o kafka_offset, {at} + make_interval(0, 0, 0, 0, o) kafka_ts,
                        cast('{{}}' as binary) value from values (0, 3L), (0, 4L), (0, 9L), (0, 30L), (1, 5L) t(p, o)""")
    counts = {}
    for offsets in (1, 4, 1000):
        rows = feed_health(raw, offsets).collect()
        counts[offsets] = {(r.kafka_partition, r.hour.day, r.hour.hour): (r.lost, r.rejected, r.repeated) for r in rows}
    assert counts[1] == counts[4] == counts[1000]
    assert counts[4] == {(0, 1, 13): (0, 1, 0), (0, 1, 14): (0, 1, 1), (0, 1, 19): (4, 1, 1), (0, 2, 16): (20, 1, 1),
                         (1, 1, 15): (0, 1, 1)}
