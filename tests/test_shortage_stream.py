"""The shortage stream scans each micro-batch no more often than necessary, regardless of its contents."""

from collections import Counter
from dataclasses import replace

import pytest

from stockhouse.operators.timeline import MIN_SLICE_ROWS, Timeline
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming.stock_alerts import ShortageMonitor, find_shortage_transitions
from tests.support import day, make_df, collect_multiset

CDC_TABLE = "brz_inventory_cdc"


@pytest.fixture(scope="module")
def sampling_spark(spark):
    """Return a session that samples for skewed keys in inputs as small as a few hundred rows."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, 100)
    return session


@pytest.mark.parametrize(("pairs", "passes"), [(500, 2), (1, 3)])
def test_batch_is_counted_and_sampled_in_one_pass(sampling_spark, pairs, passes):
    changes = [
        (n, str(n // 2 % pairs), "W", 5 if n % 2 else 50, day(1)) for n in range(1000)
    ]
    cdc_df = make_df(sampling_spark, CDC_TABLE, changes)
    rows_read = sampling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert len(
        find_shortage_transitions(
            cdc_df.mapInArrow(count_rows, cdc_df.schema)
        ).collect()
    ) == len(changes)
    assert rows_read.value == passes * len(changes)


def test_read_once_preserves_slice_granularity(sampling_spark):
    skewed_df = sampling_spark.range(90_000).selectExpr(
        "id", "if(id < 60000, -1, id) AS key"
    )
    one_pass, two_pass = (
        Timeline.fit(skewed_df, ["key"], ["id"], read_once=read_once)
        for read_once in (True, False)
    )
    assert one_pass.cuts.count() == 1
    assert one_pass.most_cuts == pytest.approx(two_pass.most_cuts, abs=2)


def test_alerts_in_edge_case_batches_are_numbered_without_rereading_requests(
    spark, tmp_path
):
    class MonitorWithoutRequests(ShortageMonitor):
        def commit(self, increment, responses, batch_id):
            super().commit(replace(increment, requests=None), responses, batch_id)

    duplicates = [(6, "P", "W", 3, day(4))] * 2
    batches = [
        [
            (1, "P", "W", 5, None),
            (2, None, "W", 5, day(1)),
            (3, "P", "W", None, day(1)),
        ],
        [],
        [
            (4, "P", "W", -4, day(2)),
            (5, "P", "W", 20, day(3)),
            *duplicates,
            (7, "Q", "W", 9, day(4)),
        ],
    ]
    monitor = MonitorWithoutRequests(warehouse := Warehouse(spark, str(tmp_path)))
    for batch_id, changes in enumerate(batches):
        monitor.check(make_df(spark, CDC_TABLE, changes), str(batch_id))
    assert collect_multiset(
        warehouse.read("shortage_alerts"), "cdc_id", "alert_no"
    ) == Counter([(1, 1), (6, 2), (7, 1)])
