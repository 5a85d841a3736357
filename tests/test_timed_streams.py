"""Tests for streams with bounded state: output content and timing, state eviction and restart recovery."""

import json
from datetime import timedelta
from functools import partial
from itertools import pairwise
from operator import attrgetter, itemgetter

import pytest

from tests.brute_force import warehouse
from tests.brute_force.formats import group_by_key, sha
from tests.builders import at, make_fhir_item, make_maf_item, patient, sidecar, task
from tests.support import (
    assert_same_rows,
    append_landing_file,
    collect_tuples,
    read_output_table,
)
from variantlake.sources.outputs import Outputs
from variantlake.streaming import expiry_sql, state
from variantlake.streaming.claims import task_claim_stream
from variantlake.streaming.lost_tasks import lost_task_stream
from variantlake.streaming.pairing import sidecar_pairing_stream
from variantlake.streaming.resend import resend_alert_stream

HOUR, MICROSECOND = 3600, 1e-6


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to a landing table and run a job on the available input."""

    def run(job, table, *rows):
        append_landing_file(tmp_path, table, rows)
        return collect_tuples(job(spark, str(tmp_path), tmp_path))

    return run


@pytest.fixture
def in_thirds(spark, tmp_path, feed, stop_at):
    """Process a table in three time-ordered batches, interrupting the job during the second."""

    def run(job, rows, table, time_column, stopped_table):
        rows, batch_size = (
            sorted(map(vars, rows), key=itemgetter(time_column)),
            len(rows) // 3,
        )
        feed(job, table, *rows[:batch_size])
        stop_at(
            stopped_table, partial(feed, job, table, *rows[batch_size : 2 * batch_size])
        )
        return feed(job, table, *rows[2 * batch_size :])

    return run


def remembered(spark, folder, stream_name):
    return max(
        read_output_table(spark, folder, f"monitor/{stream_name}_state")
    ).remembered


def assert_claimed_once(spark, folder, tables, report):
    polls_by_task = group_by_key(
        (
            delivery
            for delivery in warehouse.deliveries(tables)
            if not delivery.is_expired
        ),
        attrgetter("task_id"),
    )
    source_rows = {
        row.delivery_id: tuple(vars(row).values()) for row in tables.broker_tasks
    }
    queued_rows = (
        collect_tuples(Outputs(spark, folder).table("warehouse/work_queue").read())
        if polls_by_task
        else []
    )
    assert all(row == source_rows[row[0]] for row in queued_rows)
    claims_by_task = group_by_key(queued_rows, itemgetter(1))
    expected = []
    assert claims_by_task.keys() == polls_by_task.keys()
    for task_id, polls in polls_by_task.items():
        claims = sorted(claims_by_task[task_id])
        assert {row[0] for row in claims} <= {poll.delivery_id for poll in polls}
        assert all(
            b - a > timedelta(seconds=60)
            for a, b in pairwise(sorted(row[4] for row in claims))
        )
        time_range = polls[0].received_at, polls[-1].received_at
        expected.append(
            (
                task_id,
                len(polls),
                *time_range,
                len(claims),
                claims[0][0],
                sha(claims[0][-1].encode()),
            )
        )
    assert_same_rows(report, expected)


def test_each_task_is_claimed_once(spark, tables, tmp_path):
    assert_claimed_once(
        spark,
        tmp_path,
        tables,
        collect_tuples(task_claim_stream(spark, tables.folder, tmp_path)),
    )


def test_claims_across_batches_and_restart(spark, sample, tmp_path, in_thirds):
    report = in_thirds(
        task_claim_stream,
        sample.broker_tasks,
        "broker_tasks",
        "received_at",
        "monitor/polls",
    )
    assert_claimed_once(spark, tmp_path, sample, report)


def test_claims_are_deduplicated_until_state_expires_without_dropping_late_tasks(
    spark, tmp_path, feed
):
    def process_polls(*polls):
        rows = [
            task(delivery_id, [], seconds, task_id=task_id)
            for delivery_id, task_id, seconds in polls
        ]
        return {
            row[0]: row[4] for row in feed(task_claim_stream, "broker_tasks", *rows)
        }

    assert process_polls(
        (1, "a", 0), *((delivery_id, "hot", 60) for delivery_id in range(100, 30_000))
    ) == {"a": 1, "hot": 1}
    assert process_polls((2, "a", 60), (3, "b", 1000), (3, "b", 1000)) == {
        "a": 1,
        "hot": 1,
        "b": 1,
    }
    assert remembered(spark, tmp_path, "claims") == 1
    assert process_polls((4, "a", 1001), (5, "late", 5), (6, "late", 6)) == {
        "a": 2,
        "hot": 1,
        "b": 1,
        "late": 1,
    }


def test_claim_stream_polls_until_interrupted(spark, tmp_path, monkeypatch):
    batches = iter([[task(2, [], 1, task_id="task-1"), task(3, [], 2)]])
    monkeypatch.setattr(
        state,
        "sleep",
        lambda _: append_landing_file(tmp_path, "broker_tasks", next(batches)),
    )
    append_landing_file(tmp_path, "broker_tasks", [task(1, [])])
    with pytest.raises(StopIteration):
        task_claim_stream(spark, str(tmp_path), tmp_path, poll_seconds=1)
    assert sorted(
        row.delivery_id
        for row in read_output_table(spark, tmp_path, "warehouse/work_queue")
    ) == [1, 3]


def test_pairing_across_batches_and_restart(sample, in_thirds):
    report = in_thirds(
        sidecar_pairing_stream,
        sample.raw_objects,
        "raw_objects",
        "stored_at",
        "monitor/pairings",
    )
    assert_same_rows(report, warehouse.sidecar_pairing_stream(sample))


def test_pairing_matches_in_either_order_and_emits_unmatched_objects_on_timeout(
    spark, tmp_path, feed
):
    def process_objects(*objects):
        rows = [
            (key, at(seconds), json.dumps(sidecar("any")).encode())
            for key, seconds in objects
        ]
        reported = {
            row[0]: row[2:4]
            for row in feed(sidecar_pairing_stream, "raw_objects", *rows)
        }
        return reported, sorted(
            row.object_key
            for row in read_output_table(spark, tmp_path, "monitor/pairings")
        )

    reported, finalized = process_objects(
        ("a/x.maf", 0), ("meta/y.json", 0), ("a/z.maf", 0), ("a/tick.maf", HOUR)
    )
    assert (reported["a/x.maf"], reported["meta/y.json"], finalized) == (
        ("no_sidecar", None),
        ("no_file", None),
        [],
    )

    second_batch = [
        ("meta/x.json", HOUR),
        ("a/y.maf", HOUR),
        ("b/y.maf.zst", HOUR),
        ("meta/z.json", HOUR + MICROSECOND),
    ]
    reported, finalized = process_objects(*second_batch, ("a/last.maf", 3 * HOUR))
    unmatched = dict.fromkeys(
        ["a/z.maf", "a/tick.maf", "a/last.maf"], ("no_sidecar", None)
    )
    lags = {"a/x.maf": HOUR, "a/y.maf": -HOUR, "b/y.maf.zst": -HOUR}
    pairs = {key: ("paired", lag * 10**6) for key, lag in lags.items()}
    assert reported == unmatched | pairs | {"meta/z.json": ("no_file", None)}
    assert (
        finalized == sorted(reported.keys() - {"a/last.maf"})
        and remembered(spark, tmp_path, "pairing") == 1
    )

    reported, _ = process_objects(
        ("a/late.maf", 1), ("meta/late.json", 2), ("meta/last.json", 3)
    )
    late_results = [reported[key] for key in ("a/late.maf", "meta/last.json")]
    assert late_results == [("paired", 10**6), ("no_file", None)]


def test_alerts_across_batches_and_restart(sample, in_thirds):
    report = in_thirds(
        resend_alert_stream,
        sample.broker_tasks,
        "broker_tasks",
        "received_at",
        "monitor/resend_alerts",
    )
    assert_same_rows(report, warehouse.resend_alert_stream(sample))


def test_alert_is_emitted_on_timeout_unless_cancelled_by_on_time_delivery(
    spark, tmp_path, feed
):
    def process_deliveries(*rows):
        reported = feed(resend_alert_stream, "broker_tasks", *rows)
        finalized = read_output_table(spark, tmp_path, "monitor/resend_alerts")
        return [
            sorted((row[1], row[4]) for row in alerts)
            for alerts in (reported, finalized)
        ]

    x, y, z = (make_maf_item(b"", maf_id=maf_id) for maf_id in "xyz")
    first_batch = [
        task(1, [x, x, y, z, make_fhir_item(patient("r", "P", "P"))], 0, delay=61),
        task(2, [], HOUR),
    ]
    assert process_deliveries(*first_batch) == [
        [("P", 1), ("a/x", 1), ("a/y", 1), ("a/z", 1)],
        [],
    ]

    second_batch = [
        task(3, [x], HOUR),
        task(4, [y], HOUR, delay=61),
        task(5, [z], HOUR + MICROSECOND),
    ]
    due_alerts = [("P", 1), ("a/y", 2), ("a/z", 1)]
    assert (
        process_deliveries(*second_batch, task(6, [y], 3 * HOUR))
        == [due_alerts, due_alerts]
        and remembered(spark, tmp_path, "resend") == 1
    )
    assert process_deliveries(task(7, [z], 5, delay=61)) == [
        [*due_alerts, ("a/z", 1)],
        due_alerts,
    ]


def test_lost_tasks_across_batches_and_restart(sample, in_thirds):
    report = in_thirds(
        lost_task_stream,
        sample.broker_tasks,
        "broker_tasks",
        "received_at",
        "monitor/lost_tasks",
    )
    assert_same_rows(report, collect_tuples(sample.sql(expiry_sql.LOST_TASKS)))


def test_timers_emit_lost_task_once_then_evict_its_state(spark, tmp_path, feed):
    def process_polls(*polls):
        rows = [
            task(received_at, [], received_at, received_at - sent_at, task_id)
            for task_id, sent_at, received_at in polls
        ]
        reported = feed(lost_task_stream, "broker_tasks", *rows)
        return [
            sorted(row[0] for row in lost_tasks)
            for lost_tasks in (
                reported,
                read_output_table(spark, tmp_path, "monitor/lost_tasks"),
            )
        ]

    assert process_polls(("fine", 0, 1), ("a b", 0, 70), ("overtaken", 0, 71)) == [
        ["a b", "overtaken"],
        [],
    ]
    assert process_polls(("overtaken", 0, 60), ("fine", 0, 500)) == [["a b"], ["a b"]]
    assert process_polls(("a b", 0, 900), ("next", 999_999, 999_999)) == [
        ["a b"],
        ["a b"],
    ]
    assert remembered(spark, tmp_path, "lost_tasks") == 1
