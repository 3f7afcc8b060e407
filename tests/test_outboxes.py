"""Test command resends, receipt recovery and command outcomes on small handwritten logs. Keys are synthetic."""

from datetime import timedelta

from rainfare.fleet.commands import compute_reposition_outcomes
from rainfare.plans.outboxes import CommandOutbox, ReceiptRecovery
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    make_event,
    make_df,
    collect_rows,
)


def second(offset_seconds: float):
    return NOON + timedelta(seconds=offset_seconds)


def command(
    command_id: int, issued_at=NOON, vehicle_id: int = 1, target_zone_id: int | None = 7
) -> tuple:
    return (
        command_id,
        vehicle_id,
        "new_york",
        "reposition",
        target_zone_id,
        issued_at,
        issued_at + timedelta(minutes=2),
    )


def test_pending_commands_are_resent_with_exponential_backoff_without_duplicates(
    spark, tmp_path
):
    attempt_specs = [
        (2, -1, "timeout"),
        (2, 10, "timeout"),
        (2, 10, "delivered"),
        (2, 70, None),
        (3, 120, "Delivered"),
    ]
    attempts = [
        (n, command_id, None, None, second(offset), outcome)
        for n, (command_id, offset, outcome) in enumerate(attempt_specs)
    ]
    ack_specs = [(1, -1, 1), (1, 5, 9), (2, 70, 1), (3, 120, 1)]
    acks = [
        make_event(
            n,
            "command_ack",
            command_id=command_id,
            ingested_at=second(offset),
            vehicle_id=vehicle_id,
        )
        for n, (command_id, offset, vehicle_id) in enumerate(ack_specs)
    ]
    tables = zip(
        CommandOutbox.inputs,
        ([command(1), command(2), command(3)], attempts, acks),
        strict=True,
    )
    input_dfs = [make_df(spark, *table) for table in tables]

    *_, report_df = (
        CommandOutbox(spark, str(tmp_path)).run(*input_dfs) for _ in range(2)
    )

    assert collect_rows(
        report_df.sort("command_id").drop("command_id", "vehicle_id")
    ) == [
        ("expired", None, 0, 0, 0, 3, second(60), 3),
        ("acknowledged", second(70), 3, 2, 2, 2, second(40), 5),
        ("acknowledged", second(120), 1, 1, 1, 3, second(60), 4),
    ]
    resends_df = (
        CommandOutbox(spark, str(tmp_path)).resends.read().filter("command_id = 2")
    )
    assert_same_rows(
        resends_df,
        [(2, 1, "reposition", 7, second(120), second(offset)) for offset in (25, 40)],
    )


def test_receipt_retries_reuse_original_key_and_reruns_are_idempotent(spark, tmp_path):
    attempts_by_receipt = {
        1: [(0, "a", "delivered"), (1, "a", "delivered")],
        2: [(0, None, "delivered"), (0, None, "delivered"), (1, None, "delivered")],
        3: [(0, "b", "refused")],
        4: [(0, None, "timeout"), (1, "z", "timeout"), (1, "c", "Refused")],
        5: [],
        6: [(0, "d", "refused")],
        99: [(0, "e", "timeout")],
    }
    rows = [
        (receipt_id, key, second(offset), outcome)
        for receipt_id, attempts in attempts_by_receipt.items()
        for offset, key, outcome in attempts
    ]
    attempts_df = make_df(
        spark, "delivery_attempts", [(n, None, *row) for n, row in enumerate(rows)]
    )
    receipts = [
        (n, min(n, 5), 2 if n == 5 else 1, None, 5.0, NOON, None) for n in range(1, 7)
    ]
    recovery = ReceiptRecovery(spark, str(tmp_path))

    *_, report_df = (
        recovery.run(make_df(spark, "receipts", receipts), attempts_df)
        for _ in range(2)
    )

    assert collect_rows(
        report_df.sort("receipt_id"),
        "attempts",
        "copies_delivered",
        "status",
        "original_key",
    ) == [
        (2, 1, "delivered", "a"),
        (2, 2, "duplicated", None),
        (1, 0, "dead_letter", "b"),
        (3, 0, "retry", "z"),
        (0, 0, "retry", None),
        (1, 0, "superseded", "d"),
    ]
    assert_same_rows(
        recovery.tasks.read().select("receipt_id", "idempotency_key"),
        [(4, "z"), (5, "recovered-5")],
    )
    assert collect_rows(recovery.dead_letters.read(), "receipt_id") == [(3,)]


def test_pickup_is_attributed_to_latest_command_within_one_hour(spark):
    commands = [
        command(1),
        command(2),
        *(command(n, vehicle_id=n) for n in (3, 4, 5)),
        command(6, NOON, 6, None),
    ]
    trip_starts = [
        (1, 0, 8),
        (1, 1, 7),
        (3, 60, 7),
        (4, 60.001, 7),
        (5, 4, 7),
        (6, 1, 7),
    ]
    events = [
        make_event(n, "trip_started", minute, vehicle_id=vehicle_id, zone_id=zone_id)
        for n, (vehicle_id, minute, zone_id) in enumerate(trip_starts)
    ]
    events += [
        make_event(10 + n, "command_ack", minute, vehicle_id=n, command_id=n)
        for n, minute in [(3, 60), (4, 2), (5, 5)]
    ]
    hold_command = (7, 3, "new_york", "hold", None, after(30), after(40))

    actual_df = compute_reposition_outcomes(
        make_df(spark, "vehicle_commands", [*commands, hold_command]),
        make_df(spark, "fleet_events", events),
    )

    assert collect_rows(
        actual_df.sort("command_id"),
        "ack_status",
        "wait_seconds",
        "outcome",
        "followed_expired",
    ) == [
        ("never_acked", None, "no_pickup", False),
        ("never_acked", 0, "elsewhere", False),
        ("acked_after_expiry", 3600, "at_target", True),
        ("acked_in_time", None, "no_pickup", False),
        ("acked_after_expiry", 240, "at_target", False),
        ("never_acked", 60, "unknown_zone", False),
    ]
