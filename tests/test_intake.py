"""Tests for incremental, file-based feed ingestion. Payloads and the corrupt file are synthetic."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from floorcast.plans.intake import find_pending_fetches
from floorcast.plans.register import refresh_register
from floorcast.queries.inputs import RUN_DATE
from floorcast.sources.landing import AUCTION_PAYLOADS, Landing
from floorcast.storage.catalog import REGISTER, REJECTED_NOTICES, get_ledger_table
from floorcast.storage.warehouse import Warehouse
from tests import made_up
from tests.support import rows

MALFORMED_PAYLOAD = {"feed_year": 2025, "body": "{"}


def make_payload(
    payload_id: int, hour: int, code: str, month: int = 1, **overrides
) -> dict:
    notice = made_up.make_notice(code, date(2025, month, 3), **overrides)
    fetch_metadata = {
        "payload_id": payload_id,
        "fetched_at": made_up.hours_after_base(hour),
    }
    return made_up.make_feed_payload(notice, **fetch_metadata)


@pytest.fixture
def inbox(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "inbox"))


@pytest.fixture
def land(inbox):
    def write_payloads(name: str, *payloads: dict) -> Path:
        path = Path(inbox.path(AUCTION_PAYLOADS)) / f"{name}.parquet"
        made_up.write_file(path, AUCTION_PAYLOADS, list(payloads))
        return path

    return write_payloads


def corrupt_file(path: Path) -> None:
    """Zero out a file, preserving its size and mtime so that only a read detects the corruption."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def taken(landing: Landing, warehouse: Warehouse) -> list[int] | None:
    with warehouse.transaction() as transaction:
        if pending := find_pending_fetches(landing, transaction, AUCTION_PAYLOADS):
            pending.record(transaction, RUN_DATE)
            return [payload_id for (payload_id,) in rows(pending.fetches, "payload_id")]
    return None


def refresh_and_read(landing: Landing, warehouse: Warehouse) -> list[list[tuple]]:
    with warehouse.transaction() as transaction:
        transaction.create(REGISTER)
        refresh_register(landing, transaction, RUN_DATE)
    return [rows(warehouse.read(table)) for table in (REGISTER, REJECTED_NOTICES)]


def test_incremental_run_scans_only_new_files_and_matches_full_refresh(
    spark, tmp_path, inbox, land, warehouse
):
    payloads = [
        make_payload(10, 0, "a", 1),
        make_payload(20, 0, "b", 2),
        make_payload(30, 0, "c", 3),
    ]
    first_day_path = land("monday", *payloads, {**MALFORMED_PAYLOAD, "payload_id": 31})
    refresh_and_read(inbox, warehouse)
    land(
        "tuesday",
        make_payload(40, 24, "b", 2, cancelled="Y"),
        {**MALFORMED_PAYLOAD, "payload_id": 41},
    )
    late_payloads = [
        make_payload(5, -900, "late", 4),
        make_payload(15, -1, "a", floor_price=1),
    ]
    os.utime(land("2020/it's 5% [late]", *late_payloads), (0, 0))
    full_refresh = refresh_and_read(inbox, Warehouse(spark, str(tmp_path / "fresh")))

    corrupt_file(first_day_path)
    assert refresh_and_read(inbox, warehouse) == full_refresh
    register, rejects = full_refresh
    assert [row[0] for row in register] == ["a", "c", "late"]
    assert [row[0] for row in rejects] == [31, 41]
    assert rows(warehouse.read(get_ledger_table(AUCTION_PAYLOADS)), "fetch_count") == [
        (2,),
        (2,),
        (4,),
    ]


def test_rewritten_or_copied_file_creates_no_duplicates(inbox, land, warehouse):
    payloads = [make_payload(1, 0, "a"), {**MALFORMED_PAYLOAD, "payload_id": 2}]
    land("feed", *payloads)
    _, rejects_before = refresh_and_read(inbox, warehouse)
    land("feed", *payloads, make_payload(3, 1, "b"))
    land("copy", payloads[0])
    register, rejects_after = refresh_and_read(inbox, warehouse)
    assert [row[0] for row in register] == [
        "a",
        "b",
    ] and rejects_after == rejects_before


def test_file_with_rows_after_cutoff_is_resumed_on_later_runs(inbox, land, warehouse):
    land(
        "week",
        make_payload(1, 0, "a"),
        make_payload(2, 11, "a"),
        make_payload(3, 60, "a"),
        make_payload(4, 99, "a"),
    )
    land("empty")
    snapshots = [
        inbox.at_end_of(made_up.BASE_TIME.date() + timedelta(offset))
        for offset in (0, 0, 2, 3)
    ]
    ingested_ids = [taken(landing, warehouse) for landing in (*snapshots, inbox, inbox)]
    assert ingested_ids == [[1, 2], None, None, [3], [4], None]


def test_files_stay_pending_after_failed_run(inbox, land, warehouse):
    land("monday", make_payload(1, 0, "a"))
    taken(inbox, warehouse)
    land("tuesday", make_payload(2, 24, "a"))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        find_pending_fetches(inbox, transaction, AUCTION_PAYLOADS).record(
            transaction, RUN_DATE
        )
        raise ZeroDivisionError
    assert taken(inbox, warehouse) == [2]
