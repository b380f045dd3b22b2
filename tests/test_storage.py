import math
import re
from datetime import date
from pathlib import Path

import pytest

from floorcast.operators.frames import create_small_dataframe
from floorcast.storage.csv_snapshot import read_snapshot, write_snapshot
from floorcast.storage.table import Table
from floorcast.storage.warehouse import (
    ConflictError,
    MissingTableError,
    Warehouse,
    get_partition_period,
)
from tests.support import rows

COLUMNS = {"code": "string", "day": "date", "price": "double"}
QUOTES_TABLE = Table(
    "quotes", COLUMNS, key=("code", "day"), required=("code",), dated_by="day"
)
UNPARTITIONED_TABLE = Table("plain", COLUMNS, key=("code",))
JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)


@pytest.fixture
def quotes(spark):
    return lambda *values: create_small_dataframe(spark, values, QUOTES_TABLE.schema)


def test_write_conforms_to_declared_schema(spark, warehouse):
    source_df = create_small_dataframe(
        spark, [(3, "x", "007")], "price int, extra string, code string"
    )
    warehouse.replace({QUOTES_TABLE: source_df})
    assert warehouse.read(QUOTES_TABLE).dtypes == list(COLUMNS.items())
    assert rows(warehouse.read(QUOTES_TABLE)) == [("007", None, 3.0)]


def test_null_in_required_column_aborts_transaction(warehouse, quotes):
    with pytest.raises(Exception, match="quotes.code must not be null"):
        warehouse.replace(
            {
                UNPARTITIONED_TABLE: quotes(("a", MARCH, 1.0)),
                QUOTES_TABLE: quotes((None, MARCH, 1.0)),
            }
        )
    with pytest.raises(MissingTableError):
        warehouse.read(UNPARTITIONED_TABLE)


@pytest.mark.parametrize(
    "table", [QUOTES_TABLE, UNPARTITIONED_TABLE], ids=["partitioned", "plain"]
)
def test_append_keeps_duplicates_and_empty_replace_truncates_table(
    warehouse, quotes, table
):
    row = ("a", JANUARY, 1.0)
    for _ in range(2):
        with warehouse.transaction() as transaction:
            transaction.append(table, quotes(row))
    previous_snapshot = warehouse.snapshot()
    warehouse.replace({table: quotes()})
    assert rows(warehouse.read(table)) == []
    assert rows(previous_snapshot.read(table)) == [row, row]


def test_single_key_upsert_rewrites_one_bucket_and_is_idempotent(
    spark, tmp_path, quotes
):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_rows = [
        (str(code), day, 1.0) for code in range(80) for day in (JANUARY, MARCH)
    ]
    warehouse.replace({QUOTES_TABLE: quotes(*initial_rows)})
    expected = [
        (*row[:2], None) if row[:2] == ("7", MARCH) else row
        for row in sorted(initial_rows)
    ]
    reopened = Warehouse(spark, warehouse.root, partition_unit="year", key_buckets=3)
    for _ in range(2):
        before = warehouse.snapshot()
        with reopened.transaction() as transaction:
            (bucket,) = transaction.upsert(QUOTES_TABLE, quotes(("7", MARCH, None)))
            assert transaction.upsert(QUOTES_TABLE, quotes()) == set()
            assert warehouse.snapshot().version == before.version
        old_dirs, new_dirs = before.folders(QUOTES_TABLE), warehouse.snapshot().folders(
            QUOTES_TABLE
        )
        assert len(new_dirs) == 16 and [
            name for name in new_dirs if new_dirs[name] != old_dirs[name]
        ] == [bucket]
        assert rows(warehouse.read(QUOTES_TABLE)) == expected
    assert get_partition_period(bucket) == "2024-03"
    assert (
        before.read(QUOTES_TABLE, {bucket}).count()
        < 20
        < before.read(QUOTES_TABLE, {"2024-03"}).count()
    )


def test_legacy_manifest_without_buckets_partitions_by_period_only(warehouse, quotes):
    manifest = {"partition_unit": "month", "tables": {}, "notes": {}}
    warehouse.files.write_json(warehouse.path("manifests/00000001.json"), manifest)
    with warehouse.transaction() as transaction:
        assert transaction.upsert(QUOTES_TABLE, quotes(("a", MARCH, 1.0))) == {
            "2024-03"
        }


def test_write_folder_is_unused_only_after_all_its_partitions_are_superseded(
    warehouse, quotes
):
    warehouse.replace(
        {
            QUOTES_TABLE: quotes(("a", JANUARY, 1.0), ("a", MARCH, 2.0)),
            UNPARTITIONED_TABLE: quotes(),
        }
    )
    (first_write_dir,) = Path(warehouse.path(QUOTES_TABLE.name)).iterdir()
    for day, expected_unused in ((MARCH, []), (JANUARY, [str(first_write_dir)])):
        with warehouse.transaction() as transaction:
            transaction.upsert(QUOTES_TABLE, quotes(("a", day, 3.0)))
        assert warehouse.unused_folders() == expected_unused


def test_replace_partitions_rejects_overwriting_unlisted_partition(warehouse, quotes):
    warehouse.replace({QUOTES_TABLE: quotes(("a", JANUARY, 1.0))})
    with pytest.raises(
        ValueError, match="2024-01"
    ), warehouse.transaction() as transaction:
        transaction.replace_partitions(
            QUOTES_TABLE, {"2024-03"}, quotes(("a", date(2024, 1, 9), 2.0))
        )


def test_concurrent_transactions_conflict_only_on_same_table(warehouse, quotes):
    with warehouse.transaction() as outer_transaction:
        outer_transaction.replace(QUOTES_TABLE, quotes(("a", MARCH, 1.0)))
        warehouse.replace({UNPARTITIONED_TABLE: quotes(("b", MARCH, 2.0))})
    with pytest.raises(ConflictError), warehouse.transaction() as outer_transaction:
        outer_transaction.replace(UNPARTITIONED_TABLE, quotes(("lost", MARCH, 3.0)))
        warehouse.replace({UNPARTITIONED_TABLE: quotes(("won", MARCH, 4.0))})
    assert rows(warehouse.read(QUOTES_TABLE), "code") == [("a",)]
    assert rows(warehouse.read(UNPARTITIONED_TABLE), "code") == [("won",)]


def test_resume_skips_completed_steps_unless_warehouse_version_changed(warehouse):
    calls = []

    def record_call(transaction):
        calls.append(len(calls) + 1)
        transaction.set_note("calls", len(calls))

    def run_job(last_step):
        with warehouse.transaction() as transaction:
            transaction.run_resumably("job", [record_call, last_step])

    with pytest.raises(ZeroDivisionError):
        run_job(lambda transaction: 1 / 0)
    assert warehouse.snapshot().note("calls") is None
    run_job(lambda transaction: None)
    assert (calls, warehouse.snapshot().note("calls")) == ([1], 1)
    run_job(lambda transaction: None)
    assert (calls, warehouse.snapshot().note("calls")) == ([1, 2], 2)


def test_sql_parameters_are_bound_as_literals(warehouse, quotes):
    warehouse.replace({QUOTES_TABLE: quotes(("a", JANUARY, 1.0), ("it's", MARCH, 2.0))})
    query = "SELECT price FROM quotes WHERE code = :code"
    assert rows(warehouse.snapshot().sql(query, code="it's")) == [(2.0,)]
    # The SQL injection payload is synthetic test data.
    assert rows(warehouse.snapshot().sql(query, code="x' OR '1' = '1")) == []


def test_sql_prunes_partitions_and_preserves_existing_temp_views(
    spark, warehouse, quotes, capsys
):
    for row in (("a", JANUARY, 1.0), ("b", MARCH, 2.0), ("c", None, 3.0)):
        with warehouse.transaction() as transaction:
            transaction.append(QUOTES_TABLE, quotes(row))
            transaction.append(UNPARTITIONED_TABLE, quotes(row))
    spark.range(7).createOrReplaceTempView("quotes")
    snapshot = warehouse.snapshot()
    march_df = snapshot.sql(
        "SELECT code FROM quotes WHERE day_month = :month", month="2024-03"
    )
    march_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*day_month#\d+ = 2024-03", capsys.readouterr().out
    )
    assert rows(march_df) == [("b",)]
    assert snapshot.sql("FROM quotes SELECT *").columns == [*COLUMNS, "day_month"]
    assert snapshot.sql("FROM quotes JOIN plain USING (code) SELECT *").count() == 3
    assert spark.table("quotes").count() == 7 and not spark.catalog.tableExists("plain")


def test_delete_by_key_can_empty_a_partition(warehouse, quotes):
    warehouse.replace({QUOTES_TABLE: quotes(("a", JANUARY, 1.0), ("a", MARCH, 2.0))})
    with warehouse.transaction() as transaction:
        (emptied_partition,) = transaction.delete(
            QUOTES_TABLE, quotes(("a", MARCH, None))
        )
    assert get_partition_period(emptied_partition) == "2024-03"
    assert rows(warehouse.read(QUOTES_TABLE)) == [("a", JANUARY, 1.0)]


def test_csv_snapshot_round_trip_is_lossless(spark, tmp_path, quotes):
    codes = [
        "007",
        " padded\t",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#1",
        "中",
        "",
        None,
    ]
    prices = [math.inf, -math.inf, None, 0.1 + 0.2, 1e21, -1e-9, 0.0, 1.0, None, 2.0]
    original_df = quotes(
        *((code, MARCH, price) for code, price in zip(codes, prices, strict=True))
    )
    folder = str(tmp_path / "snapshot")
    write_snapshot(original_df.repartition(3), UNPARTITIONED_TABLE, folder)
    assert rows(read_snapshot(spark, UNPARTITIONED_TABLE, folder)) == rows(original_df)
    contents = [path.read_bytes() for path in Path(folder).glob("*.csv")]
    assert len(contents) > 1
    assert all(
        content.startswith(b"\xef\xbb\xbfcode,day,price\n") for content in contents
    )
    assert b"007,2024-03-05,inf\n" in b"".join(contents)
