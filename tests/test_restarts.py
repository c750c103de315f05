"""Incremental and streaming jobs give the one-shot result however they are cut, or stopped."""

import itertools
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tablewash.jobs import dedup_sql, loading, loading_sql, orders_sql
from tablewash.sources.catalog import SCHEMAS
from tablewash.sources.files import SharedPath
from tablewash.sources.sorted_log import SortedLog
from tablewash.sources.stored import StoredTable
from tablewash.streaming import contact_feed, fix_feed, order_feed, streams_sql
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    collect_sorted_rows,
    count_scanned_rows,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    contact_feed.stream_clean_contacts: ["contacts"],
    fix_feed.stream_apply_fixes: ["customer_fixes"],
    order_feed.stream_repair_orders: ["shop_orders"],
    order_feed.stream_hourly_quality: ["shop_orders"],
    order_feed.stream_resolve_orphans: ["shop_orders", "customer_updates"],
}


@pytest.fixture(scope="module")
def tables():
    return awkward_tables.build_tables()


@contextmanager
def crash_after(n_renames):
    """Expect a job to die right after it has made ``n_renames`` versions visible."""
    move_to = SharedPath.move_to
    attempts = itertools.count(1)

    def move_then_die(source, target):
        attempt = next(attempts)
        if attempt <= n_renames:
            move_to(source, target)
        if attempt >= n_renames:
            raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "move_to", move_then_die)
        with pytest.raises((OSError, StreamingQueryException), match="staged crash"):
            yield


def read_stored_table(spark, path, schema, key=()):
    return StoredTable(SharedPath(spark, str(path)), schema, key).read()


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES, ids=lambda job: job.__name__)
def test_a_stream_in_batches_with_a_crash(spark, tmp_path, tables, job):
    folder = write_tables(tmp_path / "in", shop_customers=tables["shop_customers"])

    def deliver(part):
        write_tables(
            folder,
            **{name: tables[name][part::3] for name in STREAM_SOURCE_TABLES[job]},
        )

    def run():
        return job(spark, folder, str(tmp_path / "out"), files_per_batch=1)

    expected = getattr(streams_sql, job.__name__.upper())
    deliver(0)
    assert_matches_sql(run(), expected, folder)
    deliver(1)
    deliver(2)
    with crash_after(1):
        run()
    assert_matches_sql(run(), expected, folder)
    assert_matches_sql(run(), expected, folder)


def test_each_orphan_is_quarantined_once(spark, tmp_path, tables):
    folder = write_tables(tmp_path / "in", **tables)
    write_tables(folder, shop_orders=tables["shop_orders"])
    order_feed.stream_repair_orders(spark, folder, str(tmp_path), files_per_batch=1)
    schema = SCHEMAS["shop_orders"].replace("price", "price_text")
    raw = f"SELECT DISTINCT * RENAME price AS price_text FROM shop_orders WHERE {orders_sql.IS_ORPHAN}"
    orphans = read_stored_table(
        spark, tmp_path / "stream_repair_orders/orphans", schema
    )
    assert_matches_sql(orphans, raw, folder)


def test_fixes_that_do_not_count_are_quarantined(spark, tmp_path, awkward_dir, tables):
    fix_feed.stream_apply_fixes(spark, awkward_dir, str(tmp_path))
    known = {row[0] for row in tables["shop_customers"]}
    expected = [
        (fix_id,)
        for fix_id, row_id, column, _ in tables["customer_fixes"]
        if row_id not in known or column not in ("age", "balance")
    ]
    quarantine = read_stored_table(
        spark, tmp_path / "stream_apply_fixes/quarantine", "fix_id bigint"
    )
    assert collect_sorted_rows(quarantine) == sorted(expected)


def test_orders_wait_until_their_two_days_are_over(spark, tmp_path, awkward_dir):
    run = order_feed.stream_resolve_orphans
    everything = streams_sql.STREAM_RESOLVE_ORPHANS
    overdue = (
        "SELECT order_id FROM shop_orders WHERE received_at <= TIMESTAMP '2024-12-28'"
    )
    decided = f"SELECT * FROM ({everything}) WHERE status <> 'orphan' OR order_id IN ({overdue})"
    so_far = run(spark, awkward_dir, str(tmp_path), complete_until="2024-12-30")
    assert_matches_sql(so_far, decided, awkward_dir)
    assert_matches_sql(run(spark, awkward_dir, str(tmp_path)), everything, awkward_dir)


def test_weekly_loads_resume_and_never_repeat(spark, tmp_path, awkward_dir):
    def run(**options):
        return loading.load_contacts_incrementally(
            spark, awkward_dir, str(tmp_path), **options
        )

    assert run(until="2025-01-06").count() == 2
    with crash_after(2):
        run()
    for _ in range(2):
        assert_matches_sql(run(), loading_sql.LOAD_CONTACTS_INCREMENTALLY, awkward_dir)
    schema = SCHEMAS["contacts"] + ", email_key string"
    table = tmp_path / "load_contacts_incrementally/contacts"
    contacts = read_stored_table(spark, table, schema, ["email_key"]).drop(
        "received_at", "email_key"
    )
    assert_matches_sql(contacts, dedup_sql.DEDUP_CASEFOLD, awkward_dir)


def test_upserts_take_feeds_in_any_order_and_survive_a_crash(
    spark, tmp_path, tables, awkward_dir
):
    feeds = [
        write_tables(
            tmp_path / f"feed{part}",
            shop_customers=tables["shop_customers"],
            customer_updates=tables["customer_updates"][part::2],
        )
        for part in range(2)
    ]
    n_rows = loading.upsert_customers(spark, feeds[0], str(tmp_path)).count()
    with crash_after(0):
        loading.upsert_customers(spark, feeds[1], str(tmp_path))
    customers = read_stored_table(
        spark, tmp_path / "upsert_customers/customers", "id bigint", ["id"]
    )
    assert customers.count() == n_rows
    for feed in reversed(feeds):
        merged = loading.upsert_customers(spark, feed, str(tmp_path))
        assert_matches_sql(merged, loading_sql.UPSERT_CUSTOMERS, awkward_dir)


def test_a_stored_table_compacts_without_changing_its_rows(spark, tmp_path):
    schema = "k string, v bigint"
    table = StoredTable(
        SharedPath(spark, str(tmp_path)), schema, ["k"], compact_after=3
    )
    assert table.read().count() == 0
    for version, key in enumerate([None, "a", "b", None]):
        table.write(version, create_dataframe(spark, schema, [(key, version)]))
    table.write(1, create_dataframe(spark, schema, [("written twice", 9)]))
    assert [path.name for path in tmp_path.glob("snapshot-*")] == [
        "snapshot-0000000002"
    ]
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(as_of=1)) == [(None, 0), ("a", 1)]


@pytest.mark.parametrize("n_renames", [1, 3])
def test_late_files_revise_the_weeks_that_they_belong_to(spark, tmp_path, n_renames):
    def deliver(*arrivals):
        rows = [
            (n, None, mail, *[None] * 3, datetime(2025, 1, day))
            for n, mail, day in arrivals
        ]
        return write_tables(tmp_path / "in", contacts=rows)

    def run():
        return collect_sorted_rows(
            loading.load_contacts_incrementally(spark, folder, str(tmp_path))
        )

    folder = deliver((5, "a", 13), (6, "b", 20))
    assert run() == [
        (date(2025, 1, 13), 1, 1, 0, 0, 1),
        (date(2025, 1, 20), 1, 1, 0, 0, 2),
    ]
    deliver((7, "c", 22), (9, "A", 7), (5, "a", 13))
    with crash_after(n_renames):
        run()
    deliver((1, "b", 14), (8, "d", 27))
    revised = [
        (date(2025, 1, 6), 1, 1, 0, 0, 1),
        (date(2025, 1, 13), 2, 1, 1, 0, 2),
        (date(2025, 1, 20), 2, 1, 0, 1, 3),
        (date(2025, 1, 27), 1, 1, 0, 0, 4),
    ]
    assert run() == revised
    written = sorted(tmp_path.rglob("*"))
    assert run() == revised and sorted(tmp_path.rglob("*")) == written
    table = tmp_path / "load_contacts_incrementally/contacts"
    contacts = read_stored_table(
        spark, table, "email_key string, id bigint", ["email_key"]
    )
    assert collect_sorted_rows(contacts) == [("a", 5), ("b", 1), ("c", 7), ("d", 8)]


def test_a_feed_of_one_row_writes_one_row(spark, tmp_path):
    master = [(key, "old", 30.0, "US", "USD", 1.0) for key in range(100)]
    update = (
        1,
        7,
        "new",
        "31",
        "US",
        "USD",
        "2",
        datetime(2025, 1, 1),
        datetime(2025, 1, 1),
    )
    folder = write_tables(
        tmp_path / "in", shop_customers=master, customer_updates=[update]
    )
    for _ in range(2):
        assert loading.upsert_customers(spark, folder, str(tmp_path)).count() == 100
    path = SharedPath(spark, str(tmp_path / "upsert_customers/customers"))
    table = StoredTable(path, "id bigint")
    assert [collect_sorted_rows(table.written_at(version)) for version in (1, 2)] == [
        [(7,)],
        [],
    ]


@pytest.mark.parametrize(
    "job", [order_feed.stream_repair_orders, order_feed.stream_resolve_orphans]
)
def test_one_very_old_key_does_not_make_a_batch_read_all_history(
    spark, tmp_path, monkeypatch, job
):
    def deliver(keys, announced):
        noon = datetime(2025, 1, 1, 12)
        orders = [(key, key, None, None, 1, noon, noon) for key in keys]
        updates = [(key, key, *[None] * 5, noon, noon) for key in announced]
        feeds = {"shop_orders": orders, "customer_updates": updates}
        return write_tables(tmp_path / "in", shop_customers=[], **feeds)

    job(spark, deliver(range(200_000), range(1, 200_000, 2)), str(tmp_path))
    reads, read_near = [], SortedLog.read_near
    monkeypatch.setattr(
        SortedLog, "read_near", lambda *a: reads.append(read_near(*a)) or reads[-1]
    )
    job(spark, deliver([4, 200_001], [4, 200_001]), str(tmp_path))
    assert all(0 < count_scanned_rows(history) <= 20_000 for history in reads) and reads


def test_a_sorted_log_keeps_its_versions_in_few_runs(spark, tmp_path):
    log = SortedLog(SharedPath(spark, str(tmp_path)), "k bigint", "k")
    keys = [5, -(2**63), 3, 2**63 - 1, 0, None]
    for version, key in [*enumerate(keys, start=1), (2, 99)]:
        log.append(version, create_dataframe(spark, "k bigint", [(key,)]))
    assert {key for (key,) in log.read().collect()} == set(keys)
    assert len({file.split("/")[-2] for file in log.read().inputFiles()}) == 2
    wanted = create_dataframe(
        spark, "k bigint", [(-(2**63),), (2**63 - 1,), (0,), (None,)]
    )
    assert collect_sorted_rows(log.read_near(wanted, as_of=4)) == [
        (-(2**63),),
        (2**63 - 1,),
    ]
