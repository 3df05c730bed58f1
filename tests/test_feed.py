"""Tests for tables maintained from the change feed, including out-of-order messages."""

from datetime import date

from pawledger.feed.delays import monthly_delays
from pawledger.feed.history import StateHistory, transfers
from pawledger.feed.latest import LatestNotices, changes_since
from pawledger.feed.region_counts import RegionCounts
from pawledger.feed.waits import cumulative_incidence
from tests.building import parse_utc, get_file_mtimes, notice, table, update, values


def feed(spark, *messages):
    return table(spark, "notice_updates", messages)


def test_late_arriving_version_does_not_overwrite_newer_version(spark, tmp_path):
    latest = LatestNotices(spark, str(tmp_path))
    latest.load(
        table(
            spark,
            "notices",
            [notice(key, weight="stored") for key in ("a", "a", "b", "b")],
        )
    )
    latest.apply(
        0,
        feed(
            spark,
            update(1, "a", "2024-03-05", weight=None),
            update(2, None, "2024-03-05"),
        ),
    )
    latest.apply(
        1,
        feed(
            spark,
            update(3, "a", "2024-03-01"),
            update(4, "b", None, received="2024-03-09"),
        ),
    )
    assert values(latest.read(), "desertionno", "weight", "update_id") == [
        ("a", None, 1),
        *[("b", "stored", None)] * 2,
    ]
    assert values(latest.set_aside.read(), "update_id") == [(2,), (4,)]


def test_upsert_replaces_loaded_rows_only_on_exact_key_match(spark, tmp_path):
    latest = LatestNotices(spark, str(tmp_path))
    keys = [None, None, "", "", " a", "a", "a", "b", "b"]
    latest.load(table(spark, "notices", map(notice, keys)))
    assert values(latest.read(), "desertionno") == [(key,) for key in keys]
    latest.apply(0, feed(spark))
    messages = [
        update(update_id, key, "2024-03-05")
        for update_id, key in enumerate([None, "", "a", "new"])
    ]
    latest.apply(1, feed(spark, *messages, *messages))
    expected = [
        *[(None, None)] * 2,
        ("", 1),
        (" a", None),
        ("a", 2),
        *[("b", None)] * 2,
        ("new", 3),
    ]
    assert values(latest.read(), "desertionno", "update_id") == expected


def test_compaction_keeps_latest_version_over_late_arriving_version(spark, tmp_path):
    latest = LatestNotices(spark, str(tmp_path))
    latest.load(table(spark, "notices", [notice("a"), notice(None)]))
    latest.apply(0, feed(spark, update(1, "a", "2024-03-05")))
    latest.apply(1, feed(spark, update(2, "a", "2024-03-01")))
    latest.notices.compact()
    for before_batch_id in (None, 1):
        assert values(
            latest.notices.read(before_batch_id), "desertionno", "update_id"
        ) == [(None, None), ("a", 1)]


def test_late_arriving_version_splits_history_interval(spark, tmp_path):
    history = StateHistory(spark, str(tmp_path))
    history.apply(
        0, feed(spark, update(1, "a", "2024-03-01"), update(2, "a", "2024-03-09"))
    )
    assert values(history.read(), "spell_no", "version_count") == [(1, 2)]
    history.apply(
        1,
        feed(
            spark,
            update(3, "a", "2024-03-05", careregno="02"),
            update(1, "a", "2024-03-01"),
        ),
    )
    intervals = values(
        history.read(), "spell_no", "careregno", "version_count", "is_current"
    )
    assert intervals == [(1, "01", 1, False), (2, "02", 1, False), (3, "01", 1, True)]


def test_region_change_decrements_previous_counts_exactly_once(spark, tmp_path):
    counts = RegionCounts(spark, str(tmp_path))
    region_change_df = feed(
        spark, update(3, "a", "2024-05-02", orgnm="나", processstate="종료(입양)")
    )
    counts.apply(
        0,
        feed(
            spark,
            update(1, "a", "2024-03-01", orgnm="가"),
            update(2, "b", "2024-03-02", orgnm="가"),
        ),
    )
    counts.apply(1, region_change_df)
    mtimes_before = get_file_mtimes(tmp_path)
    counts.apply(1, region_change_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert values(counts.read(), "batch_month", "orgnm", "total_cases", "adopted") == [
        (date(2024, 3, 1), "가", 2, 0),
        (date(2024, 5, 1), "가", 1, 0),
        (date(2024, 5, 1), "나", 1, 1),
    ]


def test_changes_since_ignores_reverted_changes(spark):
    messages_df = feed(
        spark,
        update(1, "undone", "2024-03-01"),
        update(2, "undone", "2024-04-01", weight="9"),
        update(3, "undone", "2024-04-02"),
        update(4, "emptied", "2024-03-01"),
        update(5, "emptied", "2024-04-01", specialmark="", age=None),
        update(6, "late", "2024-03-01", received="2024-04-01"),
    )
    changes = values(
        changes_since(messages_df, parse_utc("2024-04-01")),
        "desertionno",
        "change_kind",
        "changed_columns",
    )
    assert changes == [
        ("emptied", "changed", "age,specialmark"),
        ("late", "added", None),
    ]


def test_cumulative_incidence_right_censors_open_cases(spark):
    opened = [update(i, key, "2024-03-01") for i, key in enumerate("abc")] + [
        update(3, "d", "2024-03-04")
    ]
    closed = [
        update(4, "a", "2024-03-02", processstate="종료(입양)"),
        update(5, "b", "2024-03-06", processstate="종료(안락사)"),
    ]
    curve = values(cumulative_incidence(feed(spark, *opened, *closed)))
    assert curve == [
        ("개", 1, 4, 1, 0.75, 0.25, 0.0),
        ("개", 5, 2, 1, 0.375, 0.25, 0.375),
    ]


def test_transfers_ignore_versions_with_missing_shelter(spark):
    shelters = ["01", None, "01", "", "02"]
    messages = [
        update(day, "a", f"2024-03-0{day}", careregno=shelter)
        for day, shelter in enumerate(shelters, start=1)
    ]
    assert values(transfers(feed(spark, *messages))) == [("01", "02", 1, 1, 4.0)]


def test_monthly_delays_deduplicate_redelivered_messages(spark):
    late_update = update(3, "b", "2024-03-31", received="2024-04-01")
    messages_df = feed(
        spark,
        update(1, "a", "2024-03-01"),
        update(2, "a", "2024-03-02", "2024-03-02T02:59"),
        *[late_update] * 4,
    )
    assert values(monthly_delays(messages_df)) == [
        (date(2024, 3, 1), 3, 3, 1, 2, 24, 24)
    ]
