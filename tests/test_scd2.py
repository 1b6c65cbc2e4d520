"""Type-2 history: reference SQL, a brute-force replay, the golden three-day case, and the
publishing rules (re-runs change nothing, failed runs leave no trace)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests import scd2_brute
from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans import scd2, scd2_sql

CASES = [
    (scd2.scd2_capture_increment, scd2_sql.SCD2_CAPTURE_INCREMENT_SQL),
    (scd2.scd2_detect_deletes, scd2_sql.SCD2_DETECT_DELETES_SQL),
    (scd2.scd2_history_from_change_log, scd2_sql.SCD2_HISTORY_FROM_CHANGE_LOG_SQL),
    (scd2.latest_row_per_key, scd2_sql.LATEST_ROW_PER_KEY_SQL),
    (scd2.source_key_constraints, scd2_sql.SOURCE_KEY_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("tables", SMALL_SETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference(spark, duck, tables, query, sql):
    folder = data_dir(tables)
    assert_matches(query(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module", params=SMALL_SETS)
def replays(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    extracts = spark.read.parquet(f"{folder}/source_extracts.parquet")
    rows = [tuple(r) for r in extracts.select("extract_at", "id", "val", "update_dt").collect()]
    root = tmp_path_factory.mktemp("scd2")
    plain = scd2.replay_extracts(spark, extracts, str(root / "plain"))
    revived = scd2.replay_extracts(spark, extracts, str(root / "revive"), revive=True)
    return folder, rows, plain, revived


def test_replay_matches_brute_force(replays):
    _, rows, plain, revived = replays
    for store, revive in ((plain, False), (revived, True)):
        want, _ = scd2_brute.replay(rows, revive)
        assert Counter(rows_of(store.history())) == Counter(want)


def test_states_match_brute_force_and_reference(replays, duck):
    folder, rows, plain, _ = replays
    _, states = scd2_brute.replay(rows)
    got = plain.state_log().select("table_name", "run_at", "captured_rows", "max_update_dt")
    assert Counter(rows_of(got)) == Counter(states)
    assert_matches(got, duck(folder), scd2_sql.SCD2_LOAD_STATE_SQL)


def test_history_is_valid(replays):
    _, _, plain, revived = replays
    for store in (plain, revived):
        bad = {r[0]: r[1] for r in scd2.history_violations(store.history()).collect()}
        assert set(bad) == {"overlap", "gap", "inverted", "many_open", "no_open", "bad_flag"}
        assert all(v == 0 for v in bad.values())
        cur = scd2.current_rows(store.history())
        assert cur.count() == cur.select("id").distinct().count()


def test_rerun_changes_nothing(replays, spark):
    folder, _, plain, _ = replays
    before = Counter(rows_of(plain.history()))
    run = plain.current_run()
    extracts = spark.read.parquet(f"{folder}/source_extracts.parquet")
    last = extracts.agg({"extract_at": "max"}).first()[0]
    assert plain.load(extracts.where(extracts.extract_at == last), last) == run
    assert Counter(rows_of(plain.history())) == before


def _source(spark, rows):
    return spark.createDataFrame(rows, "id bigint, val string, update_dt timestamp_ntz")


def _jan(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def test_golden_three_days(spark, tmp_path):
    d = _jan
    day1 = [(1, "a", d(1, 10)), (2, None, d(1, 10)), (3, "c", d(1, 10))]
    day2 = [(1, "a", d(2, 10)), (2, "b", d(2, 10))]
    day3 = day2 + [(3, "d", d(3, 10))]
    spec = scd2.HistorySpec()
    schema = "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    open_end = scd2_brute.OPEN
    expected = {(1, "a", d(1, 10), open_end, "N"), (2, None, d(1, 10), d(2, 9, 59, 59), "N"),
                (2, "b", d(2, 10), open_end, "N"), (3, "c", d(1, 10), d(2, 11, 59, 59), "N"),
                (3, "c", d(2, 12), open_end, "Y")}
    for revive in (False, True):
        store = scd2.HistoryStore(spark, str(tmp_path / f"h{revive}"), spec, schema)
        store.load(_source(spark, day1), d(1, 12), revive)
        store.load(_source(spark, day2), d(2, 12), revive)
        assert set(rows_of(store.history())) == expected
        assert store.mark_and_last_load(store.current_run())[0] == d(2, 10)
        store.load(_source(spark, day3), d(3, 12), revive)
        got = set(rows_of(store.history()))
        if not revive:
            assert got == expected
        else:
            assert got == (expected - {(3, "c", d(2, 12), open_end, "Y")}) | {
                (3, "c", d(2, 12), d(3, 9, 59, 59), "Y"), (3, "d", d(3, 10), open_end, "N")}
        assert store.mark_and_last_load(store.current_run())[0] == d(3, 10)


def test_unpublished_run_is_invisible(spark, tmp_path):
    d = _jan
    schema = "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    store = scd2.HistoryStore(spark, str(tmp_path / "h"), scd2.HistorySpec(), schema)
    store.load(_source(spark, [(1, "a", d(1, 10))]), d(1, 12))
    before = Counter(rows_of(store.history()))
    # A run that wrote its history folders but died before its state row.
    junk = spark.createDataFrame([(9, "x", d(5, 1), d(5, 2), "N")], schema)
    junk.write.parquet(str(tmp_path / "h" / "versions" / "run=2" / "kind=closed"))
    junk.write.parquet(str(tmp_path / "h" / "versions" / "run=2" / "kind=open"))
    assert store.current_run() == 1
    assert Counter(rows_of(store.history())) == before
    store.load(_source(spark, [(1, "b", d(2, 10))]), d(2, 12))
    assert store.current_run() == 2
    assert (9, "x", d(5, 1), d(5, 2), "N") not in set(rows_of(store.history()))


def test_as_of_matches_brute_force(replays):
    _, rows, plain, _ = replays
    want, _ = scd2_brute.replay(rows)
    t = dt.datetime(2024, 2, 6)
    expected = Counter((h[0], h[1], h[2]) for h in want if h[2] <= t <= h[3] and h[4] == "N")
    assert Counter(rows_of(scd2.as_of(plain.history(), t))) == expected


def test_constraint_violations_quarantined(spark):
    folder = data_dir("odd")
    extracts = spark.read.parquet(f"{folder}/source_extracts.parquet")
    good, bad = scd2.key_violation_rows(extracts)
    assert good.count() + bad.count() == extracts.count()
    counts = scd2.key_constraints(extracts).agg({"null_id": "sum", "long_val": "sum", "null_update_dt": "sum"}).first()
    failed = bad.selectExpr("explode(failed_checks) AS c").groupBy("c").count().collect()
    by_check = {r[0]: r[1] for r in failed}
    assert by_check.get("null_id", 0) == counts["sum(null_id)"]
    assert by_check.get("long_val", 0) == counts["sum(long_val)"]
    assert by_check.get("null_update_dt", 0) == counts["sum(null_update_dt)"]


def test_compaction_keeps_the_history(replays, spark):
    folder, _, plain, _ = replays
    before = Counter(rows_of(plain.history()))
    through = plain.compact(files=2)
    assert through == plain.current_run()
    assert Counter(rows_of(plain.history())) == before
    extracts = spark.read.parquet(f"{folder}/source_extracts.parquet")
    later = max(r[0] for r in extracts.select("extract_at").distinct().collect()) + dt.timedelta(days=1)
    plain.load(extracts.where(extracts.extract_at == extracts.agg({"extract_at": "max"}).first()[0]), later)
    after = plain.history()
    assert scd2.history_violations(after).where("failing_keys > 0").count() == 0


def test_init_publishes_the_starting_state(spark, tmp_path):
    schema = "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    store = scd2.HistoryStore(spark, str(tmp_path / "h"), scd2.HistorySpec(), schema)
    store.init()
    assert store.current_run() == 0
    assert store.state(0).first()["max_update_dt"] == dt.datetime(1900, 1, 1)
    assert store.history().count() == 0
    store.load(_source(spark, [(1, "a", _jan(1, 10))]), _jan(1, 12))
    assert store.current_run() == 1 and store.state_log().count() == 1


def test_open_versions_stay_in_their_buckets(spark, tmp_path, monkeypatch):
    """Only source rows are shuffled; a change of the number of buckets costs one shuffle and no row."""
    plans = []
    planned = scd2.scd2_run

    def kept(*args):
        out = planned(*args)
        plans.append(out.versions._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(scd2, "scd2_run", kept)
    schema = "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    days = [[(k, f"v{k}" if k % day else "new", _jan(day if k % day == 0 else 1, 10)) for k in range(60) if k % 7 != day] for day in (1, 2, 3, 4)]
    stores = {name: scd2.HistoryStore(spark, str(tmp_path / name), scd2.HistorySpec(), schema, n) for name, n in (("a", 3), ("b", None))}
    for day, rows in enumerate(days, 1):
        stores["a"].buckets = 3 if day < 4 else 5
        # A store that is opened anew finds the number in the state of the last run.
        stores["b"] = scd2.HistoryStore(spark, stores["b"].root, scd2.HistorySpec(), schema)
        for store in stores.values():
            store.load(_source(spark, rows), _jan(day, 12))
    assert Counter(rows_of(stores["a"].history())) == Counter(rows_of(stores["b"].history()))
    assert stores["a"].open_buckets(4) == 5 and stores["b"].open_buckets(4) == 4
    for plan in plans[2:6]:
        above_both = plan[:plan.index("Union")]
        assert "Exchange" not in above_both and plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert "Exchange" in plans[6][:plans[6].index("Union")]


def test_unchanged_rows_are_copied_without_values(spark, tmp_path, monkeypatch):
    seen = []
    planned = scd2.scd2_run
    monkeypatch.setattr(scd2, "scd2_run", lambda open_rows, source, *rest: seen.append(sorted(rows_of(source))) or planned(open_rows, source, *rest))
    schema = "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
    store = scd2.HistoryStore(spark, str(tmp_path / "h"), scd2.HistorySpec(), schema)
    store.load(_source(spark, [(1, "a", _jan(1, 10)), (2, "b", _jan(1, 10))]), _jan(1, 12))
    store.load(_source(spark, [(1, "a", _jan(1, 10)), (2, "c", _jan(2, 10))]), _jan(2, 12))
    assert seen[1] == [(1, None, None), (2, "c", _jan(2, 10))]
