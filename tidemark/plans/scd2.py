"""Incremental type-2 history (SCD2) over a current-state source extracted in full each day.

Each run captures the source rows changed since the high-water mark, opens a version for
every change (closing the previous one a second before), tombstones keys that vanished from
the source, and advances the mark. Versions cover ``[effective_from, effective_to]``
inclusively, in whole seconds; the open end is 9999-12-31 23:59:59.

Storage (a folder per history, on the shared file system)::

    versions/run=N/kind=closed/   versions closed by run N        (immutable once published)
    versions/run=N/kind=open/     every open version after run N  (live rows and tombstones)
    state/run=N/                  one state row: table, mark, run time, counts, buckets; written last
    compacted/through=N/          optional: every version closed by runs 1..N, rewritten once

A run reads only the previous open set and the source, never the closed history, so its
cost grows with the number of keys and changes, not with the length of the history. Versions lie
in buckets by key: the next run reads the open ones without a shuffle, and of the source it
shuffles the keys of all rows, with values only where they changed after the mark. The
state row is the publish point: a run that fails before writing it leaves no visible trace
(readers take the newest run with a committed state), and a re-run overwrites the
unpublished folders. Publishing is a new version, never an overwrite of what readers see.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import OPEN_END_TS, START_TS, ntz_literal, whole_seconds
from tidemark.sources.catalog import bucketed_files
from tidemark.sources.parquet import read_table

LIVE = "N"
DELETED = "Y"
ONE_SECOND = _dt.timedelta(seconds=1)


@dataclass(frozen=True)
class HistorySpec:
    """Column roles: business keys, tracked attributes and the source change time."""

    keys: tuple[str, ...] = ("id",)
    tracked: tuple[str, ...] = ("val",)
    ts: str = "update_dt"
    table_name: str = "source_extracts"

    @property
    def history_columns(self) -> list[str]:
        return [*self.keys, *self.tracked, "effective_from", "effective_to", "deleted_flg"]

    def history_schema(self, source: DataFrame) -> str:
        types = dict((f.name, f.dataType.simpleString()) for f in source.schema.fields)
        cols = [f"`{c}` {types[c]}" for c in (*self.keys, *self.tracked)]
        return ", ".join(cols + ["effective_from timestamp_ntz", "effective_to timestamp_ntz", "deleted_flg string"])


def _lit_ts(value: _dt.datetime) -> Column:
    return ntz_literal(value)


# --------------------------------------------------------------------------- building blocks

def prepare_source(source: DataFrame, spec: HistorySpec) -> DataFrame:
    """Source rows with non-NULL keys and the change time rounded to whole seconds."""
    keys_present = F.lit(True)
    for k in spec.keys:
        keys_present = keys_present & F.col(k).isNotNull()
    return source.where(keys_present).select(*spec.keys, *spec.tracked, whole_seconds(spec.ts).alias(spec.ts))


def newer_than_mark(raw_ts: str, mark: _dt.datetime) -> Column:
    """Pushable form of ``whole_seconds(ts) > mark`` for a whole-second mark: a time rounds
    (halves up) past the mark exactly when it is at least half a second after it. Applied to
    the raw column, the comparison reaches the Parquet scan as a pushed filter."""
    return F.col(raw_ts) >= _lit_ts(mark + _dt.timedelta(milliseconds=500))


def capture_increment(source: DataFrame, spec: HistorySpec, mark: _dt.datetime, load_ts: _dt.datetime) -> DataFrame:
    """Distinct source rows changed strictly after ``mark`` (NULL times never qualify),
    stamped with ``processed_dt = load_ts``. The mark is a literal, so the comparison is
    pushed to the scan."""
    return (source.select(*spec.keys, *spec.tracked, spec.ts).where(F.col(spec.ts) > _lit_ts(mark)).distinct()
            .withColumn("processed_dt", _lit_ts(load_ts)))


def detect_deletes(live_keys: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Live keys missing from the full source snapshot (any row of the key counts)."""
    return live_keys.join(source.select(*keys), list(keys), "left_anti")


def one_change_per_time(changes: DataFrame, spec: HistorySpec) -> DataFrame:
    """At equal change times of a key keep only the greatest tracked values (NULL lowest).

    A grouped ``max`` of the tracked values (struct order puts NULL lowest), so it is
    partially aggregated before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in spec.tracked])).alias("__best")
    return changes.groupBy(*spec.keys, spec.ts).agg(best).select(
        *spec.keys, *[F.col("__best")[c].alias(c) for c in spec.tracked], spec.ts)


def chain_versions(rows: DataFrame, spec: HistorySpec, balanced: bool = False) -> DataFrame:
    """Turn candidate versions (``effective_from``, tracked values, ``deleted_flg``) into
    versions: per key in time order, drop a row equal (NULL-safely, flag included) to the
    one before it, then close each row a second before its successor starts.

    ``balanced`` finds the neighbouring rows with ``with_neighbors`` (range-partitioned
    segments), for inputs where one key may hold a large share of the rows; otherwise a
    window per key is used, which suits inputs with few rows per key.
    """
    compared = [*spec.tracked, "deleted_flg"]
    if balanced:
        from tidemark.operators.sequences import with_neighbors

        marked = with_neighbors(rows, spec.keys, ["effective_from"], prev_cols=compared)
        same = F.lit(True)
        for c in compared:
            same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        kept = marked.where(F.col("is_first") | ~same).select(*rows.columns)
        nxt = with_neighbors(kept, spec.keys, ["effective_from"], next_cols=["effective_from"])
        return nxt.withColumn("effective_to", F.coalesce(F.col("next_effective_from") - F.lit(ONE_SECOND),
                                                         _lit_ts(OPEN_END_TS))).select(*rows.columns, "effective_to")
    w = Window.partitionBy(*spec.keys).orderBy("effective_from")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    keep = (F.row_number().over(w) == 1) | ~same
    kept = rows.withColumn("__keep", keep).where("__keep")
    nxt = F.lead("effective_from").over(w)
    return kept.select(*rows.columns, F.coalesce(nxt - F.lit(ONE_SECOND), _lit_ts(OPEN_END_TS)).alias("effective_to"))


# --------------------------------------------------------------------------- one run

@dataclass(frozen=True)
class RunOutput:
    """One planned run: every version it writes (``kind`` is ``open`` or ``closed``) and
    its state row."""

    versions: DataFrame
    state: DataFrame

    @property
    def closed(self) -> DataFrame:
        return self.versions.where(F.col("kind") == "closed").drop("kind")

    @property
    def open(self) -> DataFrame:
        return self.versions.where(F.col("kind") == "open").drop("kind")


def scd2_run(open_rows: DataFrame, source_raw: DataFrame, spec: HistorySpec, mark: _dt.datetime,
             load_ts: _dt.datetime, revive: bool = False, buckets: int | None = None) -> RunOutput:
    """Plan one load: the versions it writes and its state row.

    ``open_rows`` are the open versions before the run, ``source_raw`` the full extract.
    The open rows and the source rows are shuffled once, together, by key; open rows that are
    read from ``buckets`` stay where they are, and the source rows come to them. Every step after
    that is a window on that partitioning and the plan is a single line, no branches: each
    key's rows are its open row, its eligible changes (one per time) and, if the key left
    the source, a tombstone; chaining them gives the untouched, changed and deleted keys'
    versions alike. A key's rows are its open row plus its rows in one extract, so no
    window group grows with the data.
    """
    keys = list(spec.keys)
    tracked = list(spec.tracked)
    source = prepare_source(source_raw, spec)
    before = open_rows.select(*keys, *tracked, "effective_from", "deleted_flg", F.lit(True).alias("is_open"))
    extract = source.select(*keys, *tracked, F.col(spec.ts).alias("effective_from"),
                            F.lit(LIVE).alias("deleted_flg"), F.lit(False).alias("is_open"))
    if buckets:
        # Spark sees that both are partitioned alike only with the shuffled side first.
        rows = extract.repartition(buckets, *keys).unionByName(before)
    else:
        rows = before.unionByName(extract).repartition(*keys)
    by_key = Window.partitionBy(*keys)
    o_from = F.max(F.when(F.col("is_open"), F.col("effective_from"))).over(by_key)
    o_flg = F.max(F.when(F.col("is_open"), F.col("deleted_flg"))).over(by_key)
    present = F.max((~F.col("is_open")).cast("int")).over(by_key) == 1
    newer = F.col("effective_from") > o_from
    eligible = (~F.col("is_open") & F.col("effective_from").isNotNull() & (F.col("effective_from") > _lit_ts(mark))
                & (o_from.isNull() | ((o_flg == LIVE) & newer) | (F.lit(revive) & (o_flg == DELETED) & newer)))
    rows = rows.select("*", eligible.alias("__eligible"), present.alias("present"))
    # One change per key and time: the greatest tracked values (NULL lowest).
    per_time = Window.partitionBy(*keys, "effective_from").orderBy(
        F.col("__eligible").desc(), *[F.col(c).desc_nulls_last() for c in tracked])
    rows = rows.withColumn("is_change", F.col("__eligible") & (F.row_number().over(per_time) == 1))
    rows = rows.withColumn("has_change", F.max(F.col("is_change").cast("int")).over(by_key) == 1)

    # A live key with no change that left the source gets a tombstone after its open row.
    deleted = F.col("is_open") & ~F.col("has_change") & (F.col("deleted_flg") == LIVE) & ~F.col("present")
    here = F.struct(*[F.col(c) for c in tracked], F.col("effective_from"), F.col("deleted_flg"))
    # A row from the future would outlive its tombstone, and every later run would add one more.
    gone_at = F.when(F.col("effective_from") >= _lit_ts(load_ts), F.raise_error(
        F.lit(f"run at {load_ts} would delete a key whose open version starts later; not published"))).otherwise(_lit_ts(load_ts))
    tomb = F.struct(*[F.col(c) for c in tracked], gone_at.alias("effective_from"),
                    F.lit(DELETED).alias("deleted_flg"))
    exploded = rows.select(*keys, "is_open", "is_change",
                           F.explode(F.when(deleted, F.array(here, tomb)).otherwise(F.array(here))).alias("__v"))
    candidates = exploded.where(F.col("is_open") | F.col("is_change")).select(
        *keys, *[F.col("__v")[c].alias(c) for c in tracked],
        F.col("__v")["effective_from"].alias("effective_from"), F.col("__v")["deleted_flg"].alias("deleted_flg"))
    chained = chain_versions(candidates, spec)
    versions = chained.select(*spec.history_columns, F.when(
        F.col("effective_to") == _lit_ts(OPEN_END_TS), F.lit("open")).otherwise(F.lit("closed")).alias("kind"))

    captured = F.col(spec.ts) > _lit_ts(mark)
    stats = source_raw.select(*keys, *tracked, whole_seconds(spec.ts).alias(spec.ts)).agg(
        F.count(F.when(_any_null(keys), F.lit(1))).alias("rejected_rows"),
        F.count_distinct(F.when(~_any_null(keys) & captured,
                                F.struct(*keys, *tracked, spec.ts))).alias("captured_rows"),
        F.max(F.when(~_any_null(keys) & captured, F.col(spec.ts))).alias("captured_max"))
    state = stats.select(
        F.lit(spec.table_name).alias("table_name"), _lit_ts(load_ts).alias("run_at"),
        F.col("captured_rows").cast("bigint"), F.col("rejected_rows").cast("bigint"),
        F.greatest(F.coalesce(F.col("captured_max"), _lit_ts(mark)), _lit_ts(START_TS)).alias("max_update_dt"))
    return RunOutput(versions, state)


def _any_null(keys: Sequence[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


# --------------------------------------------------------------------------- the store

class HistoryStore:
    """Versioned history folder (see the module docstring for the layout).

    Each run writes its versions in ``buckets`` by key; by default as many as the last run, and
    the first run as many as the session has shuffle partitions. A run after a change of the number
    shuffles the open rows once."""

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec, history_schema: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.history_schema = history_schema
        self.buckets = buckets
        self._known: tuple[int, _dt.datetime, _dt.datetime, int] | None = None

    # -- file-system helpers (Hadoop API, so HDFS and object stores work alike)
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def published_runs(self) -> list[int]:
        fs, state = self._fs_path(f"{self.root}/state")
        if not fs.exists(state):
            return []
        runs = []
        for st in fs.listStatus(state):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("run="):
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    runs.append(int(name[4:]))
        return sorted(runs)

    def current_run(self) -> int:
        runs = self.published_runs()
        return runs[-1] if runs else 0

    def state(self, run: int | None = None) -> DataFrame:
        run = self.current_run() if run is None else run
        return self.spark.read.parquet(f"{self.root}/state/run={run}")

    def init(self) -> None:
        """Publish the starting state: no history and a mark of 1900-01-01 (run 0). Loads
        work without it; it makes the state table exist before the first load."""
        if self.published_runs():
            return
        self.spark.createDataFrame(
            [(self.spec.table_name, None, 0, 0, START_TS)],
            "table_name string, run_at timestamp_ntz, captured_rows bigint, rejected_rows bigint, "
            "max_update_dt timestamp_ntz").write.mode("overwrite").parquet(f"{self.root}/state/run=0")

    def state_log(self) -> DataFrame:
        """Every published state row of a load, one per run."""
        runs = [r for r in self.published_runs() if r > 0]
        paths = [f"{self.root}/state/run={r}" for r in runs]
        return self.spark.read.parquet(*paths)

    def mark_and_last_load(self, run: int) -> tuple[_dt.datetime, _dt.datetime | None]:
        if run == 0:
            return START_TS, None
        if self._known is not None and self._known[0] == run:
            return self._known[1], self._known[2]
        row = self.state(run).select("max_update_dt", "run_at").first()
        return row["max_update_dt"], row["run_at"]

    def open_buckets(self, run: int) -> int | None:
        """In how many buckets the open versions of a published run lie; None if in none."""
        if run == 0:
            return None
        if self._known is not None and self._known[0] == run:
            return self._known[3]
        return self.state(run).first().asDict().get("buckets")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(self.history_schema + ", run int, kind string").parquet(f"{self.root}/versions")

    def open_rows(self, run: int) -> DataFrame:
        if run == 0:
            return self.spark.createDataFrame([], self.history_schema)
        return self._versions().where((F.col("run") == run) & (F.col("kind") == "open")).drop("run", "kind")

    def _compactions(self) -> list[int]:
        fs, folder = self._fs_path(f"{self.root}/compacted")
        if not fs.exists(folder):
            return []
        done = []
        for st in fs.listStatus(folder):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("through=") and \
                    fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(int(name[len("through="):]))
        return sorted(done)

    def history(self, run: int | None = None) -> DataFrame:
        """The whole history as of a published run: closed versions of runs up to it, plus
        its open set. Closed versions come from the newest committed compaction not after
        the run and from the run folders after it; unpublished folders are never read."""
        run = self.current_run() if run is None else run
        if run == 0:
            return self.open_rows(0)
        through = max([c for c in self._compactions() if c <= run], default=0)
        v = self._versions()
        keep = (((F.col("kind") == "closed") & (F.col("run") > through) & (F.col("run") <= run))
                | ((F.col("kind") == "open") & (F.col("run") == run)))
        out = v.where(keep).drop("run", "kind")
        if through:
            compacted = self.spark.read.schema(self.history_schema).parquet(f"{self.root}/compacted/through={through}")
            out = compacted.unionByName(out)
        return out

    def compact(self, files: int | None = None) -> int:
        """Rewrite every version closed by the published runs into one compacted folder,
        so readers list and open a few files instead of a folder per run. The result is
        the same rows; the compaction is used once its commit marker exists, and a failed
        compaction is ignored. Returns the run it covers."""
        run = self.current_run()
        if run == 0:
            return 0
        closed = self.history(run).where(F.col("effective_to") != _lit_ts(OPEN_END_TS))
        if files:
            closed = closed.repartition(files)
        closed.write.mode("overwrite").parquet(f"{self.root}/compacted/through={run}")
        return run

    def load(self, source_raw: DataFrame, load_ts: _dt.datetime, revive: bool = False) -> int:
        """Run one load and publish it; returns the published run number. A run whose
        ``load_ts`` is not after the last published one changes nothing.

        Three jobs: a copy of the source's keys and of the values that changed, deleted at the end;
        the run's versions (open and closed, one write; a version that would end before it starts
        fails the job before anything is committed), then its state row, which publishes the run.
        """
        run = self.current_run()
        mark, last_load = self.mark_and_last_load(run)
        if last_load is not None and load_ts <= last_load:
            return run
        nxt = run + 1
        # The source may gain rows meanwhile: versions and mark both come from this one read of it.
        staged = f"{self.root}/staging/run={nxt}"
        newer = newer_than_mark(self.spec.ts, mark)
        source_raw.select(*self.spec.keys, *[F.when(newer, F.col(c)).alias(c) for c in (*self.spec.tracked, self.spec.ts)]) \
            .write.mode("overwrite").parquet(staged)
        source = self.spark.read.parquet(staged)
        there = self.open_buckets(run)
        buckets = self.buckets or there or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with ExitStack() as names:
            before = self.open_rows(run)
            if there == buckets:
                before = self.spark.table(names.enter_context(bucketed_files(
                    self.spark, f"{self.root}/versions/run={run}/kind=open", self.history_schema, self.spec.keys, buckets)))
            out = scd2_run(before, source, self.spec, mark, load_ts, revive, buckets if there == buckets else None)
            inverted = F.col("effective_to") < F.col("effective_from")
            versions = out.versions.withColumn("effective_to", F.when(inverted, F.raise_error(
                F.lit(f"run at {load_ts} would end a version before it starts; not published")))
                .otherwise(F.col("effective_to")))
            target = names.enter_context(bucketed_files(
                self.spark, f"{self.root}/versions/run={nxt}", self.history_schema + ", kind string", self.spec.keys, buckets, ["kind"]))
            versions.write.insertInto(target, overwrite=True)
        state = out.state.withColumn("buckets", F.lit(buckets)).cache()
        state.write.mode("overwrite").parquet(f"{self.root}/state/run={nxt}")
        row = state.select("max_update_dt").first()
        state.unpersist()
        self._known = (nxt, row["max_update_dt"], load_ts, buckets)
        fs, folder = self._fs_path(staged)
        fs.delete(folder, True)
        return nxt


def replay_extracts(spark: SparkSession, extracts: DataFrame, root: str, spec: HistorySpec = HistorySpec(),
                    revive: bool = False, at: str = "extract_at", runs: int | None = None) -> HistoryStore:
    """Load each full extract in time order as one run (``load_ts`` = its extract time).

    Only the distinct extract times reach the driver (one per daily run).
    """
    store = HistoryStore(spark, root, spec, spec.history_schema(extracts))
    times = [r[0] for r in extracts.select(at).distinct().orderBy(at).collect()]
    for t in times[:runs]:
        store.load(extracts.where(F.col(at) == _lit_ts(t)), t, revive)
    return store


def history_from_change_log(changes: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Build history in one pass from every observed change: distinct (keys, tracked, time)
    in whole seconds, NULL keys or times left out, one change per time (greatest values),
    chained per key in time order. Deletes are not inferred."""
    source = prepare_source(changes, spec).where(F.col(spec.ts).isNotNull()).distinct()
    rows = one_change_per_time(source, spec).select(
        *spec.keys, *spec.tracked, F.col(spec.ts).alias("effective_from"), F.lit(LIVE).alias("deleted_flg"))
    return chain_versions(rows, spec, balanced=True).select(*spec.history_columns)


def history_violations(history: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Per check, the number of keys failing it: overlap, gap, inverted, many_open,
    no_open, bad_flag. A correct history gives 0 everywhere."""
    from tidemark.operators.sequences import with_neighbors

    ordered = with_neighbors(history, spec.keys, ["effective_from", "effective_to"], prev_cols=["effective_to"])
    prev_to = F.col("prev_effective_to")
    open_end = _lit_ts(OPEN_END_TS)
    rows = ordered.select(
        *spec.keys,
        (F.col("effective_from") <= prev_to).alias("overlap"),
        (F.col("effective_from") > prev_to + F.lit(ONE_SECOND)).alias("gap"),
        (F.col("effective_to") < F.col("effective_from")).alias("inverted"),
        (F.col("effective_to") == open_end).alias("is_open"),
        (~F.coalesce(F.col("deleted_flg").isin(LIVE, DELETED), F.lit(False))).alias("bad_flag"))
    per_key = rows.groupBy(*spec.keys).agg(
        F.max(F.col("overlap").cast("int")).alias("overlap"), F.max(F.col("gap").cast("int")).alias("gap"),
        F.max(F.col("inverted").cast("int")).alias("inverted"),
        F.sum(F.col("is_open").cast("int")).alias("opens"), F.max(F.col("bad_flag").cast("int")).alias("bad_flag"))
    totals = per_key.agg(
        F.count(F.when(F.col("overlap") == 1, 1)).alias("overlap"), F.count(F.when(F.col("gap") == 1, 1)).alias("gap"),
        F.count(F.when(F.col("inverted") == 1, 1)).alias("inverted"),
        F.count(F.when(F.col("opens") > 1, 1)).alias("many_open"),
        F.count(F.when(F.col("opens") == 0, 1)).alias("no_open"),
        F.count(F.when(F.col("bad_flag") == 1, 1)).alias("bad_flag"))
    checks = ["overlap", "gap", "inverted", "many_open", "no_open", "bad_flag"]
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
    return totals.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, failing_keys)")


def current_rows(history: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Each key's open, live version."""
    return history.where((F.col("effective_to") == _lit_ts(OPEN_END_TS)) & (F.col("deleted_flg") == LIVE)) \
        .select(*spec.keys, *spec.tracked, "effective_from")


def latest_per_key(changes: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Distinct (keys, tracked, time) rows at each key's greatest change time; ties kept."""
    from tidemark.operators.aggregates import latest_per_key as latest

    keys_ok = ~_any_null(spec.keys) & F.col(spec.ts).isNotNull()
    rows = changes.where(keys_ok).select(*spec.keys, *spec.tracked, spec.ts).distinct()
    return latest(rows, list(spec.keys), spec.ts)


def key_constraints(extracts: DataFrame, at: str = "extract_at", key: str = "id", val: str = "val",
                    ts: str = "update_dt", max_len: int = 50) -> DataFrame:
    """Per extract: rows, NULL keys, keys on several rows, over-long values, NULL times."""
    per_key = extracts.groupBy(at, key).agg(F.count(F.lit(1)).alias("n"))
    dup = per_key.where(F.col(key).isNotNull() & (F.col("n") > 1)).groupBy(at) \
        .agg(F.count(F.lit(1)).alias("duplicate_keys"))
    base = extracts.groupBy(at).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_id"),
        F.count(F.when(F.char_length(val) > max_len, 1)).alias("long_val"),
        F.count(F.when(F.col(ts).isNull(), 1)).alias("null_update_dt"))
    return base.join(dup, at, "left").select(
        at, F.col("rows").cast("bigint"), F.col("null_id").cast("bigint"),
        F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.col("long_val").cast("bigint"), F.col("null_update_dt").cast("bigint"))


def key_violation_rows(extracts: DataFrame, at: str = "extract_at", key: str = "id", val: str = "val",
                       ts: str = "update_dt", max_len: int = 50) -> tuple[DataFrame, DataFrame]:
    """Split extract rows into (clean, quarantined) by the same checks."""
    from tidemark.operators.quality import split_violations

    counts = extracts.groupBy(at, key).agg(F.count(F.lit(1)).alias("__n"))
    counted = extracts.join(counts, [at, key], "left")
    good, bad = split_violations(counted, {
        "null_id": F.col(key).isNull(),
        "duplicate_key": F.col(key).isNotNull() & (F.col("__n") > 1),
        "long_val": F.coalesce(F.char_length(val) > max_len, F.lit(False)),
        "null_update_dt": F.col(ts).isNull()})
    return good.drop("__n"), bad.drop("__n")


# --------------------------------------------------------------------------- queries

EXTRACTS = "source_extracts"


def _extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACTS)


def _replayed(spark: SparkSession, folder: str, revive: bool = False) -> HistoryStore:
    from tidemark.session import new_work_dir

    return replay_extracts(spark, _extracts(spark, folder), new_work_dir(spark, "scd2"), revive=revive)


def scd2_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed(spark, folder).history()


def scd2_incremental_load_revive(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed(spark, folder, revive=True).history()


def scd2_load_state(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed(spark, folder).state_log().select("table_name", "run_at", "captured_rows", "max_update_dt")


def scd2_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(_replayed(spark, folder).history())


def scd2_history_violations(spark: SparkSession, folder: str) -> DataFrame:
    return history_violations(_replayed(spark, folder).history())


def scd2_history_from_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return history_from_change_log(_extracts(spark, folder))


def scd2_capture_increment(spark: SparkSession, folder: str,
                           extract_at: _dt.datetime = _dt.datetime(2024, 2, 5, 6),
                           mark: _dt.datetime = _dt.datetime(2024, 2, 1, 6)) -> DataFrame:
    spec = HistorySpec()
    rows = _extracts(spark, folder).where((F.col("extract_at") == _lit_ts(extract_at))
                                          & newer_than_mark(spec.ts, mark))
    source = rows.select(*spec.keys, *spec.tracked, whole_seconds(spec.ts).alias(spec.ts))
    return capture_increment(source, spec, mark, extract_at)


def scd2_detect_deletes(spark: SparkSession, folder: str, before: _dt.datetime = _dt.datetime(2024, 2, 4, 6),
                        after: _dt.datetime = _dt.datetime(2024, 2, 5, 6)) -> DataFrame:
    ex = _extracts(spark, folder)
    live = ex.where((F.col("extract_at") == _lit_ts(before)) & F.col("id").isNotNull()).select("id").distinct()
    later = ex.where(F.col("extract_at") == _lit_ts(after))
    return detect_deletes(live, later, ["id"]).withColumn("deleted_at", _lit_ts(after))


def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(_extracts(spark, folder))


def source_key_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return key_constraints(_extracts(spark, folder))


def as_of(history: DataFrame, instant: _dt.datetime, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """The live version of each key at ``instant`` (point-in-time view of the history):
    ``effective_from <= instant <= effective_to`` and not deleted."""
    t = _lit_ts(instant)
    return history.where((F.col("effective_from") <= t) & (F.col("effective_to") >= t)
                         & (F.col("deleted_flg") == LIVE)).select(*spec.keys, *spec.tracked, "effective_from")


def scd2_history_as_of(spark: SparkSession, folder: str,
                       instant: _dt.datetime = _dt.datetime(2024, 2, 6, 0, 0, 0)) -> DataFrame:
    """The state of the source as the history remembers it at ``instant``."""
    return as_of(_replayed(spark, folder).history(), instant)
