"""Replay of every requested run, in order, into one lake.

Runs depend on each other only through the cursor and the set of loaded
keys, so the replay is a loop over the run schedule (a control table, one
row per requested run) in which every step is a Spark job over the runs'
data. Work that does not depend on earlier runs is done once, in bulk, for
all runs: the raw archive (written first), typing, the rejects and the
per-run counts.

Consecutive incremental runs are then settled together. When no key of such
a group arrives with two different creation times, a key loaded by one run
of the group sits at or before the cursor of every later run, so the later
runs can only differ by the cursor, and each run's cursor is the running
maximum of the earlier runs' largest eligible pairs. One aggregate gives
those maxima, a second the per-run counts after the cursor, and the whole
group's rows are staged, appended and logged in three more jobs, instead of
four or five jobs per run. The group stops before the first run that would
exceed its cap; that run, every forced run (backfill, reset, first load) and
any group that fails the check are run one at a time with the same code as a
single ingest run, so the result is the same as running every run alone.

The keys loaded so far are kept as a union of the staged batches (small
file scans), merged into a reliable checkpoint every few additions, so a run
does not rescan the table's many small appended files.

The replay can be stopped at any point and started again: what was being
appended is completed with its ledger rows, runs in the ledger are skipped, and
the cursor resumes from the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicdesk.functions.filters import open_status, pair_greater
from civicdesk.operators.dedupe import newest_per_key
from civicdesk.operators.normalize import typed_records
from civicdesk.operators.windows import new_rows_only
from civicdesk.plans.ingest import (
    LEDGER_COLUMNS,
    Cursor,
    Ingest,
    RunOutcome,
    RunSpec,
    reject_reason,
    reject_rows,
)
from civicdesk.plans.runs import resolve_run_parameters
from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.sources.lake import RequestLake, write_archive

MERGE_EVERY = 16

GROUP_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("run_time", T.TimestampNTZType(), False),
    ]
)

GROUP_CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("cursor_ts", T.TimestampNTZType(), False),
        T.StructField("cursor_key", T.StringType(), False),
    ]
)


class KnownKeys:
    """The set of loaded keys during a sequence of runs.

    Each addition is a staged batch (a small file scan), so the set's plan is
    a union of scans rather than a chain that refers back to earlier versions
    of itself; every few additions the pieces are merged into one checkpoint.
    """

    def __init__(self, initial: DataFrame, merge_every: int = MERGE_EVERY):
        self.merge_every = merge_every
        base = initial.select("unique_key").where(F.col("unique_key").isNotNull()).distinct()
        self.pieces = [base.checkpoint(eager=True)]
        self.df = self.pieces[0]

    def _union(self) -> DataFrame:
        merged = self.pieces[0]
        for piece in self.pieces[1:]:
            merged = merged.unionByName(piece)
        return merged

    def add(self, keys: DataFrame) -> None:
        """Add a batch's keys to the set."""
        self.pieces.append(keys.select("unique_key"))
        if len(self.pieces) > self.merge_every:
            self.pieces = [self._union().repartition("unique_key").checkpoint(eager=True)]
        self.df = self._union()


def run_schedule(runs: DataFrame) -> list[RunSpec]:
    """The run requests in request order (ties by run id) as effective parameters."""
    params = resolve_run_parameters(runs).join(runs.select("run_id", "requested_at"), "run_id")
    ordered = params.orderBy(F.col("requested_at").asc_nulls_last(), F.col("run_id").asc())
    return [
        RunSpec(row.run_id, row.run_time if row.valid else None, row.force, row.max_records, row.lookback_days)
        for row in ordered.collect()
    ]


def _pair(cursor: Cursor | None) -> tuple | None:
    return None if cursor is None else (cursor.ts, cursor.key)


class Replay:
    """State of one replay: the lake, the staged typed records and the loop state."""

    def __init__(self, spark: SparkSession, lake: RequestLake, group_runs: bool = True):
        self.spark = spark
        self.lake = lake
        self.ingest = Ingest(spark, lake)
        self.group_runs = group_runs

    def prepare(self, raw: DataFrame, runs: DataFrame) -> None:
        """Archive, type and file rejects for every valid run, once."""
        spark, lake = self.spark, self.lake
        self.schedule = run_schedule(runs)
        params = resolve_run_parameters(runs).where(F.col("valid")).select("run_id", "run_date")
        fetched = raw.join(params, "run_id", "inner").select("record", "run_date", "run_id")
        write_archive(fetched, lake.archive_path)
        # Typing reads the same durable input the archive was written from;
        # one flat staged copy sorted by run lets each run's read skip the
        # row groups of other runs.
        typed = typed_records(fetched, keep=["run_id", "record"]).withColumn("reason", reject_reason())
        staged = self.ingest.stage(typed.hint("rebalance", "run_id").sortWithinPartitions("run_id"), "typed")
        self.ingest.write_rejects(reject_rows(staged), f"replay-{min((spec.run_id for spec in self.schedule), default=0)}")
        self.counts = {
            row.run_id: (row.fetched, row.rejected)
            for row in staged.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("fetched"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            .collect()
        }
        self.loadable = staged.where(F.col("reason").isNull()).select("run_id", *REQUEST_COLUMNS)
        # Runs holding a key that arrives with two different creation times are
        # never settled in a group.
        open_rows = self.loadable.where(open_status())
        shifting = open_rows.groupBy("unique_key").agg(F.count_distinct("created_date").alias("n")).where(F.col("n") > 1)
        self.unsettled = {
            row.run_id for row in open_rows.join(shifting.select("unique_key"), "unique_key", "left_semi").select("run_id").distinct().collect()
        }

    def run(self, raw: DataFrame, runs: DataFrame) -> DataFrame:
        """Replay every run not yet in the ledger; returns the ledger."""
        ingest = self.ingest
        ingest.finish_stopped()
        self.prepare(raw, runs)
        committed = {row.run_id for row in ingest.ledger().select("run_id").collect()}
        cursor = ingest.resume_cursor()
        self.known = KnownKeys(self.lake.read())
        schedule = self.schedule
        i = 0
        while i < len(schedule):
            spec = schedule[i]
            if spec.run_id in committed:
                i += 1
                continue
            if not spec.valid:
                ingest.record(RunOutcome(spec.run_id, "failed", None, None, cursor=cursor), i)
                i += 1
                continue
            groupable = self.group_runs and not spec.force and cursor is not None
            if groupable:
                end = i
                while (
                    end < len(schedule)
                    and schedule[end].run_id not in committed
                    and not (schedule[end].valid and schedule[end].force)
                    and schedule[end].run_id not in self.unsettled
                ):
                    end += 1
                if end - i > 1:
                    handled, cursor = self.settle_group(i, end, cursor)
                    i += handled
                    if handled:
                        continue
            cursor = self.single(i, spec, cursor).cursor
            i += 1
        return ingest.ledger()

    def single(self, seq: int, spec: RunSpec, cursor: Cursor | None) -> RunOutcome:
        """Run one schedule entry alone, with the same steps as a single ingest run."""
        fetched, rejected = self.counts.get(spec.run_id, (0, 0))
        if fetched - rejected == 0:
            mode = "initial" if spec.force or cursor is None else "incremental"
            outcome = RunOutcome(spec.run_id, mode, spec.run_time, spec.window_start, fetched, rejected, cursor=cursor)
        else:
            candidates = self.loadable.where(F.col("run_id") == F.lit(spec.run_id))
            outcome = self.ingest.prepare(candidates, spec, cursor, known=self.known.df)
            outcome.fetched, outcome.rejected = fetched, rejected
            if outcome.written:
                self.ingest.commit([outcome], outcome.extra["path"], [seq])
                self.known.add(outcome.extra["batch"])
                return outcome
        self.ingest.record(outcome, seq)
        return outcome

    def settle_group(self, start: int, end: int, cursor: Cursor) -> tuple[int, Cursor]:
        """Settle incremental runs schedule[start:end] together, up to the first capped one.

        Returns how many runs were settled (the capped run included) and the
        cursor after them.
        """
        spark = self.spark
        members = [(seq, self.schedule[seq]) for seq in range(start, end)]
        valid = [(seq, spec) for seq, spec in members if spec.valid]
        runs = spark.createDataFrame([(spec.run_id, spec.run_time) for _, spec in valid], GROUP_RUN_SCHEMA)
        candidates = new_rows_only(
            self.loadable.where(open_status())
            .join(F.broadcast(runs), "run_id")
            .where(F.col("created_date") <= F.col("run_time")),
            self.known.df,
        )
        largest = {
            row.run_id: (row.m.created_date, row.m.unique_key)
            for row in candidates.groupBy("run_id").agg(F.max(F.struct("created_date", "unique_key")).alias("m")).collect()
        }
        before: dict[int, tuple] = {}
        position = _pair(cursor)
        for _, spec in valid:
            before[spec.run_id] = position
            top = largest.get(spec.run_id)
            if top is not None and top > position:
                position = top
        cursors = spark.createDataFrame(
            [(run_id, ts, key) for run_id, (ts, key) in before.items()], GROUP_CURSOR_SCHEMA
        )
        eligible = newest_per_key(
            candidates.join(F.broadcast(cursors), "run_id").where(
                pair_greater(F.col("created_date"), F.col("unique_key"), F.col("cursor_ts"), F.col("cursor_key"))
            ),
            key=["run_id", "unique_key"],
            columns=["run_id", *REQUEST_COLUMNS],
        )
        counts = {row.run_id: row.n for row in eligible.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}

        settled: list[tuple[int, RunSpec]] = []
        capped: tuple[int, RunSpec] | None = None
        for seq, spec in members:
            if spec.valid and spec.max_records is not None and counts.get(spec.run_id, 0) > spec.max_records:
                capped = (seq, spec)
                break
            settled.append((seq, spec))
        batch_path = None
        written_runs = [spec.run_id for _, spec in settled if spec.valid and counts.get(spec.run_id, 0)]
        if written_runs:
            batch = eligible.where(F.col("run_id").isin(written_runs)).select(*REQUEST_COLUMNS)
            batch_path = self.ingest.new_stage_path(f"group-{start}")
            staged = self.ingest.stage(batch, path=batch_path)

        outcomes = []
        running = cursor
        for seq, spec in settled:
            if not spec.valid:
                outcomes.append(RunOutcome(spec.run_id, "failed", None, None, cursor=running))
                continue
            fetched, rejected = self.counts.get(spec.run_id, (0, 0))
            written = counts.get(spec.run_id, 0)
            top = largest.get(spec.run_id)
            if written and top is not None and top > _pair(running):
                running = Cursor(*top)
            outcome = RunOutcome(
                spec.run_id, "incremental", spec.run_time, spec.window_start, fetched, rejected, written, False, running
            )
            outcomes.append(outcome)
        if outcomes:
            self.ingest.commit(outcomes, batch_path, [seq for seq, _ in settled])
        if batch_path:
            self.known.add(staged)
        handled = len(settled)
        if capped is not None:
            seq, spec = capped
            running = self.single(seq, spec, running).cursor
            handled += 1
        return handled, running


def replay_runs(
    spark: SparkSession, lake: RequestLake, raw: DataFrame, runs: DataFrame, group_runs: bool = True
) -> DataFrame:
    """Replay every run request over its fetched records; returns the ledger."""
    return Replay(spark, lake, group_runs).run(raw, runs)


def replay_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger in its reporting columns."""
    return ledger.select(*LEDGER_COLUMNS)
