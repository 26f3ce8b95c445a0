"""Deliver events to a streaming job in landing order, regardless of input file order.

A watermark silently skips rows that arrive too late, and exported files may be unsorted. Pending events are
therefore split into ranges of landing hours, and the job receives one range per batch, oldest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_micros, xxhash64

from playmart.functions.times import HOUR_US
from playmart.sources.files import Folder
from playmart.sources.scratch import materialize, scratch_scope
from playmart.streaming.runner import (
    MAX_CLOCK_SKEW_HOURS,
    StreamRun,
    filter_timely_events,
)


class OutOfOrder(RuntimeError):
    """Raised when valid events arrive for a time range the stream has already finalized. None are processed."""


class _LandingPeriod(NamedTuple):
    last_landed_us: int
    rows: int
    first_event_us: int


def run_in_landing_order(
    events: DataFrame, run: StreamRun, job: Callable[[DataFrame, StreamRun], None]
) -> None:
    """Run a job on the events that pass ``filter_timely_events``, in batches of at most ``run.batch_rows`` or one hour.

    The job is called with the ordered stream once per batch, and resumes from its checkpoint.
    """
    staging_dir = run.folder("feed")
    progress_dir = run.folder("progress")

    def process_staged_ranges() -> None:
        # A range is staged once its marker exists, and committed once ``progress_dir`` has a matching marker.
        for marker in staging_dir.find("_range_*"):
            if not progress_dir.holds(
                commit_marker := marker.removeprefix("_range_").replace("_", "/")
            ):
                ordered_events = run.spark.readStream.schema(events.schema).parquet(
                    staging_dir.uri
                )
                job(ordered_events, StreamRun(run.spark, f"{run.path}/job"))
                progress_dir.mark(commit_marker)

    def dispatch_batch(pending: DataFrame, batch_id: int) -> None:
        process_staged_ranges()
        if (
            high_water_mark_us := _read_high_water_mark(progress_dir, batch_id)
        ) is not None:
            pending = pending.filter(unix_micros("landed_at") > high_water_mark_us)
        # Pending events usually fit in one range, so stage them directly and collect metrics during the write.
        observation = Observation()
        pending.observe(observation, *_build_period_aggregates()).write.parquet(
            staging_dir.uri, mode="overwrite"
        )
        staged = run.spark.read.schema(events.schema).parquet(staging_dir.uri)
        periods = _collect_landing_periods(
            staged, _LandingPeriod(**observation.get), run.batch_rows
        )
        _validate_landing_order(periods, run.folder("landed"), batch_id)
        with scratch_scope():
            for last_landed_us in _stage_hour_ranges(
                staged, staging_dir, periods, run.batch_rows
            ):
                staging_dir.mark(f"_range_{batch_id}_{last_landed_us}")
                process_staged_ranges()

    run.run(filter_timely_events(events).writeStream.foreachBatch(dispatch_batch))


def _build_period_aggregates() -> list[Column]:
    aggs = F.max(unix_micros("landed_at")), count("*"), F.min(unix_micros("event_ts"))
    return [agg.alias(name) for agg, name in zip(aggs, _LandingPeriod._fields)]


def _collect_landing_periods(
    events: DataFrame, full_period: _LandingPeriod, max_rows: int
) -> list[_LandingPeriod]:
    """Collect statistics for each landing hour, in order. The result size is bounded by the time range.

    If all events fit in one batch, return a single period without scanning them.
    """
    if full_period.rows <= max_rows:
        return [full_period] if full_period.rows else []
    hourly_stats = events.groupBy(floor(unix_micros("landed_at") / HOUR_US)).agg(
        *_build_period_aggregates()
    )
    return sorted(_LandingPeriod(*row[1:]) for row in hourly_stats.collect())


def _read_high_water_mark(marker_dir: Folder, batch_id: int) -> int | None:
    return max(
        (int(name.partition("/")[2]) for name in marker_dir.find(f"{batch_id}/[!.]*")),
        default=None,
    )


def _validate_landing_order(
    periods: list[_LandingPeriod], marker_dir: Folder, batch_id: int
) -> None:
    """Raise if an event trails the previous landing high-water mark by more than the allowed skew, else advance it."""
    candidate_marks = [period.last_landed_us for period in periods[-1:]]
    if (
        previous_mark_us := _read_high_water_mark(marker_dir, batch_id - 1)
    ) is not None:
        if any(
            period.first_event_us < previous_mark_us - MAX_CLOCK_SKEW_HOURS * HOUR_US
            for period in periods
        ):
            raise OutOfOrder(
                "new files hold events of a time that is closed; start the stream afresh to count them"
            )
        candidate_marks.append(previous_mark_us)
    if candidate_marks:
        marker_dir.mark(f"{batch_id}/{max(candidate_marks)}")


def _stage_hour_ranges(
    events: DataFrame, staging_dir: Folder, periods: list[_LandingPeriod], max_rows: int
) -> Iterator[int]:
    """Split the events in ``staging_dir`` into hour ranges. Stage each in turn and yield its latest landing time."""
    range_ends, row_count = [], 0
    for period in periods:
        if range_ends and row_count + period.rows <= max_rows:
            range_ends[-1], row_count = period.last_landed_us, row_count + period.rows
        else:
            range_ends.append(period.last_landed_us)
            row_count = period.rows
    if len(range_ends) <= 1:
        yield from range_ends
        return
    # Range-partition by landing time so that each range reads only its own row groups.
    events = events.withColumn("landed_us", unix_micros("landed_at"))
    events = materialize(
        events.repartitionByRange("landed_us", xxhash64(*events.columns))
    )
    for start_us, end_us in pairwise([None, *range_ends]):
        remaining = (
            events if start_us is None else events.filter(col("landed_us") > start_us)
        )
        remaining.filter(col("landed_us") <= end_us).drop("landed_us").write.parquet(
            staging_dir.uri, mode="overwrite"
        )
        yield end_us
