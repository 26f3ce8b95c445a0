"""Heuristic bot detection scores for user accounts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, lit, xxhash64

from playmart.functions.times import HOUR_MS, ms_of_day, utc_date
from playmart.operators.events import event_digest
from playmart.operators.ordered import distinct_within, detect_hot_groups
from playmart.operators.plays import sequence_starts
from playmart.operators.skew import skew_join
from playmart.sources.scratch import materialize

# A metric based on this many starts or gaps gets half weight; larger samples approach full weight.
HALF_WEIGHT_OBSERVATIONS = 10
BOT_SCORE_THRESHOLD = 0.5


class Signal(NamedTuple):
    """A metric whose contribution scales linearly from 0 at ``human`` to the full ``weight`` at ``machine`` and beyond.

    ``evidence`` names the sample size column for metrics that are unreliable with few observations.
    """

    measure: str
    human: float
    machine: float
    weight: float
    evidence: str | None = None

    def strength(self) -> str:
        normalized = (
            f"(double({self.measure}) - {self.human}) / {self.machine - self.human}"
        )
        shrinkage = (
            f"1 / (1 + pow({self.evidence} / {HALF_WEIGHT_OBSERVATIONS}, 2))"
            if self.evidence
            else "0"
        )
        return f"least(greatest(coalesce({normalized}, 0), 0), 1) * (1 - {shrinkage})"


SIGNALS = {
    "regular_timing": Signal("gap_variation", 0.3, 0.05, 0.7, "gaps"),
    "one_track": Signal("top_track_share", 0.5, 0.9, 0.5, "starts"),
    "looping": Signal("replay_share", 0.35, 0.8, 0.6, "gaps"),
    "never_sleeps": Signal("peak_daily_hours", 14, 22, 0.6),
    "high_volume": Signal("peak_daily_events", 400, 1500, 0.5),
    "many_devices": Signal("peak_daily_devices", 4, 10, 0.6),
    "address_hopping": Signal("addresses", 30, 200, 0.4),
    "only_crowded_addresses": Signal("address_accounts", 10, 100, 0.3),
    "no_profile": Signal("int(NOT has_profile)", 0, 1, 0.15),
}


def compute_bot_scores(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per account in the log, with its metrics, a ``bot_score`` from 0 to 1 and the ``reasons`` for it.

    No labelled training data exists, so the score is a noisy-OR: the probability that at least one independent
    signal is correct. Each signal can be explained to the account owner. Redelivered events are ignored.
    """
    profile_flags = profiles.select("user_id", lit(True).alias("has_profile"))
    accounts = (
        _compute_device_metrics(events)
        .join(_compute_start_metrics(events), "user_id", "left")
        .join(profile_flags, "user_id", "left")
        .fillna({"starts": 0, "gaps": 0, "has_profile": False})
    )
    human_probability = " * ".join(
        f"(1 - {signal.weight} * {signal.strength()})" for signal in SIGNALS.values()
    )
    reasons = (
        f"if({signal.strength()} > 0, '{name}', NULL)"
        for name, signal in SIGNALS.items()
    )
    return accounts.selectExpr(
        "*",
        f"1 - {human_probability} AS bot_score",
        f"bot_score >= {BOT_SCORE_THRESHOLD} AS is_suspect",
        f"concat_ws(',', {', '.join(reasons)}) AS reasons",
    )


def _compute_start_metrics(events: DataFrame) -> DataFrame:
    agg_exprs = {
        "starts": "count(*)",
        "replays": "count_if(prev_track_id = track_id)",
        "gaps": "count(gap_us)",
        "gap_s": "sum(gap_us / 1e6)",
        "gap_squares": "sum(pow(gap_us / 1e6, 2))",
    }
    by_track = sequence_starts(events).groupBy("user_id", "track_id")
    track_stats = by_track.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    user_stats = track_stats.groupBy("user_id").agg(
        F.max("starts").alias("top_starts"), *(F.sum(c).alias(c) for c in agg_exprs)
    )
    # Coefficient of variation (standard deviation / mean) of the gaps between starts.
    variation = (
        "try_divide(sqrt(greatest(gaps * gap_squares - gap_s * gap_s, 0)), gap_s)"
    )
    return user_stats.selectExpr(
        "user_id",
        "starts",
        "gaps",
        f"{variation} AS gap_variation",
        "top_starts / starts AS top_track_share",
        "try_divide(replays, gaps) AS replay_share",
    )


def _compute_device_metrics(events: DataFrame) -> DataFrame:
    hour_bitmask = F.expr("bit_or(shiftleft(1, hour))").alias("hours")
    device_activity = materialize(
        events.filter("user_id IS NOT NULL")
        .select(
            "user_id",
            "event_ts",
            "ipv4",
            xxhash64("user_agent").alias("agent"),
            event_digest().alias("digest"),
        )
        .transform(distinct_within, detect_hot_groups(events, "user_id"))
        .withColumn("hour", (ms_of_day("event_ts") / HOUR_MS).cast("int"))
        .groupBy("user_id", utc_date("event_ts").alias("day"), "ipv4", "agent")
        .agg(count("event_ts").alias("events"), hour_bitmask)
    )
    daily_stats = device_activity.groupBy("user_id", "day").agg(
        F.sum("events").alias("events"),
        bit_count(bit_or("hours")).alias("hours"),
        F.expr("count_if(day IS NOT NULL AND ipv4 IS NOT NULL)").alias("devices"),
    )
    daily_peaks = daily_stats.groupBy("user_id").agg(
        *(F.max(c).alias(f"peak_daily_{c}") for c in ("events", "hours", "devices"))
    )
    user_ips = device_activity.filter("ipv4 != ''").select("user_id", "ipv4").distinct()
    # Use each account's least-shared IP: real users share carrier NAT addresses too, but also have a home IP.
    ip_stats = (
        skew_join(user_ips, user_ips.groupBy("ipv4").count(), "ipv4")
        .groupBy("user_id")
        .agg(count("*").alias("addresses"), F.min("count").alias("address_accounts"))
    )
    return daily_peaks.join(ip_stats, "user_id", "left").fillna(0)
