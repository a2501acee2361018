"""Cooldown for mentor alerts: each sent alert suppresses subsequent alerts for a fixed period.

Whether an alert is sent depends on the last sent alert, which no window function can express.
Spark numbers and prunes each group's alerts, and a small numpy helper traverses the sequence of
sent alerts. A group's days are processed in parallel in two passes: first from every candidate
for the day's first sent alert, and then, once state is resolved across days, from the actual one.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.times import DAY_SECONDS, MICROS_PER_SECOND, period_number
from classpulse.operators.frames import null_safe_join, union
from classpulse.operators.insights import STORED_ORDER
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.schemas import to_ddl

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_KEY_SCHEMA = {"mentor_id": "string", "section": "string"}
# A group's last sent alert. `place` is the negated count of alerts suppressed since then.
LAST_SENT_SCHEMA = {
    **GROUP_KEY_SCHEMA,
    "place": "bigint",
    "at": "bigint",
    "critical": "boolean",
}

_DAY_SEED_SCHEMA = {**LAST_SENT_SCHEMA, "day": "bigint"}
_CANDIDATE_SCHEMA = {
    **_DAY_SEED_SCHEMA,
    "last_place": "bigint",
    "last_at": "bigint",
    "last_critical": "boolean",
}
_SENT_SCHEMA = {**GROUP_KEY_SCHEMA, "place": "bigint", "held_before": "bigint"}


def _to_numpy_arrays(alerts: pa.Table, *columns: str) -> list[np.ndarray]:
    return [alerts[name].to_numpy() for name in columns]


def _find_next_sent_indices(
    timestamps: np.ndarray, critical: np.ndarray, cooldown_micros: int
) -> np.ndarray:
    """Return each alert's next sent index, assuming it is sent, or the array length if none."""
    after_cooldown = np.searchsorted(timestamps, timestamps + cooldown_micros)
    next_critical = np.append(np.flatnonzero(critical), len(timestamps))[
        np.cumsum(critical)
    ]
    return np.where(critical, after_cooldown, np.minimum(after_cooldown, next_critical))


def _select_sent_alerts(cooldown_micros: int, alerts: pa.Table) -> pa.Table:
    """Return sent alerts and the count suppressed before each, assuming the first is sent."""
    alerts = alerts.sort_by("place")
    next_indices = _find_next_sent_indices(
        *_to_numpy_arrays(alerts, "at", "critical"), cooldown_micros
    )
    sent_indices = [0]
    while next_indices[sent_indices[-1]] < len(alerts):
        sent_indices.append(next_indices[sent_indices[-1]])
    sent = alerts.take(sent_indices)
    suppressed_counts = np.diff(sent["place"].to_numpy(), prepend=0) - 1
    sent = sent.append_column("held_before", pa.array(suppressed_counts)).filter(
        sent["undecided"]
    )
    return sent.select(list(_SENT_SCHEMA))


def _find_first_alert_candidates(cooldown_micros: int, alerts: pa.Table) -> pa.Table:
    """Return candidates for a day's first sent alert, each with the resulting last sent alert."""
    alerts = alerts.sort_by("place")
    timestamps, critical = _to_numpy_arrays(alerts, "at", "critical")
    next_indices = _find_next_sent_indices(timestamps, critical, cooldown_micros)
    last_indices = np.where(
        next_indices < len(timestamps), next_indices, np.arange(len(timestamps))
    )
    while not np.array_equal(last_indices, last_indices[last_indices]):
        last_indices = last_indices[last_indices]
    count = np.searchsorted(timestamps, timestamps[0] + cooldown_micros) + 1
    candidates = alerts.select(list(_DAY_SEED_SCHEMA))[:count]
    last_alerts = alerts.take(last_indices[:count])
    for name in ("place", "at", "critical"):
        candidates = candidates.append_column(f"last_{name}", last_alerts[name])
    return candidates


def _resolve_day_seeds(
    cooldown_micros: int, candidates: pa.Table, prior_state: pa.Table
) -> pa.Table:
    """Return the last alert sent before each of a group's days."""
    candidates = candidates.sort_by("place")
    days, timestamps, critical = _to_numpy_arrays(candidates, "day", "at", "critical")
    last_sent = prior_state.to_pylist()[0] if len(prior_state) else None
    seeds = []
    for day, start, count in zip(
        *np.unique(days, return_index=True, return_counts=True)
    ):
        eligible = np.arange(start, start + count)
        if last_sent:
            seeds.append({**last_sent, "day": day})
            eligible = eligible[
                (timestamps[eligible] >= last_sent["at"] + cooldown_micros)
                | (critical[eligible] & (not last_sent["critical"]))
            ]
        if len(eligible):
            first_sent = candidates.slice(eligible[0], 1).to_pylist()[0]
            last_sent = {
                name: first_sent.get(f"last_{name}", first_sent[name])
                for name in LAST_SENT_SCHEMA
            }
    return pa.Table.from_pylist(seeds, candidates.select(list(_DAY_SEED_SCHEMA)).schema)


def number_alerts(alerts: DataFrame) -> DataFrame:
    """Number alerts per mentor and section in `place`, and add `at` and `critical`."""
    annotated = alerts.selectExpr(
        "*", "unix_micros(created_at) AS at", "severity <=> 'CRITICAL' AS critical"
    )
    return SkewAwareWindow(annotated, list(GROUP_KEY_SCHEMA), STORED_ORDER).numbered(
        "place"
    )


def with_suppressed_count(
    alerts: DataFrame, last_sent: DataFrame, cooldown_seconds: int = 300
) -> DataFrame:
    """Add `held_before`: null if suppressed, else the count suppressed since the last sent alert.

    An alert is sent if the cooldown has expired, or if it is critical and the last sent one wasn't.
    `alerts` must come from `number_alerts`, and `last_sent` holds each group's prior state.
    """
    if cooldown_seconds <= 0:
        raise ValueError("wait_seconds must be positive.")
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    # Among alerts with the same timestamp, only the first and the first critical one can be sent.
    candidates = (
        alerts.withColumn("day", period_number("created_at", DAY_SECONDS))
        .groupBy(*GROUP_KEY_SCHEMA, "day", "at", "critical")
        .agg(F.expr("min(place) AS place"))
    )
    by_day = candidates.groupBy(*GROUP_KEY_SCHEMA, "day")
    first_candidates = by_day.applyInArrow(
        lambda table: _find_first_alert_candidates(cooldown_micros, table),
        to_ddl(_CANDIDATE_SCHEMA),
    )
    cogrouped = first_candidates.groupBy(*GROUP_KEY_SCHEMA).cogroup(
        last_sent.groupBy(*GROUP_KEY_SCHEMA)
    )
    seeds = cogrouped.applyInArrow(
        lambda table, prior_state: _resolve_day_seeds(
            cooldown_micros, table, prior_state
        ),
        to_ddl(_DAY_SEED_SCHEMA),
    )
    sent = (
        union(candidates.selectExpr("*", "true AS undecided"), seeds)
        .groupBy(*GROUP_KEY_SCHEMA, "day")
        .applyInArrow(
            lambda table: _select_sent_alerts(cooldown_micros, table),
            to_ddl(_SENT_SCHEMA),
        )
    )
    return null_safe_join(alerts, sent, [*GROUP_KEY_SCHEMA, "place"], "left")


def update_last_sent(processed_alerts: DataFrame, last_sent: DataFrame) -> DataFrame:
    """Return each group's cooldown state, updated with the output of `with_suppressed_count`."""
    combined = union(
        processed_alerts.selectExpr(
            *LAST_SENT_SCHEMA, "held_before IS NOT NULL AS sent"
        ),
        last_sent.selectExpr(*LAST_SENT_SCHEMA, "true AS sent"),
    )
    return (
        combined.groupBy(*GROUP_KEY_SCHEMA)
        .agg(
            F.expr("max(IF(sent, struct(place, at, critical), NULL)) AS alert"),
            F.expr("greatest(max(place), 0) AS seen"),
        )
        .selectExpr(
            *GROUP_KEY_SCHEMA,
            "alert.place - seen AS place",
            "alert.at",
            "alert.critical",
        )
    )
