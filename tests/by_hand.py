"""Row-by-row Python reference implementations of rules that can't be expressed in SQL."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def sort_and_deduplicate_events(events: Iterable[dict]) -> list[dict]:
    """Deduplicate events by `seq` and sort them by event time, then arrival order."""
    return sorted(
        {row["seq"]: row for row in events}.values(), key=lambda e: (e["ts"], e["seq"])
    )


def expected_sent_alerts(
    insights: list[dict], cooldown_seconds: int = 300
) -> list[tuple[int, int]]:
    """Return each sent alert's ID and the number of alerts the cooldown suppressed before it."""
    last_sent = {}
    suppressed_counts = defaultdict(int)
    sent = []
    for alert in sorted(
        insights, key=lambda row: (row["created_at"], row["insight_id"])
    ):
        if alert["type"] != "MENTOR_ALERT" or alert["mentor_id"] is None:
            continue
        group_key = alert["mentor_id"], alert["section"]
        if (
            group_key not in last_sent
            or (
                alert["created_at"] - last_sent[group_key]["created_at"]
            ).total_seconds()
            >= cooldown_seconds
            or alert["severity"] == "CRITICAL" != last_sent[group_key]["severity"]
        ):
            sent.append((alert["insight_id"], suppressed_counts.pop(group_key, 0)))
            last_sent[group_key] = alert
        else:
            suppressed_counts[group_key] += 1
    return sorted(sent)
