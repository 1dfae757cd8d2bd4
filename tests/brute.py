"""Straightforward single-machine versions of the operators, for comparisons in tests."""

from __future__ import annotations

from collections import defaultdict

ORDER = ("arrival_ms", "seq", "sensor", "kafka_partition")


def record_key(row: dict):
    return tuple(row[c] for c in ORDER)


def fold_stats(rows: list[dict], gap_ms: int = 5000) -> list[dict]:
    """The per-user fold, one record at a time, in record order."""
    out = []
    by_user = defaultdict(list)
    for row in rows:
        if row["user_id"] is not None:
            by_user[row["user_id"]].append(row)
    for _user, items in by_user.items():
        items.sort(key=record_key)
        count = elapsed = burst = 0
        prev = None
        for i, row in enumerate(items):
            gap = 0 if prev is None else row["arrival_ms"] - prev
            if i == 0:
                count, elapsed, reset = 1, 0, False
            elif gap >= gap_ms:
                count, elapsed, reset = 0, 0, True
                burst += 1
            else:
                count, elapsed, reset = count + 1, elapsed + (gap + 5) // 10, False
            out.append({**row, "gap_ms": gap, "is_reset": reset, "burst_no": burst, "count": count,
                        "elapsed_cs": elapsed, "rate": (count * 100.0 / elapsed) if elapsed else None})
            prev = row["arrival_ms"]
    return out


def roster(rows: list[dict]) -> list[tuple[int, tuple[str, ...]]]:
    first = {}
    for row in rows:
        if row["user_id"] is None:
            continue
        key = record_key(row)
        if row["user_id"] not in first or key < first[row["user_id"]][0]:
            first[row["user_id"]] = (key, row["arrival_ms"])
    ordered = sorted(first.items(), key=lambda kv: (kv[1][0], kv[0]))
    out, seen = [], []
    for user, (_key, arrival) in ordered:
        seen.append(user)
        out.append((arrival, tuple(sorted(seen, key=lambda s: s.encode("utf-8")))))
    return out
