"""Naive row-by-row reference implementations used to verify the optimized operators."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Session(NamedTuple):
    first_seq: int
    key: object
    start: int
    end: int
    rows: int
    bridges: int


def replay_late_sessions(
    rows: Iterable[tuple], gap: int, delay: int, lateness: int
) -> list[Session]:
    """Build session windows from ``(seq, key, time)`` rows, processing one row at a time in arrival order."""
    sessions_by_key = defaultdict(list)
    max_event_time = float("-inf")
    for seq, key, time in sorted(rows):
        if time is None:
            continue
        expiry_cutoff = max_event_time - delay - lateness
        max_event_time = max(max_event_time, time)
        overlapping = [
            s
            for s in sessions_by_key[key]
            if s.end > expiry_cutoff and s.start - gap <= time <= s.end
        ]
        to_merge = [
            *overlapping,
            Session(seq, key, time, time + gap, 1, int(len(overlapping) > 1)),
        ]
        first_seqs, _, starts, ends, counts, bridges = zip(*to_merge, strict=True)
        if max(ends) > expiry_cutoff:
            merged = Session(
                min(first_seqs), key, min(starts), max(ends), sum(counts), sum(bridges)
            )
            sessions_by_key[key] = [
                *(s for s in sessions_by_key[key] if s not in overlapping),
                merged,
            ]
    return [session for sessions in sessions_by_key.values() for session in sessions]


def replay_session_firings(
    rows: Iterable[tuple], gap: int, delay: int, lateness: int
) -> list[tuple]:
    """Return each session firing for ``(seq, key, time)`` rows, with its row count and how many firings it replaces."""
    sessions, firings, watermark = [], [], float("-inf")

    def emit_firing(session: dict, firing_type: str) -> None:
        bounds = session["start"], session["end"]
        firings.append(
            (
                session["last_seq"],
                session["key"],
                *bounds,
                firing_type,
                session["rows"],
                session["published"],
            )
        )
        session.update(published=1, is_open=False)

    def close_sessions(cutoff: float) -> None:
        for session in sessions:
            if session["is_open"] and session["end"] <= cutoff:
                emit_firing(session, "on_time")

    for seq, key, time in sorted(row for row in rows if row[2] is not None):
        sessions = [s for s in sessions if s["end"] + lateness > watermark]
        overlapping = [
            s
            for s in sessions
            if s["key"] == key and s["start"] - gap <= time <= s["end"]
        ]
        merged = {
            "key": key,
            "last_seq": seq,
            "start": min([time, *(s["start"] for s in overlapping)]),
            "end": max([time + gap, *(s["end"] for s in overlapping)]),
            "rows": 1 + sum(s["rows"] for s in overlapping),
            "published": sum(s["published"] for s in overlapping),
            "is_open": True,
        }
        if merged["end"] + lateness > watermark:
            sessions = [*(s for s in sessions if s not in overlapping), merged]
            if merged["end"] <= watermark:
                emit_firing(merged, "late")
        close_sessions(watermark := max(watermark, time - delay))
    close_sessions(float("inf"))
    return firings


def shortest_float_text(value: float) -> str:
    """Format a 32-bit float as its shortest round-trip decimal string, using NumPy."""
    float32_value = np.float32(value)
    if not np.isfinite(float32_value):
        return str(value).replace("nan", "NaN").replace("inf", "Infinity")
    if float32_value == 0 or 1e-3 <= abs(float(float32_value)) < 1e7:
        return np.format_float_positional(float32_value, trim="0")
    mantissa, exponent = np.format_float_scientific(float32_value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"
