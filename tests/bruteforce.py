"""Record-at-a-time definitions of the ordered operators, in plain Python.

Each takes rows already decoded (dicts) and replays them in arrival order,
exactly as the rules are stated, for comparison with the Spark jobs.
"""

from __future__ import annotations

from collections import defaultdict


def by_partition(rows):
    parts = defaultdict(list)
    for r in rows:
        parts[r["partition"]].append(r)
    for p in parts.values():
        p.sort(key=lambda r: r["offset"])
    return parts


def event_times(rows, instant_ms):
    """rows: partition, offset, text (or None); instant_ms(text) -> ms or raises ValueError."""
    out = {}
    for part in by_partition(rows).values():
        clock = None
        for r in part:
            if r["text"] is None:
                pay = None
            else:
                try:
                    pay = instant_ms(r["text"])
                except ValueError:
                    continue
            t = pay if pay is not None else clock
            if t is None:
                continue
            out[(r["partition"], r["offset"])] = (t, "payload" if pay is not None else "clock")
            if pay is not None:
                clock = pay if clock is None else max(clock, pay)
    return out


def stream_times(rows, time_key="ms"):
    """Stream time at each row: the largest time so far in its partition, row included."""
    out = {}
    for part in by_partition(rows).values():
        st = None
        for r in part:
            st = r[time_key] if st is None else max(st, r[time_key])
            out[(r["partition"], r["offset"])] = st
    return out


def windowed(rows, size, step, grace):
    st = stream_times(rows)
    counts = defaultdict(int)
    for r in rows:
        t = r["ms"]
        s = (t // step) * step
        while s > t - size:
            if s + size + grace > st[(r["partition"], r["offset"])]:
                counts[(r["key"], s)] += 1
            s -= step
    return dict(counts)


def sessions(rows, gap):
    out = {}
    per_key = defaultdict(list)
    for r in rows:
        per_key[r["key"]].append(r["ms"])
    for k, ts in per_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out[(k, start)] = (prev, n)
                start, n = t, 0
            n += 1
            prev = t
        out[(k, start)] = (prev, n)
    return out


def sliding(rows, d):
    out = {}
    per_key = defaultdict(list)
    for r in rows:
        per_key[r["key"]].append(r["ms"])
    for k, ts in per_key.items():
        for t in set(ts):
            for lo, hi in ((t - d, t), (t + 1, t + 1 + d)):
                n = sum(1 for x in ts if lo <= x <= hi)
                if n:
                    out[(k, hi)] = (lo, n)
    return out


def join_pairs(rows, w, grace):
    """rows: key, partition, offset, ms, side ('l' or 'r'). Returns set of (l_id, r_id)."""
    late = set()
    for part in by_partition(rows).values():
        before = None
        for r in part:
            if before is not None and before - r["ms"] > w + grace:
                late.add((r["partition"], r["offset"]))
            before = r["ms"] if before is None else max(before, r["ms"])
    ok = [r for r in rows if (r["partition"], r["offset"]) not in late]
    lefts = [r for r in ok if r["side"] == "l"]
    rights = [r for r in ok if r["side"] == "r"]
    return {((a["partition"], a["offset"]), (b["partition"], b["offset"]))
            for a in lefts for b in rights
            if a["key"] == b["key"] and abs(a["ms"] - b["ms"]) <= w}


def suppressed(updates, hold, clock_rows):
    """updates: dicts with partition, offset, group, ms, value, in any order.

    clock_rows: partition, offset, ms of every record driving stream time.
    Replays all partitions by stream time; returns a list of (group, value, emitted_at).
    """
    upd_at = defaultdict(list)
    for u in updates:
        upd_at[(u["partition"], u["offset"])].append(u)
    st = stream_times(clock_rows)
    out, held = [], {}
    for now, part, offset in sorted((t, *place) for place, t in st.items()):
        for u in upd_at.get((part, offset), []):
            timer = held.get(u["group"], (u["ms"], part))[:2]
            held[u["group"]] = (*timer, u["value"])
        for g, (timer, of, value) in list(held.items()):
            if of == part and now >= timer + hold:
                out.append((g, value, now))
                del held[g]
    return out


def session_updates(rows, gap):
    """rows: dicts with partition, offset, key, ms. Sessions recounted after each record."""
    st = stream_times(rows)
    taken, before, out = defaultdict(list), defaultdict(dict), []
    for r in sorted(rows, key=lambda r: (st[r["partition"], r["offset"]], r["partition"],
                                         r["offset"])):
        taken[r["key"]].append(r)
        now = {(start, end): n for (_, start), (end, n) in sessions(taken[r["key"]], gap).items()}
        place = (r["partition"], r["offset"], r["key"])
        out += [(*place, *b, None) for b in before[r["key"]] if b not in now]
        out += [(*place, *b, n) for b, n in now.items() if b[0] <= r["ms"] <= b[1]]
        before[r["key"]] = now
    return out
