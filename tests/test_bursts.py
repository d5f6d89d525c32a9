"""Bursts against a solver that goes through the minutes one by one."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tonecast.operators.bursts import news_bursts

START = datetime(2024, 3, 1, 20, tzinfo=timezone.utc)


def solved(rows):
    """The cheapest states, minute by minute, for rows of (minute, label)."""
    out = []
    if not rows:
        return out
    first, last = min(m for m, _ in rows), max(m for m, _ in rows)
    counts, size = Counter(rows), last - first + 1
    for name, other in (("positive", "negative"), ("negative", "positive")):
        r = [counts[m, name] for m in range(first, last + 1)]
        d = [counts[m, name] + counts[m, other] for m in range(first, last + 1)]
        if not 0 < sum(r) < sum(d):
            continue
        p = sum(r) / sum(d)
        cost = lambda i, x: -(r[i] * math.log(x) + (d[i] - r[i]) * math.log(1 - x))
        best = [(0.0, 0, []), (math.inf, 0, [])]  # cost, burst minutes, states; of each state
        for i in range(size):
            normal, burst = cost(i, p), cost(i, 2 * p / (1 + p))
            came = lambda options: min(options, key=lambda o: (round(o[0], 9), o[1]))
            still = came(best)
            enter = came([(best[0][0] + math.log(size), *best[0][1:]), best[1]])
            best = [(still[0] + normal, still[1], [*still[2], 0]), (enter[0] + burst, enter[1] + 1, [*enter[2], 1])]
        states = min(best, key=lambda o: (round(o[0], 9), o[1]))[2] + [0]
        start = None
        for i, state in enumerate(states):
            if state and start is None:
                start = i
            if not state and start is not None:
                weight = sum(cost(j, p) - cost(j, 2 * p / (1 + p)) for j in range(start, i))
                out.append((name, first + start, first + i - 1, sum(r[start:i]), round(weight, 6)))
                start = None
    return sorted(out)


def found(spark, rows):
    df = spark.createDataFrame([(START + timedelta(minutes=m), s) for m, s in rows], "timestamp timestamp, sentiment string")
    minute = lambda t: round((t.astimezone(timezone.utc) - START).total_seconds() / 60)
    got = news_bursts(df).collect()
    return sorted((r["sentiment"], minute(r["start_minute"]), minute(r["end_minute"]), r["n"], round(r["weight"], 6)) for r in got)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_sequential_solver(spark, seed):
    """Made-up news over three days; the mood changes every so often, also around midnight."""
    rng, rows, mood = random.Random(seed), [], 0.5
    for minute in range(0, 3200):
        if rng.random() < 0.01 or minute == 235:
            mood = rng.choice((0.5, 0.5, 0.05, 0.97))
        rows += [(minute, "positive" if rng.random() < mood else "negative") for _ in range(rng.choice((0, 0, 1, 3)))]
    rows += [(5, "unknown")] * 50
    want = solved([r for r in rows if r[1] != "unknown"])
    assert len(want) > 2
    assert found(spark, rows) == want


def test_no_bursts_without_both_classes(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, "positive"), (5, "positive"), (7, "unknown"), (8, None)]) == []
