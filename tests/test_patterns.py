"""Sessions, sequences, condensed itemsets and rule tests, against plain Python on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from grovecart.operators.condensed import closed_itemsets
from grovecart.operators.sequences import frequent_sequences
from grovecart.operators.sessions import session_baskets
from grovecart.operators.significance import chance_of_overlap, with_q_value
from grovecart.plans import patterns, tills
from tests.conftest import data_root
from tests.oracle import assert_same


# ---------------------------------------------------------------- sessions


def test_only_a_longer_pause_than_the_gap_ends_a_session(spark):
    at = datetime(2024, 3, 30, 20)
    gap, tick = timedelta(hours=8), timedelta(microseconds=1)
    rows = [
        (1, at, "b"), (1, at + gap, "a"), (1, at + gap, "a"), (1, at + 2 * gap, None), (1, at + 3 * gap + tick, "c"),
        (2, at, None), (2, None, "a"), (None, at, "a"),
    ]
    random.Random(1).shuffle(rows)
    events = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, item string")
    found = sorted(map(tuple, session_baskets(events, 8 * 3600).collect()))
    last = at + 3 * gap + tick
    assert found == [(1, at, at + 2 * gap, ["a", "b"]), (1, last, last, ["c"]), (2, at, at, [])]


def test_a_late_event_joins_two_sessions(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, at, "a"), (1, at + timedelta(hours=14), "b")]
    schema = "user_id bigint, ts timestamp_ntz, item string"
    assert session_baskets(spark.createDataFrame(rows, schema), 8 * 3600).count() == 2
    assert session_baskets(spark.createDataFrame([*rows, (1, at + timedelta(hours=7), "c")], schema), 8 * 3600).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_sessions_match_reference_sql(spark, folder, scratch):
    tables = os.path.join(data_root(), folder)
    found = patterns.event_session_baskets(spark, tables, rules_path=f"{scratch}/rules")
    assert_same(found, tables, patterns.EVENT_SESSION_BASKETS_SQL)
    assert spark.read.parquet(f"{scratch}/rules").columns == ["antecedent", "consequent", "freq_union", "confidence", "support", "lift"]


# ---------------------------------------------------------------- condensed itemsets


def test_closed_itemsets_hold_all_counts(spark):
    rng = random.Random(4)
    baskets = [{x for x in "abcdef" if rng.random() < 0.6} | ({"g"} if k % 2 else set()) for k in range(60)]
    baskets = [b | {"h"} if "a" in b else b - {"h"} for b in baskets]  # h goes with a always
    counts = Counter(c for b in baskets for k in range(1, len(b) + 1) for c in combinations(sorted(b), k))
    frequent = {c: n for c, n in counts.items() if n >= 6}
    closed = {c: n for c, n in frequent.items() if not any(set(c) < set(d) and m == n for d, m in frequent.items())}
    maximal = {c for c in frequent if not any(set(c) < set(d) for d in frequent)}
    sets = spark.createDataFrame([(list(c), n) for c, n in frequent.items()], "items array<string>, freq bigint")
    found = {tuple(r["items"]): r for r in closed_itemsets(sets).collect()}
    assert {c: r.freq for c, r in found.items()} == closed
    assert {c for c, r in found.items() if r.is_maximal} == maximal
    assert len(closed) < len(frequent)
    for c, n in frequent.items():
        assert n == max(r.freq for d, r in found.items() if set(c) <= set(d))


def test_census_sets_hold_one_value_of_a_column(spark, sf001):
    for row in patterns.census_closed_itemsets(spark, sf001).collect():
        columns = [item.split("_")[0] for item in row["items"]]
        assert len(columns) == len(set(columns))


# ---------------------------------------------------------------- sequences


def holds(history, sequence):
    at = 0
    for day in history:
        if at < len(sequence) and set(sequence[at]) <= set(day):
            at += 1
    return at == len(sequence)


def plain_sequences(histories, need):
    """All frequent sequences, grown by one item at a time."""
    items = sorted({x for h in histories for day in h for x in day})
    found, grown = {}, [((x,),) for x in items]
    while grown:
        counted = {s: sum(holds(h, s) for h in histories) for s in grown}
        kept = {s: n for s, n in counted.items() if n >= need}
        found |= kept
        grown = {(*s, (x,)) for s in kept for x in items} | {(*s[:-1], (*s[-1], x)) for s in kept for x in items if x > s[-1][-1]}
    return found


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(9)
    rows = [(owner, datetime(2026, 1, 1 + rng.randint(0, 4)).date(), rng.choice("aabbcdé ")) for owner in range(25) for _ in range(rng.randint(1, 8))]
    rows += [(99, datetime(2026, 1, d).date(), x) for d in range(1, 20) for x in "abcd"]  # a shared card
    rows += [(None, datetime(2026, 1, 1).date(), "a"), (100, datetime(2026, 1, 1).date(), "rare"), *rows[:20]]
    histories = {}
    for owner, day, item in rows:
        if owner is not None:
            histories.setdefault(owner, {}).setdefault(day, set()).add(item)
    histories = [[days[d] for d in sorted(days)] for days in histories.values()]
    visits = spark.createDataFrame(rows, "owner bigint, day date, item string")
    found = {tuple(map(tuple, r.sequence)): r.freq for r in frequent_sequences(visits, 0.15).collect()}
    assert found == plain_sequences(histories, math.ceil(0.15 * len(histories)))
    assert max(map(len, found)) > 1


# ---------------------------------------------------------------- significance


def exact_chance(total, marked, drawn, found):
    ways = sum(math.comb(marked, k) * math.comb(total - marked, drawn - k) for k in range(found, min(marked, drawn) + 1) if drawn - k <= total - marked)
    return float(Fraction(ways, math.comb(total, drawn)))


def test_chances_are_exact():
    rng = random.Random(2)
    cases = [(10, 4, 5, k) for k in range(7)] + [(2000, 900, 30, 2), (3000, 1500, 1500, 900), (3000, 40, 2990, 39), (5, 5, 3, 3), (7, 0, 3, 0), (1, 1, 1, 1)]
    for _ in range(300):
        total = rng.randint(1, 900)
        marked, drawn = rng.randint(0, total), rng.randint(0, total)
        cases.append((total, marked, drawn, rng.randint(0, min(marked, drawn))))
    for case in cases:
        expected = exact_chance(*case)
        assert chance_of_overlap(*case) == pytest.approx(0 if expected < 1e-300 else expected, rel=1e-10, abs=1e-300), case


def test_false_discoveries_are_adjusted_over_all_rows(spark):
    rng = random.Random(5)
    values = [round(rng.random() ** 3, 2) for _ in range(200)] + [0.0, 1.0, 1e-9]
    m = len(values)
    steps = {p: min(1.0, m * p / sum(v <= p for v in values)) for p in values}
    expected = sorted((k, p, min(s for v, s in steps.items() if v >= p)) for k, p in enumerate(values))
    tests = spark.createDataFrame(list(enumerate(values)), "id int, p_value double").repartition(5)
    found = sorted((r.id, r.p_value, r.q_value) for r in with_q_value(tests).collect())
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])


def test_rules_of_shuffled_baskets_are_rejected(spark, scratch):
    """In these made-up scans a and b go together, and all other items are dealt at random."""
    rng = random.Random(6)
    rows = []
    for basket in range(1200):
        at = datetime(2026, 5, 1) if basket % 2 else datetime(2026, 6, 1)
        pair = ["a", "b"] if rng.random() < 0.3 else []
        rows += [(basket, x, at) for x in pair + [x for x in "cdefgh" if rng.random() < 0.4]]
    spark.createDataFrame(rows, "basket_id bigint, item_code string, scanned_at timestamp_ntz").write.parquet(f"{scratch}/purchases.parquet")
    found = tills.rule_significance(spark, scratch, min_support=0.05).collect()
    real = {(tuple(r.antecedent), tuple(r.consequent)) for r in found if r.significant}
    assert {(("a",), ("b",)), (("b",), ("a",))} <= real
    chance = [r for r in found if not {"a", "b"} & set(r.antecedent + r.consequent)]
    assert len(chance) > 50 and sum(r.significant for r in chance) <= 2
    assert all(r.q_value >= r.p_value for r in found)
