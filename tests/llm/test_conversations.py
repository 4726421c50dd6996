"""Conversation repair against a search through all edits, insertions among them."""

import hashlib
import heapq
import random
import re

from phi_lakehouse.llm import conversations as co

SPACE = " \t\n\v\f\r"


def cheapest(rows, faults):
    """The cheapest edits and what they leave, by trying all, shortest first."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, left = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, audit, left
        if (cost, audit, i, state) in seen or len(audit) > len(rows) + 2:
            continue
        seen.add((cost, audit, i, state))
        for initial, role in (("u", "user"), ("a", "assistant")):
            if initial in follow[state]:
                heapq.heappush(heap, (cost + 5, audit + "I", i, initial, (*left, (role, ""))))
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, left))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            if role[:1] and role[:1] in follow[state]:
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], (*left, (role, text))))
            for initial, other in (("u", "user"), ("a", "assistant")):
                if initial in follow[state]:
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, initial, (*left, (other, text))))


def expected(turns):
    convs = {}
    for conv, *turn in turns:
        convs.setdefault(conv, []).append(turn)
    for conv, held in convs.items():
        held = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in held]
        held.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, faults = set(), []
        for _, role, text in held:
            bare = text.strip(SPACE)
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = [t for t, _, _ in held if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [r[:1] for _, r, _ in held]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, left = cheapest([t[1:] for t in held], faults)
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest()
        yield conv, gaps, *[faults.count(f) for f in co.FAULTS], illegal, cost, audit, digest


def some_turns(conv, n, rng):
    # The turns are made up for the test.
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "well", " ", None, "", "Is it? \n", "é"]
    return [(conv, rng.choice([i, i, i, i + 1, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {i}.") for i in range(n)]


def test_repairs_match_a_search_through_all_edits(spark, monkeypatch):
    monkeypatch.setattr(co, "_BLOCK", 2)
    rng = random.Random(12)
    turns = [t for conv in range(60) for t in some_turns(conv, rng.randint(1, 8), rng)] + some_turns(None, 5, rng)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    left, report = co.repair_turns(df)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(expected(turns), key=str)
    told = {}
    for row in sorted(left.collect(), key=lambda r: r["at"]):
        told.setdefault(row["conv_id"], []).append(row["role"][0])
    assert all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in told.values())


def test_blocks_put_together_equal_the_whole():
    rng = random.Random(3)
    for _ in range(200):
        kinds = "".join(rng.choices("suaoSUAOx", k=rng.randint(0, 12)))
        cut = rng.randint(0, len(kinds))
        first, second = co.solve(kinds[:cut]), co.solve(kinds[cut:])
        for start, reached in co.solve(kinds).items():
            put = {}
            for state, weight in first[start].items():
                for after, more in second[state].items():
                    total = co.joined(weight, 2 * cut, more, 2 * (len(kinds) - cut))
                    put[after] = min(total, put.get(after, total))
            assert put == reached


def test_one_long_conversation_and_an_empty_table(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", 7, 8) for i in range(3000)]
    turns[1000:1000] = [(1, 999, "assistant", "Turn 999.", 7, 8)] * 500
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, at int, conv int")
    left, report = co.repair_turns(df)
    (row,) = report.collect()
    assert (row["cost"], row["duplicate"], row["illegal"], row["audit"]) == (1000, 500, 500, "K" * 1000 + "D" * 500 + "K" * 2000)
    whole = "\n".join(f"{t[2]}:{t[3]}" for t in turns[:1000] + turns[1500:])
    assert row["digest"] == hashlib.sha256(whole.encode()).hexdigest() and left.count() == 3000
    assert co.repair_turns(df.limit(0))[1].collect() == []
