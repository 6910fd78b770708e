"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from leadline.llm import conversations

VALID = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, repaired turns) of (role, text, fault), by trying edits in order of cost, then letters."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and VALID.fullmatch(roles):
            return cost, audit, out
        if (at, roles) in seen or len(roles) > len(turns) + 3:
            continue
        seen.add((at, roles))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, out))
            if fault in ("none", "truncated"):
                more = cost + 5 * (fault == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "-"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 1, audit + "R", at + 1, roles + new[0], (*out, (new, text))))


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "none" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(500):
        letters = [rng.choice("AAABBBBCCCCDEFGH") for _ in range(rng.randint(0, 9))]
        turns = [("sua-"["ABCDEFGH".index(x) % 4], "", "none" if x < "E" else "truncated") for x in letters]
        cost, edits = conversations.cheapest_edits([conversations.LETTERS.index(x) for x in letters])
        assert (cost, "".join(edits)[::2]) == cheapest(turns)[:2]


def test_repair(spark):
    rng = random.Random(7)
    texts = ["Hello.", "Why?", "Because!", "cut off", "", "  \n", "é.", None, "Yes. \t", "x" * 200_000 + "."]
    rows, expected = [], {}
    for conv in range(60):
        turns = []
        for _ in range(rng.randint(1, 7)):
            turn = rng.choice([None, *range(9)])
            copies = 2 if rng.random() < 0.2 else 1
            turns += [(turn, rng.choice(["user", "assistant", "assistant", "system", None, "tool", ""]), rng.choice(texts))] * copies
        rows += [(conv, *t, "a", 1) for t in turns]
        filled = sorted(((-1 if t is None else t), r if r is not None else " ", x if x is not None else " ") for t, r, x in turns)
        numbers = [t for t, _, _ in turns if t is not None]
        faults = with_faults([(r, x) for _, r, x in filled])
        cost, audit, repaired = cheapest(faults)
        roles = [r[:1] for r, _, _ in faults]
        count = [f for _, _, f in faults].count
        expected[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, count("blank"),
                          count("duplicate"), count("truncated"),
                          sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
                          hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letter string, position int")
    repair = conversations.repair_conversations(table)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repair.turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r[0]: (*r[1:], digests.get(r[0], empty)) for r in repair.conversations.collect()}
    assert got == expected


def test_a_long_conversation_is_put_together_from_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 3)
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1001)]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert tuple(repair.conversations.select("cost", "audit").first()) == (2, "K" * 1000 + "D")
    kept = repair.turns.orderBy("position", "part").collect()
    assert len(kept) == 1000 and [r.role for r in kept[:2]] == ["user", "assistant"]


def test_empty_table(spark):
    repair = conversations.repair_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.conversations.isEmpty() and repair.turns.isEmpty()
    assert conversations.conversation_digests(repair.turns).isEmpty()
