"""Repair of conversations against a search of all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from academart.llm import conversations


def by_search(marks):
    """Cheapest (cost, audit) among all edits, found by trying them in order of cost."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(marks) // 2 and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, roles[-1:], roles == "")
        if state in seen:
            continue
        seen.add(state)
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(marks) // 2:
            role, fault = marks[2 * at : 2 * at + 2]
            steps.append((3, "D", at + 1, ""))
            if fault in "wt":
                steps += [(fault == "t", "K", at + 1, role), *((2 + (fault == "t"), "R", at + 1, r) for r in "ua")]
        for more, edit, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, audit + edit, to, roles + role))


def test_parser_finds_the_cheapest_repair(monkeypatch):
    rng = random.Random(1)
    turns = [r + f for r in "suax" for f in "wtdb"]
    cases = ["".join(c) for n in range(4) for c in itertools.product(turns, repeat=n)] + ["".join(rng.choices(turns, k=rng.randrange(20))) for _ in range(300)]
    for marks in cases:
        assert conversations.cheapest_repair(marks) == by_search(marks), marks
    monkeypatch.setattr(conversations, "PIECE", 3)
    for marks in cases[-300:]:
        assert conversations.cheapest_repair(marks) == by_search(marks), marks


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 4, "user", "Who?"), (2, 4, "user", "Who?"), (2, 6, "user", " \t\n"), (2, 7, "user", "me and"), (2, None, "assistant", "First."),
        (3, 0, "user", None), (3, 1, None, "A tale."), (3, 2, "assistant", "An end.\n"),
        (None, 5, "user", "No id."),
        (4, 0, "robot", ""),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    found, repaired = conversations.repair(turns)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 3, 11, "IKKDDR"),
        3: (0, 1, 0, 0, 2, 5, "DRK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        4: (0, 1, 0, 0, 0, 3, "D"),
    }
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello."],
        2: ["user:", "assistant:First.", "user:Who?", "assistant:me and"],
        3: ["user:A tale.", "assistant:An end.\n"],
        None: ["user:No id.", "assistant:"],
    }
    digests = {r.conv_id: r.digest for r in conversations.digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in left.items()}
    assert conversations.repair(turns.limit(0))[0].count() == 0
