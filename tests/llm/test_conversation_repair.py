"""Conversation repair against a search through all edits (all chat turns are made up)."""

import hashlib
import heapq
import random

from salesfold.llm.conversation_repair import repair_audits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, key string, place long"
SPACES = " \t\n\v\f\r"
FULL = {"u": "user", "a": "assistant"}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        shown = text.rstrip(SPACES)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns, wrong):
    """Shortest path over (edits so far, last role); the queue prefers alphabetically smaller letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, kept = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, letters, kept
        step = lambda extra, letter, to, role, line=(): heapq.heappush(queue, (cost + extra, letters + letter, to, role, kept + line))
        following = NEXT[last]
        step(5, "I", i, following, (FULL[following] + ":",))
        if i < len(turns):
            _, role, text = turns[i]
            step(2, "D", i + 1, last)
            if wrong[i] not in ("blank", "duplicate"):
                own = 5 if wrong[i] else 0
                step(1 + own, "R", i + 1, following, (f"{FULL[following]}:{text}",))
                if role[:1] == following or (last == "" and role[:1] == "s"):
                    step(own, "K", i + 1, role[:1], (f"{role}:{text}",))


def plain(rows):
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        wrong = faults(turns)
        cost, letters, kept = cheapest(turns, wrong)
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        found[conv] = (gaps, *(wrong.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, "other", 0) for r in rows], SCHEMA).repartition(4)


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(1)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hi.", "Hi.", "Go on", "Yes!", "No? \n", " \t", "", None, "Ünï."]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles[: rng.randint(2, 6)]), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for conv in [None, *range(300)] for _ in range(rng.randint(1, 12))]
    got = {r.conv_id: tuple(r)[1:] for r in repair_audits(table(spark, rows)).collect()}
    assert got == plain(rows)


def test_long_conversations_cross_many_checkpoints(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Line {i % 450}" + rng.choice([".", ".", ""])) for i in range(900)]
    rows.append((8, 0, "user", "word " * 200_000 + "."))
    got = {r.conv_id: tuple(r)[1:] for r in repair_audits(table(spark, rows)).collect()}
    assert got == plain(rows)


def test_edits_in_order(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hi there."), (1, 3, "user", " "), (2, 0, "user", "Anyone?")]
    got = {(r.conv_id, r.place): (r.edit, r.role, r.text) for r in repaired_turns(table(spark, rows)).collect()}
    assert [got[1, i] for i in range(1, 5)] == [("K", "system", "Be brief."), ("R", "user", "Hello."), ("K", "assistant", "Hi there."), ("D", "user", " ")]
    assert got[2, 1] == ("D", "user", "Anyone?") and len(got) == 5


def test_empty_table(spark):
    assert repair_audits(table(spark, [(1, 1, "", "")]).limit(0)).count() == 0
    assert repaired_turns(table(spark, [(1, 1, "", "")]).limit(0)).count() == 0
