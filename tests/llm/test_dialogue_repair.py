"""Dialogue repair against an exhaustive search, on small dialogues made up for the tests."""

import hashlib
import heapq
import random

from labsieve.llm.dialogue_repair import SEGMENT, repair_digests, repair_dialogues, turn_faults

TURNS = "conv_id long, turn long, role string, text string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "ok")
        seen.add((role, text))
    return out


def best_edits(rows):
    """Cheapest edits by a search over all of them, ordered by cost and letters."""
    faults, queue, done = faults_of(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [(5, "I", at, r, (f"{r}:",)) for r in ("user", "assistant")]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            new.append((2, "D", at + 1, None, ()))
            if fault in ("ok", "truncated"):
                dear = 5 * (fault == "truncated")
                new.append((dear, "K", at + 1, role, (f"{role}:{text}",)))
                new += [(1 + dear, "R", at + 1, r, (f"{r}:{text}",)) for r in ("user", "assistant")]
        for price, letter, to, role, line in new:
            then = last if role is None else AFTER.get((last, role[:1]))
            if then is not None:
                heapq.heappush(queue, (cost + price, audit + letter, to, then, kept + line))


def expected(rows):
    cost, audit, lines = best_edits(rows)
    faults, roles = faults_of(rows), [r[:1] for r, _ in rows]
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_equals_exhaustive_search(spark):
    rng, rows = random.Random(3), []
    texts = ["Ja.", "Wo?", "nein", "", " \n", "So!", "é. ", "x" * 5000 + "."]
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, SEGMENT * 4])):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", "", None])
            rows.append((conv, None if rng.random() < 0.05 else turn, role, rng.choice([*texts, None, f"{turn}.", f"t{turn}?"])))
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", at string")
    got = {r[0]: tuple(r)[1:] for r in repair_digests(repair_dialogues(turn_faults(docs.repartition(5)))).collect()}
    dialogues = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or " " * (r[2] is None), r[3] or " " * (r[3] is None))):
        dialogues.setdefault(conv, []).append((" " if role is None else role, " " if text is None else text))
    assert got == {conv: expected(turns) for conv, turns in dialogues.items()}


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hm?"), (1, 1, "user", "Na."), (1, 1, "user", "Na."), (1, 2, "system", "Ok.")], TURNS)
    rows = repair_dialogues(turn_faults(turns)).orderBy("at", "nth").collect()
    assert [(r.edit, r.was, r.role, r.text) for r in rows] == [
        ("D", "user", None, None), ("K", "user", "user", "Na."), ("D", "user", None, None), ("R", "system", "assistant", "Ok.")]
    assert repair_digests(repair_dialogues(turn_faults(turns.limit(0)))).collect() == []
