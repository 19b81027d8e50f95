"""Repairs dialogues whose turns are out of order, blank, repeated or cut off.

A sound dialogue is empty or alternates between user and assistant, starting
with a user, ending with an assistant, and perhaps opened by a system turn.
The cheapest edits that make a dialogue sound are found by iterative-deepening
A*: a depth-first search tries edits in the order of their letters, under a
cost bound that rises until a path is accepted.  So the first path found is the
cheapest, and the first of those in ASCII order.  States that failed with as
much cost to spare are kept in a table and not searched again.

Dialogues are searched in short segments from every state in which a segment
can begin.  Of the paths that lead to the same state only the best is kept, which
makes the work grow with the number of turns, however long a dialogue is.
"""

from __future__ import annotations

import functools
import hashlib
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from labsieve.llm.tables import batch_rows, ranked, row_batches, shuffle_parts

# Edits by letter: Delete, Insert, Keep, Rerole.  A truncated turn that stays costs extra.
COST = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
# Where a dialogue stands: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Turns that must still be added to end a dialogue there.
MISSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Turns that are searched together.
SEGMENT = 16
SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("ok", "blank", "duplicate", "truncated")


def _next(state: int) -> int:
    """The state after the one turn, user or assistant, that may be added."""
    return ASSISTANT if state == USER else USER


def _kept(role: str, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if role == "s":
        return SYSTEM if state == START else None
    return _next(state) if role == ("a" if state == USER else "u") else None


@functools.lru_cache(1 << 16)
def cheapest_edits(turns: str, begin: int, end: int) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from one state to another.

    ``turns`` holds two characters for each turn: its role's initial and the
    number of its fault in ``FAULTS``.  Inserted turns stand before one of these.
    """
    roles, faults = turns[::2], [int(f) for f in turns[1::2]]
    n = len(roles)
    # Each faulty turn costs at least a deletion.
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (COST["D"] if faults[i] else 0)
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, spare: int) -> str | None:
        if at == n:
            return "" if state == end else None
        if spare < least[at] or failed.get((at, state), -1) >= spare:
            return None
        extra = TRUNCATED_COST if FAULTS[faults[at]] == "truncated" else 0
        steps = [("D", at + 1, state, COST["D"]), ("I", at, _next(state), COST["I"])]
        if FAULTS[faults[at]] not in ("blank", "duplicate"):
            kept = _kept(roles[at], state)
            if kept is not None:
                steps.append(("K", at + 1, kept, COST["K"] + extra))
            steps.append(("R", at + 1, _next(state), COST["R"] + extra))
        for letter, to, then, cost in steps:
            if cost <= spare:
                rest = search(to, then, spare - cost)
                if rest is not None:
                    return letter + rest
        failed[at, state] = spare
        return None

    # Deleting every turn, or replacing them by at most three new ones, is always dear enough.
    for bound in range(least[0], COST["D"] * n + 3 * COST["I"] + 1):
        found = search(0, begin, bound)
        if found is not None:
            return bound, found
    return None  # such as a way back to the start


class Repair:
    """The best edits of one dialogue, given its segments in order."""

    def __init__(self):
        # For each state: the cost, the place of its letters in ASCII order, and the segments' letters so far as a linked list.
        self.best: dict[int, tuple[int, int, tuple | None]] = {START: (0, 0, None)}

    def add(self, turns: str) -> None:
        found: dict[int, tuple] = {}
        for begin, (cost, place, link) in self.best.items():
            for end in range(4):
                part = cheapest_edits(turns, begin, end)
                if part is not None:
                    # Edits of the same turns never continue one another, so the first difference decides.
                    way = cost + part[0], place, part[1], link
                    found[end] = min(found.get(end, way), way, key=lambda w: w[:3])
        order = {key: i for i, key in enumerate(sorted({w[1:3] for w in found.values()}))}
        self.best = {end: (cost, order[place, letters], (link, letters)) for end, (cost, place, letters, link) in found.items()}

    def finish(self) -> list[str]:
        """Each segment's letters; turns missing at the end go with the last."""
        _, _, last, link = min((cost + COST["I"] * len(MISSING[end]), place, MISSING[end], link) for end, (cost, place, link) in self.best.items())
        parts = []
        while link:
            link, letters = link
            parts.append(letters)
        parts[0] += last
        return parts[::-1]


def turn_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows ``conv_id, turn, role, text, at, fault``, with ``at`` numbering all turns in order.

    Turns stand by number (null first), then role and text.  The first that applies is
    a turn's fault: blank, duplicate (role and text of an earlier turn), truncated
    (not closed by ``.``, ``!`` or ``?``), else ok.  Null roles and texts count as one space.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = ranked(turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), space(role_col).alias("role"), space(text_col).alias("text")),
                  ["conv_id", "turn", "role", "text"], "at", "repair-turns")
    said = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256))
    first = rows.groupBy("conv_id", said.alias("_said")).agg(F.min("at").alias("_first")).select("_first")
    bare = F.btrim("text", F.lit(SPACES))
    fault = (F.when(bare == "", "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("ok"))
    return rows.join(first, F.col("at") == F.col("_first"), "left").withColumn("fault", fault).drop("_first")


def _edits(segments: Iterator[tuple[object, int, str]]) -> Iterator[tuple[int, int, str, str | None]]:
    """``at, nth, edit, new role`` for every edit, given the segments of each dialogue in order."""
    for _, dialogue in itertools.groupby(segments, lambda s: s[0]):
        repair, firsts = Repair(), []
        for _, first, turns in dialogue:
            repair.add(turns)
            firsts.append(first)
        parts = repair.finish()
        left = sum(len(p) - p.count("D") for p in parts)
        for at, part in zip(firsts, parts):
            nth = 0
            for i, edit in enumerate(part):
                left -= edit != "D"
                # Roles alternate up to an assistant's at the end.
                yield at, nth, edit, ("user" if left % 2 else "assistant") if edit in "IR" else None
                # An edit after which only new turns follow, at the end of a dialogue, shares its turn's place with them.
                ended = edit != "I" and part[i + 1:].strip("I")
                at, nth = (at + 1, 0) if ended else (at, nth + 1)


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each dialogue sound, given the rows of ``turn_faults``.

    Rows ``conv_id, at, nth, edit, was, fault, role, text``, ordered by ``at, nth``: what
    becomes of every turn, and the turns inserted before it or, at the end, after
    it.  Deleted turns have no ``role`` and ``text``; inserted ones have an empty text and no role before (``was``).

    A task reads a dialogue's segments as a stream and keeps a letter for each
    turn; texts don't pass through it.
    """
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1)
    segments = (turns.groupBy("conv_id", F.floor(F.col("at") / SEGMENT).alias("_segment"))
                .agg(F.min("at").alias("first"), F.sort_array(F.collect_list(F.struct("at", mark.alias("mark")))).alias("_marks"))
                .select("conv_id", "first", F.array_join("_marks.mark", "").alias("turns")))
    schema = pa.schema([("_at", pa.int64()), ("nth", pa.int64()), ("edit", pa.string()), ("_new", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(_edits(batch_rows(batches)), schema)

    # The search is long for its few bytes, so small partitions aren't merged.
    edits = segments.repartition(shuffle_parts(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(run, "_at long, nth long, edit string, _new string")
    of_turn = lambda c: F.when(F.col("edit") != "I", F.col(c))
    return turns.join(edits, F.col("at") == F.col("_at")).select(
        "conv_id", "at", "nth", "edit", of_turn("role").alias("was"), of_turn("fault").alias("fault"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("_new")).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row for each dialogue of ``repair_dialogues``: the number of turns with each
    fault and of neighbours whose roles don't follow each other, the edits'
    ``cost`` and letters (``audit``), and the SHA-256 of the repaired ``role:text`` lines.

    A hash needs its text in order, so one task reads each dialogue, as a
    stream that holds a letter for each turn.
    """
    conv = repaired.schema["conv_id"]
    counts = [StructField(c, LongType()) for c in (*FAULTS[1:], "illegal", "cost")]
    schema = StructType([conv, *counts, StructField("audit", StringType()), StructField("repaired_sha256", StringType())])

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, dialogue in itertools.groupby(rows, lambda r: r[0]):
            found, illegal, cost, audit, before, text = dict.fromkeys(FAULTS, 0), 0, 0, io.StringIO(), None, hashlib.sha256()
            newline = ""
            for _, edit, was, fault, role, said in dialogue:
                audit.write(edit)
                cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    found[fault] += 1
                    illegal += before is not None and before[:1] + was[:1] not in ("su", "ua", "au")
                    before = was
                if edit != "D":
                    text.update(f"{newline}{role}:{said}".encode())
                    newline = "\n"
            yield conv_id, *[found[f] for f in FAULTS[1:]], illegal, cost, audit.getvalue(), text.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(digest(batch_rows(batches)), to_arrow_schema(schema))

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
    return ordered.select("conv_id", "edit", "was", "fault", "role", "text").mapInArrow(run, schema)
