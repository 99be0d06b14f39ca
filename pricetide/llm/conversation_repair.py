"""The cheapest repair of a conversation's structure.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in pairs. Turns are kept, given another role or deleted, and empty turns are inserted.
The edits of a conversation are a shortest path over its turns. The weight of a path is one
big integer: its high digits hold the cost, and its low digits spell the edits at fixed
places, with zeros for those still to come. The least integer is thus the cheapest repair,
and of equally cheap ones the first in letter order.

Faults and edits need only a few bytes of each turn, so texts are shuffled once, to meet the
edits of their conversation. A conversation of any length streams through its task; only its
edits, one letter a turn, are held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import Workspace

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
SPACE = " \t\n\x0b\x0c\r"
# Role initials that may follow each one; the empty text stands for the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

# Letters are digits of three bits. A full row of digits is spelled out, and a single digit
# that ranks the paths takes its place.
DIGITS = 256
COST_PLACE = 3 * (DIGITS + 1)
PLAN_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class EditPath:
    """The best edits that end in one state: their weight, digits in use and spelled letters."""

    __slots__ = ("weight", "used", "spelled")

    def __init__(self, weight: int = 0, used: int = 0, spelled: tuple = ()):
        self.weight, self.used, self.spelled = weight, used, spelled

    def then(self, letter: str, extra: int = 0) -> EditPath:
        digit = "DIKR".index(letter) + 1 << 3 * (DIGITS - 1 - self.used)
        return EditPath(self.weight + (COSTS[letter] + extra << COST_PLACE) + digit, self.used + 1, self.spelled)

    def letters(self) -> str:
        digits = (self.weight >> 3 * (DIGITS - 1 - k) & 7 for k in range(self.used))
        return "".join("DIKR"[d - 1] for d in digits)


class RepairPlan:
    """Finds the cheapest edits of one conversation, turn by turn."""

    def __init__(self):
        self.paths = {"": EditPath()}

    def _offer(self, paths: dict[str, EditPath], state: str, path: EditPath) -> None:
        if state not in paths or path.weight < paths[state].weight:
            paths[state] = path

    def _with_inserts(self) -> dict[str, EditPath]:
        """The paths, also extended by one or two inserted turns; more never lead to a new state."""
        reached, newest = dict(self.paths), self.paths
        for _ in range(2):
            longer: dict[str, EditPath] = {}
            for state, path in newest.items():
                self._offer(longer, "a" if state == "u" else "u", path.then(INSERT))
            for state, path in longer.items():
                self._offer(reached, state, path)
            newest = longer
        return reached

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        if max(path.used for path in self.paths.values()) > DIGITS - 6:
            self._spell()
        extra, after = TRUNCATED_COST * truncated, {}
        for state, path in self._with_inserts().items():
            self._offer(after, state, path.then(DELETE))
            if must_go:
                continue
            if initial and initial in FOLLOWERS[state]:
                self._offer(after, initial, path.then(KEEP, extra))
            role = "a" if state == "u" else "u"
            self._offer(after, role, path.then(REROLE, extra))
        self.paths = after

    def _spell(self) -> None:
        """Move the letters out of the digits. No path spells the beginning of another, as all
        end with the latest turn, so their order so far is all that later comparisons need."""
        low = (1 << COST_PLACE) - 1
        ranked = sorted(self.paths.items(), key=lambda entry: entry[1].weight & low)
        self.paths = {
            state: EditPath((path.weight >> COST_PLACE << COST_PLACE) + (rank << 3 * DIGITS), 0, (path.spelled, path.letters()))
            for rank, (state, path) in enumerate(ranked)
        }

    def result(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits that leave a sound conversation."""
        ends = self._with_inserts()
        best = min((ends[state] for state in COMPLETE if state in ends), key=lambda path: path.weight)
        parts, rest = [best.letters()], best.spelled
        while rest:
            rest, part = rest
            parts.append(part)
        return best.weight >> COST_PLACE, "".join(reversed(parts))


def _content(turns: DataFrame) -> DataFrame:
    """The columns that count, without nulls in role and text and with a numeric turn."""
    number = F.col("turn").cast("long").alias("turn")
    return turns.select("conv_id", number, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def _order_keys(turns: DataFrame) -> DataFrame:
    """Turns of one number follow each other by role and text; a digest stands for long texts."""
    return turns.withColumns({"opening": F.substring("text", 1, 32), "digest": F.md5(F.col("text").cast("binary"))})


def _order() -> list:
    return [F.col("turn").asc_nulls_first(), "role", "opening", "digest"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns without a number come first; equal numbers follow each other by role and text. A
    turn's first fault counts: ``blank`` text, ``duplicate`` of an earlier role and text, or
    ``truncated``, when it doesn't end with a full stop, exclamation or question mark.
    Blank and duplicate turns must go. ``gaps`` are the missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` has one letter an edit, in
    order: D delete, I insert, K keep, R new role. A null role or text is empty, a null
    conv_id a conversation of its own. Other columns are ignored, and an empty table gives
    no rows.
    """
    body = F.btrim("text", F.lit(SPACE))
    blank, truncated = (body == "").alias("blank"), (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("truncated")
    narrow = _order_keys(_content(turns)).select("conv_id", "turn", "role", "opening", "digest", blank, truncated)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    numbered = narrow.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("truncated"), "truncated")
    seen = numbered.sortWithinPartitions("conv_id", *_order(), "copy").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(field.split()[0] for field in PLAN_SCHEMA.split(", "))]
        types, done, current = None, [], None

        def close() -> tuple:
            conv_id, repair, faults, numbers, illegal, _ = current
            first, last, distinct = numbers
            gaps = last - first + 1 - distinct if distinct else 0
            return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair.result()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(zip(*done), types)], names)

        for batch in batches:
            types = [batch.column(0).type, *[pa.int64()] * 6, pa.string()]
            for conv_id, turn, initial, found in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        done.append(close())
                        if len(done) == 10_000:
                            yield flush()
                            done = []
                    current = [conv_id, RepairPlan(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), (0, 0, 0), 0, None]
                if turn is not None:
                    first, last, distinct = current[3]
                    if not distinct:
                        current[3] = turn, turn, 1
                    elif turn != last:
                        current[3] = first, turn, distinct + 1
                if found is not None:
                    current[2][found] += 1
                if current[5] is not None and current[5] + initial not in SOUND_PAIRS:
                    current[4] += 1
                current[5] = initial
                current[1].add(initial, found in ("blank", "duplicate"), found == "truncated")
        if current is not None:
            done.append(close())
            yield flush()

    return seen.mapInArrow(plan, f"conv_id {kind}, {PLAN_SCHEMA}")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and edit (I, K or R).

    ``plans`` is what ``plan_repairs`` found for the same turns. The turns of a conversation
    follow each other in one partition, in order. Inserted turns have empty text.
    """
    told = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    met = told.unionByName(_content(turns).withColumn("is_turn", F.lit(True))).repartition("conv_id")
    ordered = _order_keys(met).sortWithinPartitions("conv_id", "is_turn", *_order()).select("conv_id", "is_turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, letters, at, state, position = None, "", 0, "", 0

        def inserted() -> Iterator[tuple]:
            """Turns that the edits insert before the next one."""
            nonlocal at, state, position
            while at < len(letters) and letters[at] == INSERT:
                state = "a" if state == "u" else "u"
                yield conv_id, position, ROLES[state], "", INSERT
                at, position = at + 1, position + 1

        for batch in batches:
            rows = []
            for owner, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_turn:
                    conv_id, letters, at, state, position = owner, text, 0, "", 0
                    rows += inserted()
                    continue
                letter = letters[at]
                at += 1
                if letter != DELETE:
                    if letter == REROLE:
                        role = ROLES["a" if state == "u" else "u"]
                    state = role[0]
                    rows.append((conv_id, position, role, text, letter))
                    position += 1
                rows += inserted()
            if rows:
                types = [batch.column(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(zip(*rows), types)], ["conv_id", "position", "role", "text", "edit"])

    return ordered.mapInArrow(repair, f"conv_id {kind}, position long, role string, text string, edit string")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows of ``repair_turns`` as it orders them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if total is not None:
                        done.append((current, total.hexdigest()))
                    current, total = conv_id, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            kind_of_id = batch.column(0).type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (kind_of_id, pa.string()))], ["conv_id", "repaired_sha256"])
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind_of_id), pa.array([total.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with the hash of each repaired conversation; an emptied one has that of no text."""
    plans = Workspace(turns.sparkSession, "conversation-repair").write(plan_repairs(turns), "plans")
    hashes = conversation_hashes(repair_turns(turns, plans)).withColumnRenamed("conv_id", "hashed_id")
    empty = F.lit(hashlib.sha256().hexdigest())
    joined = plans.join(hashes, F.col("conv_id").eqNullSafe(F.col("hashed_id")), "left")
    return joined.select(*plans.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
