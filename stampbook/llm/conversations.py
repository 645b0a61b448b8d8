"""Repair of the structure of conversations by the cheapest sequence of edits.

A sound conversation is empty, or has an optional system message followed by
pairs of a user's and an assistant's message. Each message is kept, given
another role or deleted, and empty messages may be inserted. The cheapest edits
come from dynamic programming over the messages: for each state of the
conversation it keeps one best *audit*, the string of the edits' initials.

Audits are persistent: those of all states share their beginnings as linked
nodes. A node knows its ancestors at distances of powers of two and the rolling
hash of its string, so of two audits that cost the same the earlier one in
alphabetical order is found at the end of their longest common prefix, in
logarithmic time. Where hashes agree, the letters are compared as well.

Messages are read as a stream in order. The prefix that all states share is
final; it is written and forgotten after each batch. So a conversation of any
length takes little memory, though one task reads it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# States: nothing yet, after the system, a user's and an assistant's message. Each but the second last may precede a user.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SOUND_ENDS = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

EDITS = "edit string, turn long, role string, text string, fault string, old_role string, cost int"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Audit:
    """A string of edits as a node that is linked to its beginnings."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter, self.up = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % (2**61 - 1) if before else 0
        while before:
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def beginning(self, depth: int) -> Audit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def precedes(self, other: Audit) -> bool:
        """Whether this string comes first in ASCII order; neither may begin with the other."""
        depth = min(self.depth, other.depth)
        a, b = self.beginning(depth), other.beginning(depth)
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        x, y = a.up[0], b.up[0]
        while x is not y:  # equal hashes: the first letters that differ decide
            if x.letter != y.letter:
                a, b = x, y
            x, y = x.up[0], y.up[0]
        return a.letter < b.letter

    def after(self, beginning: Audit) -> list[Audit]:
        """The nodes that follow a beginning, in order."""
        nodes, node = [], self
        while node is not beginning:
            nodes.append(node)
            node = node.up[0]
        return nodes[::-1]


class Repair:
    """The cheapest audits of one conversation, for each state after the messages read so far."""

    def __init__(self):
        self.root, self.state = Audit(), START
        self.best: dict[int, tuple[int, Audit]] = {START: (0, self.root)}
        self.waiting: list[tuple] = []  # messages whose edit isn't final: turn, role, text, fault
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: Audit, letter: str) -> bool:
        if state in best and best[state][0] < cost:
            return False
        audit = Audit(before, letter)
        if state in best and best[state][0] == cost and not audit.precedes(best[state][1]):
            return False
        best[state] = (cost, audit)
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, audit) in list(self.best.items()):
                after, cost = NEXT[state, WANTED[state][0]], cost + INSERT_COST
                if after not in self.best or (cost, audit.depth + 1) != (self.best[after][0], self.best[after][1].depth) or self.best[after][1].up[0] is not audit:
                    changed |= self._offer(self.best, after, cost, audit, "I")

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.waiting.append((turn, role, text, fault))
        best: dict[int, tuple[int, Audit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, audit) in self.best.items():
            self._offer(best, state, cost + DELETE_COST, audit, "D")
            if fault in ("blank", "duplicate"):
                continue
            if (state, role[:1]) in NEXT:
                self._offer(best, NEXT[state, role[:1]], cost + extra, audit, "K")
            if role[:1] != WANTED[state][0]:
                self._offer(best, NEXT[state, WANTED[state][0]], cost + REROLE_COST + extra, audit, "R")
        self.best = best
        self._insert()

    def _edits(self, until: Audit) -> list[tuple]:
        """The final edits from the root to ``until``, which becomes the root."""
        out, at = [], 0
        for node in until.after(self.root):
            wanted = WANTED[self.state]
            if node.letter == "I":
                out.append(("I", None, wanted, "", None, None, INSERT_COST))
                self.state = NEXT[self.state, wanted[0]]
                continue
            turn, role, text, fault = self.waiting[at]
            at += 1
            if node.letter == "D":
                out.append(("D", turn, None, None, fault, role, DELETE_COST))
                continue
            new = role if node.letter == "K" else wanted
            cost = (node.letter == "R") * REROLE_COST + (fault == "truncated") * TRUNCATED_COST
            out.append((node.letter, turn, new, text, fault, role, cost))
            self.state = NEXT[self.state, new[0]]
        del self.waiting[:at]
        self.root = until
        return out

    def settle(self) -> list[tuple]:
        """The edits that all states share; what follows them is copied, so that they can be forgotten."""
        depth = min(audit.depth for _, audit in self.best.values())
        shared = {id(a): a for a in (audit.beginning(depth) for _, audit in self.best.values())}
        while len(shared) > 1:
            shared = {id(a.up[0]): a.up[0] for a in shared.values()}
        (until,) = shared.values()
        out = self._edits(until)
        copies = {id(until): Audit()}
        for state, (cost, audit) in self.best.items():
            before = copies[id(until)]
            for node in audit.after(until):
                before = copies.setdefault(id(node), None) or Audit(before, node.letter)
                copies[id(node)] = before
            self.best[state] = (cost, before)
        self.root = copies[id(until)]
        return out

    def finish(self) -> list[tuple]:
        """The remaining edits of the cheapest sound conversation."""
        best: dict[int, tuple[int, Audit]] = {}
        for state in SOUND_ENDS:
            if state in self.best:
                cost, audit = self.best[state]
                if not best or cost < best[0][0] or (cost == best[0][0] and audit.precedes(best[0][1])):
                    best[0] = (cost, audit)
        return self._edits(best[0][1])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order within partitions.

    One row per edit: conv_id, edit (Keep, Rerole, Delete or Insert by its
    initial), the message's turn, the role and text that remain (null if it is
    deleted), its fault, its old role and the edit's cost. A message's fault is
    ``blank`` without a visible character, ``duplicate`` if its role and text
    came before, ``truncated`` if it doesn't end in one of ``.!?``. Blank and
    duplicate messages are always deleted. Roles are told by their first letter.

    Messages are ordered by turn, nulls first, then by role and text. A null
    role or text is an empty one. Rows without conv_id take no part.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").isNotNull().alias("placed"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    # The window and the stream use the same partitioning by conversation.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("placed", "turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "placed", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in EDITS.split(", ")]
        conversation, repair = None, None
        for batch in batches:
            ids, out = [], []
            for conv_id, placed, turn, role, text, fault in zip(*(batch[c].tolist() for c in batch), strict=True):
                if repair is None or conv_id != conversation:
                    if repair:
                        out += repair.finish()
                        ids += [conversation] * (len(out) - len(ids))
                    conversation, repair = conv_id, Repair()
                repair.read(turn if placed else None, role, text, fault)
            if repair:
                out += repair.settle()
                ids += [conversation] * (len(out) - len(ids))
            yield _frame(ids, out, names)
        if repair:
            out = repair.finish()
            yield _frame([conversation] * len(out), out, names)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"conv_id {kind}, {EDITS}")


def _frame(ids: list, edits: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(edits, columns=names, dtype=object)
    frame.insert(0, "conv_id", pd.Series(ids, dtype=object))
    return frame


class Report:
    """What the edits of one conversation add up to."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.role_before: str | None = None
        self.audit: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, role: str | None, text: str | None, fault: str | None, old_role: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.turns, self.last = self.turns + 1, turn
            if self.role_before is not None:
                self.illegal += self.role_before + old_role[:1] not in SOUND_PAIRS
            self.role_before = old_role[:1]
        if edit != "D":
            self.digest.update(("\n" * self.started + role + ":" + text).encode("utf-8", "surrogatepass"))
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns``: conv_id, its faults, and the cost, audit and digest of its repair.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring roles that no sound conversation has.
    ``repaired_sha256`` is the digest of the repaired messages as ``role:text``
    lines. ``conversations`` (conv_id) may name more of them; one without
    messages has nothing to repair. Otherwise as ``repair_turns``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", *(part.split()[0] for part in REPORT.split(", "))]
        conversation, report = None, None
        for batch in batches:
            out = []
            turns_ = [None if missing else int(t) for t, missing in zip(batch["turn"], batch["turn"].isna(), strict=True)]
            others = (batch[c].tolist() for c in ("role", "text", "fault", "old_role", "cost"))
            for conv_id, edit, turn, *rest in zip(batch["conv_id"].tolist(), batch["edit"].tolist(), turns_, *others, strict=True):
                if report is None or conv_id != conversation:
                    if report:
                        out.append((conversation, *report.row()))
                    conversation, report = conv_id, Report()
                report.add(edit, turn, *rest)
            yield pd.DataFrame(out, columns=names, dtype=object)
        if report:
            yield pd.DataFrame([(conversation, *report.row())], columns=names, dtype=object)

    kind = turns.schema["conv_id"].dataType.simpleString()
    # Reading the edits where they are made keeps their order.
    found = repair_turns(turns).mapInPandas(run, f"conv_id {kind}, {REPORT}")
    if conversations is None:
        return found
    nothing = dict(zip((part.split()[0] for part in REPORT.split(", ")), Report().row(), strict=True))
    return conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left").fillna(nothing)
