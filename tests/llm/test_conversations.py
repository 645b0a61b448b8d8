"""The repair of conversations against an exhaustive search."""

import hashlib
import random
import re
from functools import lru_cache

from stampbook.llm import conversations

EMPTY = hashlib.sha256(b"").hexdigest()


def faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def brute_force(rows):
    """The least (cost, audit) over all edits, by plain recursion with whole strings, and the repaired lines."""
    kinds = faults(rows)

    @lru_cache(None)
    def best(i, roles, inserted):
        """From message i on, with the last role kept ("" at the start), after some inserts in a row."""
        options = []
        if i == len(rows) and roles in ("", "a"):
            options.append((0, "", ()))
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]
        name = {"u": "user", "a": "assistant"}[follows]
        if inserted < 3:
            c, a, lines = best(i, follows, inserted + 1)
            options.append((c + 3, "I" + a, (name + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            c, a, lines = best(i + 1, roles, 0)
            options.append((c + 4, "D" + a, lines))
            if kinds[i] not in ("blank", "duplicate"):
                extra = 3 * (kinds[i] == "truncated")
                if role[:1] == follows or (role[:1] == "s" and roles == ""):
                    c, a, lines = best(i + 1, role[:1], 0)
                    options.append((c + extra, "K" + a, (f"{role}:{text}", *lines)))
                c, a, lines = best(i + 1, follows, 0)
                options.append((c + extra + 3, "R" + a, (f"{name}:{text}", *lines)))
        return min(options) if options else (10**9, "", ())

    return best(0, "", 0)


def report(rows):
    cost, audit, lines = brute_force(tuple(rows))
    kinds, turns = faults(rows), [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations(n):
    """Made-up messages with all kinds of faults."""
    rng = random.Random(9)
    for i in range(n):
        turns = [rng.choice([None, *range(9)]) for _ in range(rng.choice([1, 3, 6, 12]))]
        rows = [(t, rng.choice(["user", "user", "assistant", "assistant", "system", "tool", " ", "u"]),
                 rng.choice(["Yes.", "No!", "Well?\n ", "cut", "", " \t", f"{rng.random()}.", f"{rng.random()}", "é."])) for t in turns]
        yield i, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repair_equals_exhaustive_search(spark):
    made_up = dict(made_up_conversations(250))
    rows = [(i, *row, "x") for i, own in made_up.items() for row in own]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "x")], "conv_id long, turn int, role string, text string, cost string")
    # Small batches, so that conversations are settled in the middle.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = conversations.audit_conversations(turns.repartition(3), spark.range(255).toDF("conv_id")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {i: report(own) for i, own in made_up.items()} | {i: (0, 0, 0, 0, 0, 0, "", EMPTY) for i in range(250, 255)}
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == 255


def test_nulls_and_empty_tables(spark):
    turns = spark.createDataFrame([("a", 1, None, "Hi."), ("a", 2, "assistant", None)], "conv_id string, turn int, role string, text string")
    edits = conversations.repair_turns(turns).collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [("D", None, None), ("D", None, None)]
    assert conversations.audit_conversations(turns.limit(0)).count() == 0


def test_equal_hashes_are_verified():
    """With hashes that always agree, the letters still decide."""
    def chain(text):
        node = root
        for letter in text:
            node = conversations.Audit(node, letter)
            node.hash = 0
        return node

    root = conversations.Audit()
    for a, b in (("KDIK", "KDRKKK"), ("DKK", "KDD"), ("KKKKKD", "KKKKKI")):
        assert chain(a).precedes(chain(b)) and not chain(b).precedes(chain(a))
