"""Conversation repair against every possible list of edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from creditflow.llm.conversations import repair_conversations, summarise_repairs

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SCHEMA = "conv_id long, turn long, role string, text string, edit int"


def made_up_turns(seed: int) -> list[tuple]:
    """Invented turns with repeats, gaps, null turns, odd roles, blank and cut-off texts."""
    rng = random.Random(seed)
    texts = ["Hi.", "Why?", "Because", "Well!  \n", "", " \t", None, "Ünï… ok.", "a.b"]
    rows = []
    for conversation in range(60):
        for _ in range(rng.randint(1, 4)):
            turn = rng.choice([None, 0, 1, 2, 3, 7])
            rows.append((conversation, turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts), rng.randint(0, 9)))
    return rows


def edits_of(turns):
    """All ways to edit some turns, as (cost, audit, repaired lines)."""
    seen, faults = set(), []
    for _, _, role, text, _ in turns:
        text = text or ""
        last = text.strip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))

    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def go(i, last, inserted):
        """Every legal ending from turn i on, after a turn whose role begins with ``last``."""
        for new in follows[last]:
            if new in names and inserted < 2:
                for cost, audit, lines in go(i, new, inserted + 1):
                    yield cost + 3, "I" + audit, [(names[new], ""), *lines]
        if i == len(turns):
            if last in ("", "a"):
                yield 0, "", []
            return
        role, text = turns[i][2] or " ", turns[i][3]
        more = 3 if faults[i] == "truncated" else 0
        for cost, audit, lines in go(i + 1, last, 0):
            yield cost + 4, "D" + audit, lines
        if faults[i] in ("blank", "duplicate"):
            return
        for new in follows[last]:
            after = list(go(i + 1, new, 0))
            for cost, audit, lines in after:
                if role[0] == new:
                    yield cost + more, "K" + audit, [(role, text), *lines]
                if new in names:
                    yield cost + more + 3, "R" + audit, [(names[new], text), *lines]

    return min(go(0, "", 0), key=lambda e: e[:2]), faults


def in_order(turns):
    return sorted(turns, key=lambda r: [(x is not None, x) for x in (r[1], r[2], r[3])])


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest_ones(spark, seed):
    rows = made_up_turns(seed)
    found = {r.conversation: r for r in summarise_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(found) == 60
    for conversation, got in found.items():
        turns = in_order([r for r in rows if r[0] == conversation])
        (cost, audit, lines), faults = edits_of(turns)
        numbers = [r[1] for r in turns if r[1] is not None]
        initials = [(r[2] or " ")[0] for r in turns]
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, digest), turns
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_edits_give_the_repaired_turns_and_keep_other_columns(spark):
    rows = [(1, 0, "user", "Hi.", 5), (1, 1, "user", "Anyone?", 6), (1, 2, "assistant", "", 7)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(e.edit, e.role, e.text, e.old_role, e.rest and e.rest.edit) for e in edits] == [
        ("K", "user", "Hi.", "user", 5), ("R", "assistant", "Anyone?", "user", 6), ("D", "assistant", "", "assistant", 7)]
    assert [e.fault for e in edits] == [None, None, "blank"]


def test_a_very_long_conversation_streams_through(spark):
    """Made-up turns: one conversation holds nearly all of them, over many Arrow batches."""
    turns = spark.range(60_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    got = summarise_repairs(turns.union(spark.createDataFrame([(8, None, None, None)], SCHEMA.rpartition(",")[0]))).collect()
    long, lost = sorted(got, key=lambda r: r.conversation)
    assert (long.audit, long.cost) == ("K" * 60_001 + "I", 3) and (lost.audit, lost.cost, lost.blank) == ("D", 4, 1)


def test_empty_table(spark):
    assert summarise_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
