"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from fundlake.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    out = []
    for k, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in turns[:k] else "truncated" if words[-1] not in ".!?" else "")
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, edits and repaired lines, by trying every edit before every rest."""
    found = faults(turns)

    @lru_cache(None)
    def rest(k: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        steps = []
        if inserted < 3:
            steps += [(3, "I", r, f"{name}:", k, inserted + 1) for r, name in (("u", "user"), ("a", "assistant"))]
        if k < len(turns):
            role, text = turns[k]
            steps.append((4, "D", last, None, k + 1, 0))
            if found[k] not in ("blank", "duplicate"):
                more = 3 if found[k] else 0
                steps.append((more, "K", role[:1], f"{role}:{text}", k + 1, 0))
                steps += [(3 + more, "R", r, f"{name}:{text}", k + 1, 0) for r, name in (("u", "user"), ("a", "assistant"))]
        for cost, edit, then, line, at, count in steps:
            if (edit == "D" or then and then in follow) and (after := rest(at, then, count)):
                ways.append((cost + after[0], edit + after[1], ((line,) if line is not None else ()) + after[2]))
        return min(ways) if ways else ()

    return rest(0, "", 0)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] or "", r[3] or "") for r in own]
        numbers = [r[1] for r in own if r[1] is not None]
        found, initials = faults(turns), [r[:1] for r, _ in turns]
        cost, audit, lines = cheapest(turns)
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("bits", [12, 2])
def test_report_equals_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(C, "SEGMENT_BITS", bits)
    rng = random.Random(4)
    rows = []  # made-up turns
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool"])
            rows.append((conv, turn * rng.choice([1, 1, 1, 2]) + turn, role, rng.choice(["Yes.", "No", " \n", "Why? ", f"Turn {turn}!", f"cut {turn}", f"fine {turn}."])))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    found = C.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == expected(rows)


def test_odd_rows(spark):
    rows = [  # made up: nulls, repeats, only faults, a very long turn
        (1, None, "user", "First."), (1, 0, None, "no role."), (1, 1, "assistant", None), (1, 1, "assistant", None), (2, None, None, None),
        (3, 5, "user", "x" * 3_000_000), (3, 9, "user", "x" * 3_000_000), (None, 1, "user", "lost."), (4, 1, "user", "Hi."), (4, 1, "user", "Hi."), (4, 2, "assistant", "Hi."),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", audit string")
    assert {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(table).collect()} == expected(rows)
    assert C.repair_report(table.where("false")).count() == 0


def test_shared_ropes_sort_like_texts():
    rng = random.Random(1)
    ropes = [rng.choice("DIKR") * rng.randint(1, 3) for _ in range(6)]
    for _ in range(60):
        a, b = rng.sample(ropes, 2)
        ropes.append((a, b))
    for _ in range(500):
        a, b = rng.sample(ropes[:40], 2)
        assert C._before(a, b) == (C.rope_text(a) < C.rope_text(b))
