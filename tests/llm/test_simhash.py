"""Fingerprints and their links against plain Python versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fundlake.llm import simhash


def plain_fingerprint(text: str, width: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[k : k + width]) for k in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {d: d for d in prints}
    links = [(a, b) for a, b in combinations(sorted(prints), 2) if (prints[a] ^ prints[b]).bit_count() <= bits]
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def near_values(rng: np.random.Generator, groups: int, size: int, flips: int) -> list[int]:
    """Made-up fingerprints in groups that differ in a few bits from a common one."""
    out = []
    for centre in rng.integers(0, 1 << 63, groups):
        for _ in range(size):
            out.append(int(centre) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, flips), replace=False)))
    return out


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_fingerprints_equal_the_definition(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
    texts = ["", " \n\t", "one", "One two THREE", "a b c d", "a  b\tc\x0bd e", "É Ünder nbsp stays é " * 40, "x" * 3000 + " y", " lead and trail \r\n", "word " * 70000]
    for text in texts if piece > 7 else texts[:-1]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text, 4)


def test_any_equal_positions_hold_an_index_entry():
    for matches in range(1, 9):
        sets = simhash.index_positions(matches)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), matches))
    assert len(simhash.index_positions(4)) == 20


@pytest.mark.parametrize("bits, longest", [(4, 2048), (4, 5), (3, 2048), (6, 40)])
def test_links_equal_brute_force(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(simhash, "LIST_ROWS", longest)
    values = sorted(set(near_values(np.random.default_rng(bits), 12, 15, 5)))
    prints = dict(enumerate(values))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    place = {v - (1 << 64) if v >> 63 else v: k for k, v in prints.items()}
    root = {k: k for k in prints}
    links = [(place[r["a"]], place[r["b"]]) for r in simhash.near_fingerprints(table, bits).collect()]
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == plain_components(prints, bits)


def test_odd_rows(spark):
    rows = [  # made up: nulls, repeated rows and ids, texts without words, a clashing column
        (5, None, "x"), (3, " \n", "x"), (None, "", "x"), (7, "the same four words", "x"), (7, "the same four words", "x"), (9, "THE same\nfour  words", "x"),
        (None, "the same four words", "x"), (None, "nobody has this text", "x"), (4, "something else altogether", "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table, 4, 4).collect()]
    same = f"{plain_fingerprint('the same four words', 4):016x}"
    assert sorted(found, key=repr) == sorted([
        (5, "0" * 16, 3), (3, "0" * 16, 3), (None, "0" * 16, 3), (7, same, 7), (7, same, 7), (9, same, 7), (None, same, 7),
        (None, f"{plain_fingerprint('nobody has this text', 4):016x}", None), (4, f"{plain_fingerprint('something else altogether', 4):016x}", 4),
    ], key=repr)
    assert simhash.near_duplicates(table.where("false")).count() == 0


def test_whole_table_equals_brute_force(spark, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    prints = {d: plain_fingerprint(t, 4) for d, t in texts.items()}
    found = simhash.fingerprint_components(spark, sf0001).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_components(prints, 4)
