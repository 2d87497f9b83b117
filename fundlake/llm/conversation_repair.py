"""Find faults in conversations and repair them with the fewest costly edits.

A sound conversation is empty or has an optional system turn, then pairs of user and
assistant turns. Turns can be kept, given another role or deleted, and missing ones can
be inserted without text; each edit has a cost.

Only the order of roles and faults decides which edits are best, and a few orders are
very common. So every turn becomes a symbol, and frequent pairs of symbols are replaced
by new ones, again and again (Re-Pair), over all conversations together. Each symbol has
a matrix: from each state of a conversation to each other one, the lowest cost and the
edits that reach it. The matrix of a pair is the product of its parts', so it is computed
once for all conversations that have the pair. Long conversations are cut into segments
that are evaluated apart and then joined in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fundlake.llm.tables import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for each truncated turn that stays.
TRUNCATED_COST = 3

#: Turns of a segment, as a power of two.
SEGMENT_BITS = 12
#: Times that pairs are counted, and pairs that are replaced after each count.
ROUNDS, PAIRS_A_ROUND = 5, 32

ROLES, FINE, TRUNCATED, BLANK, DUPLICATE = "sua", 0, 1, 2, 3
_WHITE = " \t\n\x0b\x0c\r"
#: States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_AFTER_USER, _AFTER_ASSISTANT = 2, 3

# The edits of a span are a rope: a text, or a pair of ropes that many spans share.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _join(a: Rope, b: Rope) -> Rope:
    if not a or not b:
        return a or b
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 32 else (a, b)


def rope_text(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += [part[1], part[0]]
    return "".join(parts)


def _before(a: Rope, b: Rope) -> bool:
    """Whether `a` comes before `b` in the order of texts; parts that both share are skipped."""
    one, two = [a], [b]
    while one and two:
        x, y = one.pop(), two.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            one += [x[1], x[0]] if isinstance(x, tuple) else [x]
            two += [y[1], y[0]] if isinstance(y, tuple) else [y]
            continue
        size = min(len(x), len(y))
        if x[:size] != y[:size]:
            return x < y
        one += [x[size:]] if x[size:] else []
        two += [y[size:]] if y[size:] else []
    return bool(two)


def product(one: Matrix, two: Matrix) -> Matrix:
    """The best way through `one` and then `two`. Of equal costs the edits that sort first
    win; that holds for every part, as no equally cheap edits of a span begin with others."""
    out = []
    for row in one:
        best: list[tuple[int, Rope] | None] = [None] * 4
        for first, second in zip(row, two):
            if first:
                for k, step in enumerate(second):
                    if step:
                        cost, held = first[0] + step[0], best[k]
                        if held is None or cost < held[0]:
                            best[k] = (cost, _join(first[1], step[1]))
                        elif cost == held[0] and _before(rope := _join(first[1], step[1]), held[1]):
                            best[k] = (cost, rope)
        out.append(best)
    return out


def _steps(moves: dict[tuple[int, int], tuple[int, str]]) -> Matrix:
    return [[moves.get((i, k)) for k in _STATES] for i in _STATES]


def turn_moves(role: str) -> list[tuple[int, int]]:
    """Where a turn with this initial can stand: the states before and after it."""
    return {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}.get(role, [])


#: Any turns that are inserted at one place; never more than two.
INSERTS = _steps(
    {(i, i): (0, "") for i in _STATES}
    | {move: (COSTS[INSERT], INSERT) for role in "ua" for move in turn_moves(role)}
    | {(i, 3): (2 * COSTS[INSERT], 2 * INSERT) for i in (0, 1)}
)


def symbol(role: int, fault: int) -> str:
    return chr(65 + 4 * role + fault)


def _symbol_matrix(role: int, fault: int) -> Matrix:
    moves = {(i, i): (COSTS[DELETE], DELETE) for i in _STATES}
    if fault in (FINE, TRUNCATED):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        moves |= {move: (COSTS[REROLE] + more, REROLE) for r in "ua" for move in turn_moves(r)}
        moves |= {move: (COSTS[KEEP] + more, KEEP) for move in turn_moves((ROLES + "-")[role])}
    return product(INSERTS, _steps(moves))


class Grammar:
    """Rules that each write two symbols as one new symbol, and the matrices of all symbols."""

    def __init__(self, pairs: list[str]):
        self.pairs = {chr(256 + k): pair for k, pair in enumerate(pairs)}
        self.matrices = {symbol(r, f): _symbol_matrix(r, f) for r in range(4) for f in range(4)}
        for new, (a, b) in self.pairs.items():
            self.matrices[new] = product(self.matrices[a], self.matrices[b])

    def shorten(self, symbols: str) -> str:
        for new, pair in self.pairs.items():
            symbols = symbols.replace(pair, new)
        return symbols

    def matrix(self, symbols: str) -> Matrix:
        short = self.shorten(symbols)
        whole = self.matrices[short[0]]
        for s in short[1:]:
            whole = product(whole, self.matrices[s])
        return whole


def finish(reached: Matrix) -> tuple[int, str]:
    """Cost and edits of a whole conversation, from the one row of states it can be in."""
    ends = [e for k, e in enumerate(product(reached, INSERTS)[0]) if e and k in (0, _AFTER_ASSISTANT)]
    return min((cost, rope_text(rope)) for cost, rope in ends)


def learn_grammar(shapes: DataFrame) -> Grammar:
    """Rules for the most frequent pairs of symbols in `shapes` (symbols, copies)."""
    pairs: list[str] = []
    for _ in range(ROUNDS):
        grammar = Grammar(pairs)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for symbols, copies in zip(batch["symbols"].to_pylist(), batch["copies"].to_pylist()):
                    short = grammar.shorten(symbols)
                    for a, b in zip(short, short[1:]):
                        found[a + b] += copies
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), type=pa.string()), pa.array(found.values(), type=pa.int64())], names=["pair", "n"])

        totals = shapes.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        new = [r["pair"] for r in totals.orderBy(F.desc("n"), "pair").limit(PAIRS_A_ROUND).collect()]
        if not new:
            break
        pairs += new
    return Grammar(pairs)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The turns with `at`, a number that rises through each conversation: by turn, those
    without one first, then by role and a digest of both role and text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = rows.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(F.concat(role, F.lit("\n"), text)).alias("content"))
    order = ["conv_id", "turn", "role", "content"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(rows.withColumn("at", F.monotonically_increasing_id()), "turns")


def marked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, at and the symbol of each turn: the initial of its role and its first fault.
    A turn is blank without any text, a duplicate if role and text came before, truncated
    if its text does not end in a full stop, exclamation or question mark."""
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    own = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (role == 0), len(ROLES)).otherwise(role - 1)
    rows = turns.select("conv_id", "at", "content", role.alias("role_at"), own.alias("fault"))
    firsts = rows.groupBy("conv_id", "content").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, ["conv_id", "content"], "left")
    fault = F.when((F.col("fault") != BLANK) & (F.col("at") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))
    return rows.select("conv_id", "at", F.char(65 + 4 * F.col("role_at") + fault).alias("symbol"))


def _segment_facts(grammar: Grammar, symbols: str) -> dict:
    codes = np.frombuffer(symbols.encode(), dtype=np.uint8) - 65
    role, fault = codes // 4, codes % 4
    entries = [e for row in grammar.matrix(symbols) for e in row]
    return {
        "turns": len(codes),
        "blank": int((fault == BLANK).sum()),
        "duplicate": int((fault == DUPLICATE).sum()),
        "truncated": int((fault == TRUNCATED).sum()),
        "illegal": sum(_illegal(a, b) for a, b in zip(role, role[1:])),
        "first": int(role[0]),
        "last": int(role[-1]),
        "costs": [e and e[0] for e in entries],
        "edits": [e and rope_text(e[1]) for e in entries],
    }


def _illegal(before: int, after: int) -> bool:
    return (before, after) not in ((0, 1), (1, 2), (2, 1))


_FACTS = "turns long, blank long, duplicate long, truncated long, illegal long, first long, last long, costs array<long>, edits array<string>"
_PLAN = "segment long, piece string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, segment, piece) with the edits of each segment. The last segment of
    a conversation also has its counts of faults, the cost and all edits (audit)."""
    place = F.shiftright("at", SEGMENT_BITS).alias("segment")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))), lambda s: s["symbol"])
    segments = staged(marked_turns(turns).groupBy("conv_id", place).agg(F.array_join(in_order, "").alias("symbols")), "segments")
    grammar = learn_grammar(staged(segments.groupBy("symbols").agg(F.count("*").alias("copies")), "shapes"))
    own_id = segments.schema["conv_id"]
    fact_type = T.StructType([own_id, segments.schema["segment"], *T.StructType.fromDDL(_FACTS)])
    plan_type = T.StructType([own_id, *T.StructType.fromDDL(_PLAN)])
    fact_schema, plan_schema = to_arrow_schema(fact_type), to_arrow_schema(plan_type)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = lru_cache(1 << 12)(lambda symbols: _segment_facts(grammar, symbols))
        for batch in batches:
            rows = ({"conv_id": c, "segment": n} | facts(s) for c, n, s in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "symbols"))))
            yield from pa.Table.from_pylist(list(rows), schema=fact_schema).to_batches()

    facts = segments.mapInArrow(evaluate, fact_type)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins the segments of each conversation, which arrive in order."""
        current, held = None, []
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                if held and row["conv_id"] != current:
                    out += _whole(held, reached)
                    held = []
                if not held:
                    current, reached = row["conv_id"], [[(0, ""), None, None, None]]
                entries = [None if c is None else (c, e) for c, e in zip(row.pop("costs"), row.pop("edits"))]
                reached = product(reached, [entries[4 * i : 4 * i + 4] for i in _STATES])
                held.append(row)
            yield from pa.Table.from_pylist(out, schema=plan_schema).to_batches()
        if held:
            yield from pa.Table.from_pylist(_whole(held, reached), schema=plan_schema).to_batches()

    in_order = facts.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return staged(in_order.mapInArrow(fold, plan_type), "plans")


def _whole(segments: list[dict], reached: Matrix) -> list[dict]:
    """A row for each segment of a conversation with its piece of the edits."""
    cost, audit = finish(reached)
    ends = np.flatnonzero(np.frombuffer(audit.encode(), dtype=np.uint8) != ord(INSERT)) + 1
    cuts = [0, *(int(ends[k - 1]) for k in np.cumsum([s["turns"] for s in segments])[:-1]), len(audit)]
    rows = [{"conv_id": s["conv_id"], "segment": s["segment"], "piece": audit[a:b]} for s, a, b in zip(segments, cuts, cuts[1:])]
    rows[-1] |= {n: sum(s[n] for s in segments) for n in _COUNTS} | {"cost": cost, "audit": audit}
    rows[-1]["illegal"] += sum(_illegal(a["last"], b["first"]) for a, b in zip(segments, segments[1:]))
    return rows


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, as rows (conv_id, role, text) in order within each
    partition; a conversation is never split over partitions. Texts stream by."""
    pieces = plans.select("conv_id", F.shiftleft("segment", SEGMENT_BITS).alias("at"), "piece", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = pieces.unionByName(turns.select("conv_id", "at", "role", "text"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("piece").isNull())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, state = None, "", 0

        def inserted(out: list[tuple]) -> None:
            nonlocal edits, state
            while edits[:1] == INSERT:
                edits, state = edits[1:], _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
                out.append((current, "user" if state == _AFTER_USER else "assistant", ""))

        def packed(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=["conv_id", "role", "text"])

        for batch in batches:
            out: list[tuple] = []
            for conv_id, piece, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "role", "text"))):
                if piece is not None:
                    inserted(out)  # what an earlier segment or conversation still has to insert
                    state = state if conv_id == current else 0
                    current, edits = conv_id, piece
                    continue
                inserted(out)
                edit, edits = edits[0], edits[1:]
                if edit == DELETE:
                    continue
                if edit == REROLE:
                    role = "assistant" if state == _AFTER_USER else "user"
                state = " sua".index(role[0])
                out.append((conv_id, role, text))
            yield packed(out)
        out = []
        inserted(out)
        yield packed(out)

    return rows.mapInArrow(apply, T.StructType([turns.schema["conv_id"], T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


def text_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines `role:text`, read in the order of `apply_repairs`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running and conv_id == current:
                    running.update(b"\n")
                else:
                    done += [(current, running.hexdigest())] if running else []
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], type=t) for k, t in enumerate((pa.int64(), pa.string()))], names=["conv_id", "repaired_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], type=pa.int64()), pa.array([running.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation of `rows` (conv_id long, turn, role, text): turn numbers missing
    from its range (gaps), blank, duplicate and truncated turns, neighbouring turns whose
    roles do not follow one another (illegal), the cost of the cheapest repair, its edits
    (audit) and a digest of the repaired text.

    Null roles and texts count as empty. Turns without a number come first and do not
    count for gaps. Rows without conv_id are left out. Repeated rows are duplicates."""
    turns = ordered_turns(rows)
    plans = plan_repairs(turns)
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    digests = text_digests(apply_repairs(turns, plans))
    found = plans.where("audit is not null").drop("segment", "piece").join(gaps, "conv_id").join(digests, "conv_id", "left")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", "gaps", *_COUNTS, "cost", "audit", digest)
