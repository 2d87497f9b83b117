"""Find credentials in texts: known forms by pattern, others by how random they look.

A long run of letters and digits is read in every encoding that it may be written in:
hexadecimal, base 32, 36, 62 or 64. If it was drawn at random from such an alphabet,
three tests should not object: equal use of the alphabet (chi-squared), the number of
runs above and below the middle, and the correlation of neighbours. Their p-values
are combined (Fisher), and the encoding that fits best counts. Over the whole
corpus, and for each class of lengths on its own, the Benjamini-Hochberg procedure
dismisses runs as ordinary text while at most a small share of the dismissed ones
is expected to be random; the runs it cannot dismiss are reported.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.batches import with_columns
from fundlake.llm.tables import documents, staged

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}")
#: Letters from frequent to rare in ordinary words, which therefore crowd at one end.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Encodings: what a run of it looks like and its symbols in order. Where these have no
#: capitals, a run may be written in capitals throughout.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"),
    (re.compile(r"(?=[A-Za-z]*[2-7])(?:[a-z2-7]+|[A-Z2-7]+)"), _LETTERS + "234567"),
    (re.compile(r"(?=[A-Za-z]*[0-9])(?:[a-z0-9]+|[A-Z0-9]+)"), _LETTERS + "0123456789"),
    (re.compile(r"[A-Za-z0-9]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (re.compile(r"(?s).*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: First length of each class that is judged on its own.
LENGTH_CLASSES = (24, 32, 48, 64, 128)
#: p-values are kept as whole tenths of -log10 p, up to this grade.
LAST_GRADE = 300
#: Expected share of random runs among those dismissed as ordinary text.
FALSE_DISMISSALS = 0.05

_SPAN = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("length_class", T.IntegerType()),
])


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> float:
    """How well `run` fits a random string of the encoding that suits it best, near 0
    for ordinary words and names. The largest p-value is one itself, without a correction
    for the choice: it is never below that of the encoding a random run was drawn from."""
    return max(_fit(run, symbols) for form, symbols in ENCODINGS if form.fullmatch(run))


def _fit(run: str, symbols: str) -> float:
    """The combined p-value of the three tests for a random string of `symbols`."""
    text = run.replace("-", "+").replace("_", "/") if "A" in symbols else run.lower()
    values = np.array([symbols.index(c) for c in text])
    n = len(values)
    cells = min(len(symbols), max(4, n // 6))
    seen = np.bincount(values * cells // len(symbols), minlength=cells)
    expected = n * np.bincount(np.arange(len(symbols)) * cells // len(symbols), minlength=cells) / len(symbols)
    chi2, free = float(((seen - expected) ** 2 / expected).sum()), cells - 1
    # Wilson and Hilferty: the cube root of chi-squared over its freedom is nearly normal.
    z = ((chi2 / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    uniform = 0.5 * math.erfc(z / math.sqrt(2))
    high = values >= len(symbols) // 2
    ups = int(high.sum())
    if 0 < ups < n:
        mean = 1 + 2 * ups * (n - ups) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = _two_sided((1 + np.count_nonzero(np.diff(high)) - mean) / spread)
    else:
        runs = 0.5 ** (n - 1)
    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(n)) if power else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return min(1.0, math.exp(-half) * (1 + half + half * half / 2))


def spans_of(text: str) -> list[tuple[int, int, int, int | None, int | None]]:
    """All pattern spans, and all long runs with the grade of their p-value and
    their length class: (start, kind, end, grade, class), ends exclusive."""
    found = []
    low = text.lower()
    if any(k in low for k in _KEYS):
        found += [(m.start(), 0, m.end(), None, None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), None, None) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None, None) for m in _HEX.finditer(text)]
    for m in _RUN.finditer(text):
        grade = min(LAST_GRADE, int(-10 * math.log10(max(randomness(m[0]), 1e-300))))
        found.append((m.start(), 3, m.end(), grade, sum(len(m[0]) >= x for x in LENGTH_CLASSES) - 1))
    return sorted(found, key=lambda s: s[:3])


def first_dismissed(counts: dict[int, int], share: float = FALSE_DISMISSALS) -> int:
    """Benjamini-Hochberg over graded p-values: the lowest grade to dismiss. A
    grade g holds p-values up to 10 ** (-g / 10), which is taken for all of it."""
    total = sum(counts.values())
    dismissed = LAST_GRADE + 1
    reached = 0
    for grade in sorted(counts, reverse=True):
        reached += counts[grade]
        if 10 ** (-grade / 10) * total <= share * reached:
            dismissed = grade
    return dismissed


def _dismissal(spans: DataFrame, column: str) -> Column:
    """Per length class, the lowest grade that is dismissed, as a map literal. The
    counts behind it are at most one per class and grade, whatever the input."""
    graded = spans.select(F.explode(column).alias("s")).where("s.grade is not null")
    counts: dict[int, dict[int, int]] = {k: {} for k in range(len(LENGTH_CLASSES))}
    for row in graded.groupBy("s.length_class", "s.grade").count().collect():
        counts[row["length_class"]][row["grade"]] = row["count"]
    pairs = [F.lit(x) for k, c in counts.items() for x in (k, first_dismissed(c))]
    return F.create_map(*pairs)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secret_spans", keep: list[str] | None = None) -> DataFrame:
    """Adds the secrets of each whole text: structs of start, kind (a place in
    KINDS) and end, in code points, sorted. All rows stay, with all columns or
    those in `keep`; a null or empty text has no secrets. The scan is written to
    the shared folder once, because what is dismissed depends on the whole corpus."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        names = _SPAN.names
        found = [[dict(zip(names, s)) for s in spans_of(t)] if t else [] for t in part[text].to_pylist()]
        return [pa.array(found, type=pa.list_(pa.struct([(n, pa.int32()) for n in names])))]

    scanned = staged(with_columns(docs, text, [T.StructField(spans, T.ArrayType(_SPAN))], compute, keep), "secret-scan")
    limit = _dismissal(scanned, spans)
    kept = F.filter(spans, lambda s: s["grade"].isNull() | (s["grade"] < limit[s["length_class"]]))
    return scanned.withColumn(spans, F.transform(kept, lambda s: F.struct(s["start"], s["kind"], s["end"])))


def redact(docs: DataFrame, text: str = "text", spans: str = "secret_spans", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret span replaced by `mark`; overlapping spans
    become one mark. Texts without spans stay as they are, null included."""

    def clean(value: str | None, found: list[dict]) -> str | None:
        if not value or not found:
            return value
        out, at = [], 0
        for s in found:
            if s["end"] > at:
                out += [value[at : s["start"]], mark] if s["start"] >= at else []
                at = s["end"]
        return "".join(out) + value[at:]

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        pairs = zip(part[text].to_pylist(), part[spans].to_pylist())
        return [pa.array([clean(t, s or []) for t, s in pairs], type=pa.string())]

    order = [c for c in docs.columns if c != spans]
    return with_columns(docs, text, [T.StructField(text, T.StringType())], compute).select(*order)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, a digest of
    their places, and the places of all secrets, found by form or by randomness."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"), keep=["doc_id"])
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
