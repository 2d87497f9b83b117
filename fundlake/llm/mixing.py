"""Mix sources to target weights by balanced sampling (the cube method).

Every document should be taken target / source size times on average. Its whole
part is certain; the fraction is an inclusion probability. The cube method moves
the probabilities of three documents at a time along the one direction that changes
neither their expected words nor their expected number, until one is 0 or 1.
Blocks of documents do this side by side; the two that each block leaves undecided
meet in the next level, until one small landing problem per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import documents, staged

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a source is used at most.
MIX_SHARE, MOST_REPEATS = 1.5, 2.0
#: Documents that one task balances at a time.
BLOCK_ROWS = 20_000


def count_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its size and its target in words. Shares follow the weights; a
    source stops at MOST_REPEATS times its size and the others share the excess by
    weight. With sources sorted by the level at which they stop, that level is the
    same for all that do not stop. Works on one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    sources = sources.select("*", weights[(place % len(WEIGHTS)).cast("int")].alias("weight"), (MOST_REPEATS * F.col("source_size")).alias("most"))
    everything = Window.partitionBy()
    by_stop = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    left = MIX_SHARE * F.sum("source_size").over(everything) - (F.sum("most").over(by_stop) - F.col("most"))
    level = left / (F.sum("weight").over(everything) - F.sum("weight").over(by_stop) + F.col("weight"))
    sources = sources.withColumn("level", level)
    level = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def balance(size: np.ndarray, chance: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """The flight phase: probabilities after moves that keep both the expected size
    and the expected number; at most two stay between 0 and 1. `luck` holds one
    number from 0 to 1 per unit and makes the result repeatable."""
    chance, luck = chance.astype(float), luck.copy()
    held: list[int] = []
    for new in range(len(size)):
        held.append(new)
        while len(held) >= 2:
            same = next(((a, b) for k, a in enumerate(held) for b in held[:k] if size[a] == size[b]), None)
            if same:
                move = dict(zip(same, (1.0, -1.0)))
            elif len(held) == 3:
                a, b, c = held
                move = {a: float(size[b] - size[c]), b: float(size[c] - size[a]), c: float(size[a] - size[b])}
            else:
                break
            room = lambda sign: min(((1 - chance[k]) if sign * u > 0 else chance[k]) / abs(u) for k, u in move.items())
            up, down = room(1), room(-1)
            step = up if luck[new] * (up + down) < down else -down
            luck[new] = luck[new] * 9973 % 1
            for k, u in move.items():
                moved = chance[k] + step * u
                chance[k] = round(moved) if abs(moved - round(moved)) < 1e-9 else moved
            held = [k for k in held if 0 < chance[k] < 1]
    return chance


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide the last few units: one after the other, the choice that keeps the
    taken size nearest to the expected size, largest first."""
    chance, owed = chance.astype(float), 0.0
    for k in sorted(np.flatnonzero((chance > 0) & (chance < 1)), key=lambda k: -size[k]):
        taken = float(abs(owed + (chance[k] - 1) * size[k]) < abs(owed + chance[k] * size[k]) or (size[k] == 0 and chance[k] >= 0.5))
        owed += (chance[k] - taken) * size[k]
        chance[k] = taken
    return chance


def _decide(units: DataFrame, last: bool) -> DataFrame:
    """One level: balance every block of a source; on the last level also land."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["luck", "doc_id", "size"], kind="stable", ignore_index=True)
        size = block["size"].to_numpy()
        chance = balance(size, block["chance"].to_numpy(), block["luck"].to_numpy())
        return block.assign(chance=land(size, chance) if last else chance)

    return units.groupBy("source", "block").applyInPandas(run, units.schema)


def sample_balanced(units: DataFrame) -> DataFrame:
    """Turn each `chance` into 0 or 1, keeping the sum of `size` and the number of
    units near their expectation within every source. Needs the columns doc_id,
    source, size, chance; rows are units of their own even when they repeat."""
    units = units.withColumn("luck", F.abs(F.xxhash64("doc_id", F.lit(7)) % 1_000_003) / 1_000_003.0)
    open_ones = (F.col("chance") > 0) & (F.col("chance") < 1)
    done, rest, level = units.where(~open_ones), units.where(open_ones), 0
    while True:
        most = rest.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // BLOCK_ROWS)
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(max(blocks, 1)))
        decided = staged(_decide(rest.withColumn("block", block), blocks <= 1), "balanced").drop("block")
        done = done.unionByName(decided.where(~open_ones))
        if blocks <= 1:
            return done.drop("luck")
        rest, level = decided.where(open_ones), level + 1


def mix_sources(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per row of `docs` (doc_id, source, text): size in words, its source's size
    and target, and `copies`, how often the mix takes it. Texts without words are
    never taken, null and empty ones included. Rows without a source form a source
    of their own, ordered last. The columns named in `keep` come along."""
    sizes = staged(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), *keep), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "named")
    units = sizes.join(targets, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    rate = F.when((F.col("source_size") > 0) & (F.col("size") > 0), F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumn("whole", F.floor(rate + 1e-12)).withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    taken = sample_balanced(units)
    return taken.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"), *keep)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words of it
    that the mix takes, repeats counted."""
    mix = mix_sources(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
