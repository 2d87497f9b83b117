"""Cut a corpus into shards of even size that keep copies of a text together.

Documents with equal texts are linked. Balanced label propagation moves linked
documents towards the shard where most of their copies are, as far as each shard has
room. Documents without links fill what is left, large ones first, so that the shards
end up even. The texts are read once; everything after works on a few numbers a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import documents, staged

#: Rounds of moves; they stop early when nothing moves any more.
ROUNDS = 6
#: Copies up to this share of a shard stay together; larger sets are cut into parts of the second share.
WHOLE_SHARE, PART_SHARE = 0.25, 0.01
#: How far a shard may exceed its equal share before copies in it are laid out one by one.
SLACK = 1.005
#: Documents without links are placed in turns, from those above the first of these shares of a shard down.
FILL_SHARES = (1 / 50, 1 / 400, 1 / 3000, 0.0)
#: Rows that are numbered together by one task.
NUMBERED_ROWS = 200_000


def _bytes_by_shard(rows: DataFrame, shards: int) -> list[int]:
    found = dict(rows.groupBy("shard").agg(F.sum("size")).collect())
    return [found.get(s, 0) for s in range(shards)]


def _uniform(*columns: Column | str) -> Column:
    """A repeatable number from 0 to 1 for the values of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / F.lit(1_000_003.0)


def _numbers(values: list[float]) -> Column:
    return F.array(*(F.lit(float(v)) for v in values))


def _admission(used: list[int], flows: dict[tuple[int, int], int], capacity: float) -> list[float]:
    """For each shard, the share of the bytes asking to enter that it can take: what is
    free and what leaves it at the same time. Starts at all and comes down until the
    quotas hold together."""
    share = [1.0] * len(used)
    for _ in range(200):
        for s in range(len(used)):
            asked = sum(n for (_, to), n in flows.items() if to == s)
            leaving = sum(n * share[to] for (at, to), n in flows.items() if at == s)
            if asked:
                share[s] = min(share[s], max(capacity - used[s] + leaving, 0.0) / asked)
    return share


def propagate(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """Give the rows (doc_id, size, crc, part) a shard each: start anywhere, then
    let every part of copies gather where most of its bytes are. A part whose
    shard is short of room waits with a chance that keeps the shard in its quota."""
    rows = staged(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shards)).cast("int")), "shards")
    for turn in range(ROUNDS):
        here = staged(rows.groupBy("part", "shard").agg(F.sum("size").alias("bytes")), "presence")
        most = F.max(F.struct("bytes", F.xxhash64("part", "shard").alias("tie"), "shard")).alias("most")
        wanted = here.groupBy("part").agg(most).select("part", F.col("most.shard").alias("wanted"))
        moves = here.join(wanted, "part").where("shard != wanted").groupBy("shard", "wanted").agg(F.sum("bytes"))
        flows = {(at, to): n for at, to, n in moves.collect()}
        if not flows:
            break
        admitted = _numbers(_admission(_bytes_by_shard(rows, shards), flows, capacity))
        goes = _uniform("part", F.lit(turn)) < admitted[F.col("wanted")]
        shard = F.when(goes, F.col("wanted")).otherwise(F.col("shard"))
        rows = staged(rows.join(wanted, "part").withColumn("shard", shard).select(*rows.columns), "shards")
    return rows


def _running(rows: DataFrame, within: list[str], value: Column, order: list[str]) -> DataFrame:
    """Adds `before`: the sum of `value` over the rows that come earlier in their
    group, by a hash of the first column of `order` and then by `order`. Tasks sum
    slices of a group; only the slices' totals are put in order."""
    counts = rows.groupBy(*within).count().agg(F.max("count")).first()[0] or 0
    slice_ = F.pmod(F.xxhash64(order[0], F.lit(5)), F.lit(counts // NUMBERED_ROWS + 1))
    rows = rows.withColumn("value", value).withColumn("slice", slice_)
    totals = rows.groupBy(*within, "slice").agg(F.sum("value").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy(*within).orderBy("slice")) - F.col("total")
    totals = totals.withColumn("earlier", earlier).drop("total")
    inside = Window.partitionBy(*within, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("value").over(inside)).join(totals, [*within, "slice"])
    return rows.withColumn("before", F.col("earlier") + F.col("upto") - F.col("value")).drop("value", "slice", "upto", "earlier")


def fill(placed: DataFrame, single: DataFrame, shards: int, total: int) -> DataFrame:
    """Lay documents without links end to end and cut that line where each shard is
    full. Smaller documents come later and even out what larger ones left."""
    largest = single.agg(F.max("size")).first()[0] or 0
    above = float("inf")
    for share in FILL_SHARES:
        least = share * total / shards
        if least >= largest and share:
            continue
        some = single.where((F.col("size") <= above) & (F.col("size") > least)) if share else single.where(F.col("size") <= above)
        above = least
        used = _bytes_by_shard(placed, shards)
        length = some.agg(F.sum("size")).first()[0] or 0
        if not length:
            continue
        # Raise the emptiest shards to one common level that takes just these documents.
        low = 0.0
        for k, level in enumerate(sorted(used), 1):
            low = (length + sum(sorted(used)[:k])) / k
            if k == shards or low <= sorted(used)[k]:
                break
        gaps = [max(low - u, 0.0) for u in used]
        ends = [sum(gaps[: s + 1]) for s in range(shards)]
        last = max(s for s in range(shards) if gaps[s] > 0)
        middle = F.col("before") + F.col("size") / 2
        shard = F.least(F.size(F.filter(_numbers(ends), lambda e: e <= middle)), F.lit(last)).cast("int")
        laid = _running(some.withColumn("all", F.lit(0)), ["all"], F.col("size"), ["doc_id", "crc", "size"])
        placed = staged(placed.unionByName(laid.select("doc_id", "size", "crc", shard.alias("shard"))), "filled")
    return placed


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per row of `docs` (doc_id, text): its size (UTF-8 bytes and 8), the CRC-32 of
    its text, its shard, and its place in the shard, counted from 0. Null and empty
    texts are equal. Repeated rows are copies. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("link"))
    rows = staged(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(total / shards, 1.0)
    copies = rows.groupBy("link", "crc", "size").agg(F.count("*").alias("copies"))
    bytes_ = F.col("copies") * F.col("size")
    parts = F.when(bytes_ <= WHOLE_SHARE * share, 1).otherwise(F.ceil(bytes_ / (PART_SHARE * share)))
    copies = copies.where("copies > 1").withColumn("parts", parts)
    rows = staged(rows.join(copies, ["link", "crc", "size"], "left"), "links")
    part = F.xxhash64("link", "crc", "size", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    linked = rows.where("copies is not null").select("doc_id", "size", "crc", part.alias("part"))
    placed, row = propagate(linked, shards, share), ["doc_id", "size", "crc"]

    # What lies beyond a shard's share, because chance let in too much, is laid out anew with
    # the single documents: first whole parts, and single copies only if shards stay uneven.
    units = placed.groupBy("part", "shard").agg(F.sum("size").alias("size"))
    units = staged(_running(units, ["shard"], F.col("size"), ["part"]), "parts")
    settled = F.col("before") + F.col("size") <= share
    loose = units.where(~settled).select(F.col("part").alias("doc_id"), "size", F.lit(None).cast("long").alias("crc"))
    single = rows.where("copies is null").select(*row)
    filled = fill(units.where(settled).select(F.col("part").alias("doc_id"), "size", F.lit(None).cast("long").alias("crc"), "shard"), single.unionByName(loose), shards, total)
    moved = filled.where("crc is null").groupBy(F.col("doc_id").alias("part")).agg(F.first("shard").alias("shard"))
    placed = placed.drop("shard").join(moved, "part").select(*row, "shard", "part")
    placed = staged(placed.unionByName(filled.where("crc is not null").withColumn("part", F.lit(None).cast("long"))), "gathered")
    if max(_bytes_by_shard(placed, shards)) > SLACK * share:
        ordered = _running(placed, ["shard"], F.col("size"), ["part", "doc_id"])
        fits = F.col("before") + F.col("size") <= share
        ordered = staged(ordered, "ordered")
        placed = fill(ordered.where(fits).select(*row, "shard"), ordered.where(~fits).select(*row), shards, total)
    return _running(placed, ["shard"], F.lit(1), row).withColumnRenamed("before", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in shards of nearly equal bytes."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
