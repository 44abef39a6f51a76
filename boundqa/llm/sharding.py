"""Documents into equally filled shards, with linked documents together where the quotas allow.

Balanced label propagation: every document starts in a shard by its place in
the order, and each group of linked documents then wishes for the shard that
holds most of it.  Groups that exceed a shard's quota go whole to shards with
room, and unlinked documents fill what is left.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.llm.common import positions, stored


def _lookup(values: list[int], index) -> F.Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), (index + 1).cast("int"))


def _open_shard(ends: list[int], place) -> F.Column:
    """The shard that an open place lies in, where ``ends`` counts the open places up to the end of each shard."""
    return F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in ends]), lambda end: end <= place)).cast("int")


def _per_shard(rows: DataFrame, shards: int) -> list[int]:
    counts = {row["shard"]: row["n"] for row in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [counts.get(shard, 0) for shard in range(shards)]


def _fit(units: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """(unit, shard, cut) of each (unit, copies): the tightest shard with room for all, else the emptiest one and cut 1."""
    room, found, left = list(room), [], []
    for unit, copies in sorted(units, key=lambda u: (-u[1], u[0])):
        fitting = [(free, shard) for shard, free in enumerate(room) if free >= copies]
        if fitting:
            shard = min(fitting)[1]
            room[shard] -= copies
            found.append((unit, shard, 0))
        else:
            left.append((unit, copies))
    for unit, copies in left:
        shard = room.index(max(room))
        room[shard] = max(0, room[shard] - copies)
        found.append((unit, shard, 1))
    return found


def propagate(linked: DataFrame, quota: list[int]) -> DataFrame:
    """Give all rows of a unit of ``linked`` (..., unit, shard) one shard, with no more rows in it than its quota.

    Units of an eighth of a quota or more come first, each into the tightest shard
    with room.  Every other unit gets the shard that holds most of it, large ones
    first.  Those beyond a quota are laid end to end over the places that are then open, and
    the few that lie across the edge of a shard are fitted in one by one.  A
    unit that fits nowhere is marked with ``cut`` 1 and may exceed the quota.
    """
    votes = linked.groupBy("unit", "shard").agg(F.count("*").alias("votes"))
    units = stored(votes.groupBy("unit").agg(
        F.sum("votes").alias("rows"), (-F.sum("votes")).alias("rank"),
        F.max_by("shard", F.struct("votes", F.xxhash64("unit", "shard"))).alias("wish")), "wishes")
    large = F.col("rows") * 8 >= max(quota)
    sizes = {r["unit"]: r["rows"] for r in units.where(large).collect()}  # eight a shard at most
    first = _fit(list(sizes.items()), quota)
    quota = list(quota)
    for unit, shard, _ in first:
        quota[shard] = max(0, quota[shard] - sizes[unit])
    units = units.where(~large)
    ranked = stored(positions(units, ["wish"], ["rank", "unit"], "start", F.col("rows")), "ranked")
    stays = F.col("start") + F.col("rows") <= _lookup(quota, F.col("wish"))

    def left(room: list[int], placed: DataFrame) -> list[int]:
        taken = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
        return [free - taken.get(shard, 0) for shard, free in enumerate(room)]

    kept = ranked.where(stays).select("unit", F.col("wish").alias("shard"), "rows")
    room = left(quota, kept)
    ends = list(accumulate(room))
    laid = positions(ranked.where(~stays).drop("start"), [], ["rank", "unit"], "start", F.col("rows"))
    laid = stored(laid.withColumn("shard", _open_shard(ends, F.col("start"))), "laid")
    inside = F.col("start") + F.col("rows") <= _lookup(ends, F.col("shard"))
    moved = laid.where(inside).select("unit", "shard", "rows")
    across = [(r["unit"], r["rows"]) for r in laid.where(~inside).collect()]  # fewer than there are shards
    fitted = linked.sparkSession.createDataFrame(first + _fit(across, left(room, moved)), "unit long, shard int, cut int")
    homes = stored(kept.union(moved).select("unit", "shard", F.lit(0).alias("cut")).union(fitted), "homes")
    return linked.drop("shard").join(homes, "unit")


def shard_documents(docs: DataFrame, shards: int = 40, order: list | None = None) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text, ...) a shard and a place in it; row counts differ by one at most.

    Documents with equal texts are linked.  Only a group larger than a shard is
    split first, into parts that fit.
    ``order`` (columns of ``docs``; doc_id by default) sets the order of the
    slots within each shard.  Null texts count as empty, repeated rows as
    documents of their own; rows without a doc_id are placed too.
    """
    text = F.coalesce("text", F.lit(""))
    order = [F.col("doc_id")] if order is None else order
    ranks = [f"_order{i}" for i in range(len(order))]
    seats = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same"), *[c.alias(r) for c, r in zip(order, ranks)]), "documents")
    seats = stored(positions(seats, [], [*ranks, "doc_id", "same"], "seat"), "seats")
    total = seats.count()
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    seats = seats.withColumn("shard", (F.col("seat") % shards).cast("int"))

    content = ["same", "size", "text_crc32"]
    groups = stored(seats.groupBy(*content).agg(F.count("*").alias("copies")).where("copies > 1"), "groups")
    full = F.col("copies") / F.lit(max(quota[-1], 1))
    pieces = F.when(full > 1, F.ceil(full * 1.05)).otherwise(1)  # parts differ a little in size
    grouped = stored(seats.join(groups, content, "left").withColumn("unit", F.when(
        F.col("copies").isNotNull(), F.xxhash64(*content, F.pmod(F.xxhash64("seat"), pieces)))).drop("copies"), "units")
    single = grouped.where("unit is null").withColumn("cut", F.lit(2))
    # Whole units come first in each shard, so what exceeds a quota is unlinked or of a unit that fits nowhere.
    moved = stored(single.unionByName(propagate(grouped.where("unit is not null"), quota)), "moved")
    placed = positions(moved, ["shard"], ["cut", "unit", "seat"], "place")
    held = _per_shard(moved, shards)
    over = list(accumulate((max(0, have - may) for have, may in zip(held, quota)), initial=0))
    free = list(accumulate(max(0, may - have) for have, may in zip(held, quota)))
    extra = F.col("place") - _lookup(quota, F.col("shard"))
    nth = _lookup(over, F.col("shard")) + extra
    settled = stored(placed.withColumn("shard", F.when(extra >= 0, _open_shard(free, nth)).otherwise(F.col("shard")).cast("int")), "settled")
    return positions(settled, ["shard"], ["seat"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
