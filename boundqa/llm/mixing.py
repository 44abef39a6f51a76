"""Sources interleaved by target weight, never a block ahead or behind.

Each source is cut into blocks of equal size.  A block may start at its release
time and must be placed by its deadline, both given by the source's weight
(proportionate fair scheduling), and of the released blocks the one with the
earliest deadline comes next.  As weights are whole slots of a period, one
period's order serves all.  Where sources are too many for one period, small
ones form groups that are scheduled as one, and each group's slots are shared
out among its members in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boundqa.llm.common import positions, stored

#: Slots in a period; a weight is rounded to whole slots, one at least.
PERIOD = 1000


def slots_per_period(weights: DataFrame, period: int) -> DataFrame:
    """(parent, unit, slots): each parent's ``period`` slots shared out by (parent, unit, weight).

    Every unit gets one slot at least and the others their share, largest remainders first.
    """
    family = Window.partitionBy("parent")
    spare = F.lit(period) - F.count("*").over(family)
    share = F.coalesce(F.try_divide("weight", F.sum("weight").over(family)), 1 / F.count("*").over(family))
    shared = weights.withColumn("spare", spare).withColumn("beyond", F.greatest(share * period - 1, F.lit(0.0)))
    exact = F.coalesce(F.try_divide("beyond", F.sum("beyond").over(family)) * F.col("spare"), F.lit(0.0))
    shared = shared.withColumn("exact", exact).withColumn("part", F.col("exact") - F.floor("exact"))
    left = F.col("spare") - F.sum(F.floor("exact")).over(family)
    ranked = F.row_number().over(family.orderBy(F.desc("part"), "unit"))
    return shared.withColumn("left", left).select(
        "parent", "unit", (F.floor("exact") + 1 + (ranked <= F.col("left")).cast("int")).cast("int").alias("slots"))


def period_order(slots: DataFrame, period: int, tasks: int = 1) -> DataFrame:
    """(unit, nth, at) of (parent, unit, slots): the slot within its parent's period of each unit's nth block, both from 0."""
    one = slots.repartition(tasks, "parent").groupBy("parent").agg(
        F.sort_array(F.collect_list(F.struct("unit", "slots"))).alias("sources"))
    took = F.transform("sources", lambda s: F.lit(0))

    def place(state, at):
        due = F.transform("sources", lambda s, i: F.struct(
            F.when((F.get(state["took"], i) < s["slots"])
                   & (F.floor(F.get(state["took"], i) * period / s["slots"]) <= at),
                   F.ceil((F.get(state["took"], i) + 1) * period / s["slots"])).otherwise(F.lit(2 * period + 1).cast("long")).alias("deadline"),
            i.alias("i")))
        chosen = F.array_min(due)["i"]
        return F.struct(
            F.transform(state["took"], lambda n, i: n + F.when(i == chosen, 1).otherwise(0)).alias("took"),
            F.concat(state["order"], F.array(F.struct(chosen.alias("i"), F.get(state["took"], chosen).alias("nth")))).alias("order"))

    start = F.struct(took.alias("took"), F.array().cast("array<struct<i:int,nth:int>>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), F.lit(period - 1)), start, place)["order"]
    return (one.select("sources", F.posexplode(order).alias("at", "block"))
            .select(F.get("sources", F.col("block.i"))["unit"].alias("unit"), F.col("block.nth").alias("nth"), "at"))


def schedule(weights: DataFrame, period: int) -> list[tuple[DataFrame, DataFrame]]:
    """The slots (parent, unit, slots) and order (unit, nth, at) of each level of groups over (unit, weight).

    The first level holds the sources, the last one has a single parent.  A
    period serves up to a fifth as many units as it has slots.  Of more, those
    with ten slots' weight stay alone, and the others are grouped with units
    of about their weight, so rounding to whole slots changes little.
    """
    members, levels = max(2, period // 10), []
    while True:
        count, total = weights.agg(F.count("*"), F.sum("weight")).first()
        top = count <= 2 * members
        if top:
            placed, groups = weights.withColumn("parent", F.lit(0).cast("long")), 1
        else:
            ranked = stored(positions(weights.withColumn("fall", -F.col("weight")), [], ["fall", "unit"], "rank"), "ranked")
            alone = ranked.where((F.col("weight") > 0) & (F.col("weight") * members >= total)).count()
            parent = F.when(F.col("rank") < alone, F.col("rank")).otherwise(alone + F.floor((F.col("rank") - alone) / members))
            placed, groups = ranked.select("unit", "weight", parent.alias("parent")), alone + count // members
        slots = stored(slots_per_period(placed, period), "slots")
        levels.append((slots, stored(period_order(slots, period, min(1000, 1 + groups // 8)), "period")))
        if top:
            return levels
        weights = stored(placed.groupBy("parent").agg(F.sum("weight").alias("weight"))
                         .withColumnRenamed("parent", "unit"), "groups")


def _small(table: DataFrame, levels: list) -> DataFrame:
    return F.broadcast(table) if len(levels) == 1 else table


def slot_of_turn(rows: DataFrame, levels: list[tuple[DataFrame, DataFrame]], period: int) -> DataFrame:
    """``rows`` (..., unit, turn) with the slot in which the unit has that turn, without the column unit."""
    rows = rows.withColumn("slot", F.col("turn"))
    for slots, order in levels:
        rows = (rows.join(_small(slots, levels), "unit").withColumn("nth", F.col("slot") % F.col("slots"))
                .join(_small(order, levels), ["unit", "nth"])
                .withColumn("slot", F.floor(F.col("slot") / F.col("slots")) * period + F.col("at"))
                .drop("unit", "nth", "at", "slots").withColumnRenamed("parent", "unit"))
    return rows.drop("unit")


def turns_before(slot: int, levels: list[tuple[DataFrame, DataFrame]], period: int) -> DataFrame:
    """(unit, turns): how many turns each source has before ``slot``."""
    had = None
    for slots, order in reversed(levels):
        known = slots.withColumn("had", F.lit(slot)) if had is None else slots.join(had, "parent")
        partly = F.count(F.when(F.col("at") < F.col("had") % period, 1))
        turns = known.join(order, "unit").groupBy("unit", "slots", "had").agg(partly.alias("partly")).select(
            "unit", (F.floor(F.col("had") / period) * F.col("slots") + F.col("partly")).alias("turns"))
        had = turns.toDF("parent", "had")
    return turns


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.7,
                block_bytes: int = 65_536, period: int = PERIOD, repeat: bool = True) -> DataFrame:
    """Schedule every document of ``docs`` (doc_id, source, text, ...) so that each prefix has the target weights.

    Returns doc_id, source, epoch, block, slot and offset: reading in the order
    of (slot, offset) gives each source its weight to within one block.
    ``weights`` (source, weight) defaults to each source's bytes to the power
    ``flatten``; sources that it lacks or gives no positive weight get the
    fewest slots.  With ``repeat``, sources that end early start again (epoch 1,
    2, ...) until every document has been placed; without, each document is
    placed once, and the weights hold until the first source ends.

    Null sources form one source, null texts are empty, and repeated rows are
    placed each on its own.  There may be any number of sources; from a fifth
    of ``period`` (10 or more) on, small ones take turns within groups and can
    be off by a further block for each level of groups.
    """
    sized = stored(docs.select("doc_id", "source", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("bytes"))
                   .withColumn("draw", F.xxhash64("doc_id")), "sized")
    totals = stored(sized.groupBy("source").agg(F.sum("bytes").alias("total")), "totals")
    totals = stored(positions(totals, [], ["source"], "unit"), "sources")
    if weights is None:
        weighted = totals.withColumn("weight", F.pow("total", F.lit(flatten)))
    else:
        given = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
        weighted = totals.join(given, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
            "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    levels = schedule(weighted.select("unit", "weight"), period)
    supply = totals.select(F.col("source").alias("of"), "unit", F.ceil(F.col("total") / block_bytes).alias("blocks"))
    # The schedule ends with the last block of the source that takes longest; others start again until then.
    final = slot_of_turn(supply.select("unit", (F.col("blocks") - 1).alias("turn")), levels, period)
    end = final.agg(F.max("slot")).first()[0] or 0
    supply = stored(supply.join(turns_before(end + 1, levels, period), "unit"), "supply")

    placed = positions(sized, ["source"], ["draw", "doc_id", "bytes"], "start", F.col("bytes"))
    rows = placed.join(_small(supply, levels), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "block", F.floor(F.col("start") / block_bytes))
    last = F.floor((F.col("turns") - 1 - F.col("block")) / F.col("blocks")) if repeat else F.lit(0)
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))).withColumn(
        "turn", F.col("block") + F.col("epoch") * F.col("blocks"))
    return slot_of_turn(rows, levels, period).select(
        "doc_id", "source", F.col("epoch").cast("int"), "block", "slot", (F.col("start") % block_bytes).alias("offset"))


def order_by_mix(docs: DataFrame, block_bytes: int = 65_536, weights: DataFrame | None = None,
                 flatten: float = 1.0, repeat: bool = False) -> DataFrame:
    """``docs`` in an order in which every prefix has the target weights of ``mix_sources``.

    By default these are the sources' shares of all bytes, and each row comes
    once.  With ``repeat``, rows of sources that end early come again.  Rows
    are sorted across partitions, so files written from the result keep the
    order.  Rows with equal ids stay apart.
    """
    mixed = stored(mix_sources(docs, weights, flatten, block_bytes, repeat=repeat)
                   .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "epoch")
                   .agg(F.min(F.struct("slot", "offset")).alias("_at")), "mixed")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    placed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source").join(mixed, same, "left")
    return placed.orderBy("_at").select("row.*")
