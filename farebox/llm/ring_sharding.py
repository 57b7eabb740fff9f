"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import rank_within, stored

# Places on the ring, and virtual nodes by which each shard holds some of them.
CELLS, VIRTUAL_NODES = 65_536, 64


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """Every cell of the ring with its arc (the next virtual node clockwise) and the arc's shards in clockwise order."""
    nodes = (
        spark.range(shards * VIRTUAL_NODES)
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(CELLS)).alias("arc"))
        .agg(F.floor(F.min("id") / VIRTUAL_NODES).cast("int").alias("shard"))
    )
    # One row of at most shards * VIRTUAL_NODES entries; stored, so that it is sorted once and not for each use.
    in_order = stored(nodes.agg(F.array_sort(F.collect_list(F.struct("arc", "shard"))).alias("nodes")), "ring-nodes")
    around = in_order.selectExpr(
        "nodes[0].arc AS first_arc",
        """inline(transform(nodes, (node, i) -> struct(
               node.arc AS arc,
               array_distinct(transform(concat(slice(nodes, i + 1, size(nodes)), slice(nodes, 1, i)),
                                        x -> x.shard)) AS shards)))""",
    )
    ahead = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = spark.range(CELLS).select(F.col("id").alias("cell"))
    found = cells.join(around.select(F.col("arc").alias("cell"), F.col("cell").alias("arc")), "cell", "left")
    nearest = found.select("cell", F.last("arc", ignorenulls=True).over(ahead).alias("arc"))
    start = around.agg(F.min("first_arc").alias("start"))
    return nearest.join(F.broadcast(start)).select("cell", F.coalesce("arc", "start").alias("arc")).join(around, "arc")


def _fill(arcs: DataFrame, shards: int, n_rows: int) -> DataFrame:
    """Which ranks of each arc go to which shard, from which slot on.

    Every arc first offers its rows to its own shard; what a full shard can't
    take is offered to the next one clockwise, and so on.
    """
    capacity = f"transform(sequence(0, {shards - 1}), s -> {n_rows // shards}L + if(s < {n_rows % shards}, 1L, 0L))"
    taken = "array<struct<arc:bigint,shard:int,rank:bigint,n:bigint,slot:bigint>>"
    loads = stored(
        arcs.agg(F.array_sort(F.collect_list(F.struct("arc", "n", "shards"))).alias("arcs")).withColumn(
            "capacity", F.expr(capacity)
        ),
        "ring-loads",
    )
    offers = stored(
        loads.selectExpr(
            "arcs",
            "capacity",
            f"""flatten(transform(sequence(0, {shards - 1}), turn -> filter(transform(arcs, (a, i) ->
                    struct(i AS i, a.arc AS arc, a.shards[turn] AS shard)), x -> x.shard IS NOT NULL))) AS offers""",
        ),
        "ring-offers",
    )
    return offers.selectExpr(
        f"""inline(aggregate(
                offers,
                named_struct('room', capacity, 'rest', transform(arcs, a -> a.n), 'taken', CAST(array() AS {taken})),
                (s, o) -> if(
                    least(s.room[o.shard], s.rest[o.i]) <= 0,
                    s,
                    named_struct(
                        'room', transform(s.room, (x, i) -> if(i = o.shard, x - least(x, s.rest[o.i]), x)),
                        'rest', transform(s.rest, (x, i) -> if(i = o.i, x - least(x, s.room[o.shard]), x)),
                        'taken', concat(s.taken, array(named_struct(
                            'arc', o.arc,
                            'shard', o.shard,
                            'rank', arcs[o.i].n - s.rest[o.i],
                            'n', least(s.room[o.shard], s.rest[o.i]),
                            'slot', capacity[o.shard] - s.room[o.shard]))))),
                s -> s.taken))"""
    )


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document (doc_id, text) into one of ``shards`` shards whose row counts differ by one at most.

    A document's doc_id places it on the ring; it goes to the shard of the next
    virtual node clockwise, or if that is full, to the next shard that isn't.
    So most documents stay where they are when the number of shards changes.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard and
    slot (its number in the shard, gapless from 0). A null text counts as
    empty. Rows may repeat: each gets a slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = stored(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(CELLS)).alias("cell"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-keys",
    )
    n_rows = keys.count()
    cells = stored(ring(documents.sparkSession, shards), "hash-ring")
    placed = keys.join(F.broadcast(cells.select("cell", "arc")), "cell")
    arcs = placed.groupBy("arc").agg(F.count(F.lit(1)).alias("n")).join(cells.select("arc", "shards").distinct(), "arc")
    # At most one row for each arc and shard.
    taken = stored(_fill(arcs, shards, n_rows), "shard-plan").withColumnRenamed("rank", "from_rank")
    ranked = rank_within(placed, "arc", "row", n_rows)
    return ranked.join(F.broadcast(taken), "arc").where("rank >= from_rank AND rank < from_rank + n").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("from_rank")).alias("slot")
    )
