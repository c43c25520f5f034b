"""Move a sharded corpus to new shard capacities while moving the fewest bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import run_folder, stored

#: Pieces into which each old shard is hashed; running sums are taken over pieces, not shards.
BLOCKS = 1024


def min_cost_flow(supply: list[int], demand: list[int]) -> np.ndarray:
    """Bytes from each old to each new shard at the least cost; both totals must be equal.

    A byte that stays in its shard costs nothing and one that moves costs 1,
    wherever it goes.  So a flow is cheapest exactly if every shard keeps as
    much as it has and may hold, and what is left over may fill the gaps in
    any order.  In order of shards, at most one transfer per shard end results.
    """
    flow = np.zeros((len(supply), len(demand)), np.int64)
    left, room = list(map(int, supply)), list(map(int, demand))
    for i in range(min(len(left), len(room))):
        flow[i, i] = stays = min(left[i], room[i])
        left[i] -= stays
        room[i] -= stays
    i = j = 0
    while i < len(left) and j < len(room):
        moved = min(left[i], room[j])
        flow[i, j] += moved
        left[i] -= moved
        room[j] -= moved
        i, j = i + (left[i] == 0), j + (room[j] == 0)
    return flow


def resharded(
    docs: DataFrame, old: Column, n_old: int, n_new: int, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """Write the new shards and return ``id, size, text_crc32, old_shard, shard, slot`` for every row.

    ``old`` numbers the present shards from 0.  New shards have equal
    capacity; shard i stays in its file as far as it fits, since only bytes
    that change their shard cost anything.  Sizes count UTF-8 bytes plus 8 a
    row, null texts as empty; they differ by a few documents at most.

    Shards that gain or lose rows are written whole to ``folder`` (by default
    a new one below the checkpoint folder), one subfolder ``shard=N`` each;
    the others stay as they are.  Rows are described from what was written.

    Each old shard is laid out as a line of bytes, and the flow cuts the line
    into stretches with one new shard each.  A document's place on the line is
    the start of its hash block plus a running sum inside the block, so no
    task holds a shard.  Every row is carried with its place, never looked up
    by its id.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    size, crc = (F.octet_length(text) + F.lit(8)).cast("long"), F.crc32(text.cast("binary"))
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(BLOCKS)).cast("int")
    keyed = docs.withColumns({"_size": size, "_crc": crc, "_old": old.cast("int"), "_block": block})
    rows = stored(keyed.select(F.col(id_col).alias("_id"), "_size", "_crc", "_old", "_block"), "reshard")
    blocks = stored(rows.groupBy("_old", "_block").agg(F.sum("_size").alias("bytes")), "reshard")
    sizes = dict(blocks.groupBy("_old").agg(F.sum("bytes")).collect())
    total = sum(sizes.values())
    room = [total * (j + 1) // n_new - total * j // n_new for j in range(n_new)]
    flow = min_cost_flow([sizes.get(i, 0) for i in range(n_old)], room)
    ends = flow.cumsum(axis=1)
    cuts = F.array(*[F.struct(*map(F.lit, map(int, (i, ends[i, j], j)))) for i, j in zip(*np.nonzero(flow))])
    cuts = cuts.cast("array<struct<part:int,end:bigint,shard:int>>")
    start = F.sum("bytes").over(Window.partitionBy("_old").orderBy("_block")) - F.col("bytes")
    # At most BLOCKS rows for each old shard, whatever the size of the corpus.
    starts = F.broadcast(blocks.select("_old", "_block", start.alias("_start")))

    def with_shard(df: DataFrame, by: str) -> DataFrame:
        """Rows in ranges of the line, so that a task writes to few shards."""
        line = Window.partitionBy("_old", "_block").orderBy(by, "_crc").rowsBetween(Window.unboundedPreceding, 0)
        lined = df.repartitionByRange("_old", "_block").withColumn("_running", F.sum("_size").over(line)).join(starts, ["_old", "_block"])
        lined = lined.withColumn("_middle", F.col("_start") + F.col("_running") - F.expr("_size div 2") - 1)
        shard = F.get(F.filter(cuts, lambda c: (c["part"] == F.col("_old")) & (F.col("_middle") < c["end"])), F.lit(0))["shard"]
        return lined.withColumn("shard", shard).drop("_running", "_start", "_middle", "_size", "_crc")

    moves = with_shard(rows, "_id").where("shard != _old").select("shard", "_old").distinct().collect()
    changed = F.col("_old").isin(sorted({i for move in moves for i in move}))
    new = with_shard(keyed.where(changed), id_col)
    folder = folder or run_folder(spark, "shards")
    new.write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(new.schema).parquet(folder).select(
        F.col(id_col).alias("id"), size.alias("size"), crc.alias("text_crc32"), F.col("_old").alias("old_shard"), F.col("_block").alias("block"), "shard"
    )
    placed = written.union(rows.where(~changed).select("_id", "_size", "_crc", "_old", "_block", "_old"))
    pieces = placed.groupBy("shard", "old_shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("old_shard", "block")) - F.col("n")
    pieces = pieces.select("shard", "old_shard", "block", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("old_shard", "block", "shard").orderBy("id", "text_crc32"))
    return placed.withColumn("rank", rank).join(pieces, ["shard", "old_shard", "block"]).select(
        "id", "size", "text_crc32", "old_shard", "shard", (F.col("before") + F.col("rank") - 1).cast("long").alias("slot")
    )
