"""Frequent extensions of one item, found in the baskets that hold it.

Baskets are bits: an itemset's row has a bit for every basket that holds it.
Two itemsets that differ in their last item make a larger one, held where both
have their bit.  Itemsets are worked through in blocks, depth first, so memory
stays bounded however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

#: Most 64-bit words that the candidates tried at once may take.
BLOCK = 1 << 21
#: Itemsets handed back at once.
BATCH = 100_000


def as_bits(rows: np.ndarray, baskets: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A row of bits, in 64-bit words, for each of ``shape[0]`` items, set where ``baskets[i]`` holds ``rows[i]``."""
    bits = np.zeros((shape[0], (shape[1] + 63) // 64), np.uint64)
    np.bitwise_or.at(bits, (rows, baskets >> 6), np.uint64(1) << (baskets & 63).astype(np.uint64))
    return bits


def held_by(bits: np.ndarray) -> np.ndarray:
    """How many baskets hold each itemset."""
    return np.bitwise_count(bits).sum(1, dtype=np.int64)


def larger(
    members: np.ndarray, bits: np.ndarray, ends: np.ndarray, reached: Callable[[np.ndarray], np.ndarray], deepest: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and supports of all frequent itemsets that grow from the given ones.

    Itemsets up to ``ends[i]`` differ from the ``i``-th only in their last
    item.  ``reached`` tells from bits which itemsets are frequent.  None grows
    beyond ``deepest`` members.
    """
    if members.shape[1] == deepest:
        return
    partners = ends - np.arange(len(ends)) - 1
    done = np.cumsum(partners)
    start, room = 0, max(1, BLOCK // bits.shape[1])
    while start < len(ends):
        before = done[start] - partners[start]
        stop = max(start + 1, int(np.searchsorted(done, before + room, "right")))
        first = np.repeat(np.arange(start, stop), partners[start:stop])
        second = first + 1 + np.arange(len(first)) - (done - partners)[first] + before
        start = stop
        both = bits[first] & bits[second]
        keep = np.flatnonzero(reached(both))
        if not len(keep):
            continue
        first, second, both = first[keep], second[keep], both[keep]
        found = np.column_stack([members[first], members[second, -1]])
        yield found, held_by(both)
        yield from larger(found, both, np.searchsorted(first, first, "right"), reached, deepest)


def _blocks(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same itemsets and supports in fewer, larger blocks, each of one size."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    n = 0

    def joined() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for some in waiting.values():
            members, support = (np.concatenate(x) for x in zip(*some))
            for at in range(0, len(members), BATCH):
                yield members[at:at + BATCH], support[at:at + BATCH]

    for members, support in found:
        waiting.setdefault(members.shape[1], []).append((members, support))
        n += len(members)
        if n >= BATCH:
            yield from joined()
            waiting, n = {}, 0
    yield from joined()


def _joined(
    items: np.ndarray, baskets: np.ndarray, parts: np.ndarray, least: np.ndarray, n_items: int, deepest: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and supports of the itemsets that at least ``least[p]`` baskets of some part ``p`` hold.

    ``baskets[i]`` holds ``items[i]``; ``parts`` has the part of each basket.
    """
    counts = np.bincount(parts[baskets] * n_items + items, minlength=len(least) * n_items).reshape(len(least), -1)
    order = np.flatnonzero((counts >= least[:, None]).any(0))
    if not len(order):
        return
    order = order[np.argsort(counts.sum(0)[order], kind="stable")]
    place = np.full(n_items, -1)
    place[order] = np.arange(len(order))
    kept = place[items] >= 0
    bits = as_bits(place[items[kept]], baskets[kept], (len(order), len(parts)))
    masks = as_bits(parts, np.arange(len(parts)), (len(least), len(parts)))

    def reached(both: np.ndarray) -> np.ndarray:
        if len(masks) == 1:
            return held_by(both) >= least[0]
        return np.any([held_by(both & mask) >= n for mask, n in zip(masks, least)], axis=0)

    single = order[:, None].astype(np.int32)
    yield single, held_by(bits)
    yield from larger(single, bits, np.full(len(bits), len(bits)), reached, deepest)


def _named(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each itemset of the packed blocks as a sorted list of names."""
    for batch in packs:
        for row, grp in enumerate(batch["grp"]):
            n, size = batch["n"][row].as_py(), batch["size"][row].as_py()
            unpacked = lambda name, width: np.frombuffer(pa.decompress(batch[name][row].as_buffer(), 4 * width * n, "zstd"), np.int32)
            start, names = batch["start"][row].values, batch["names"][row].values
            every = pa.concat_arrays([names, start])
            order = pc.sort_indices(every).to_numpy()
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            found = unpacked("members", size - len(start)).reshape(-1, n).T
            whole = np.column_stack([np.broadcast_to(place[len(names):], (n, len(start))), place[found]])
            whole.sort(axis=1)
            offsets = np.arange(n + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays([
                pa.repeat(grp, n), pa.ListArray.from_arrays(pa.array(offsets), every.take(pa.array(order[whole.ravel()]))),
                pa.array(np.full(n, size, np.int32)), pa.array(unpacked("support", 1).astype(np.int64)),
            ], ["grp", "itemset", "size", "support"])


def grown_itemsets(held: DataFrame, thresholds: DataFrame, heaps: int, part: Column | None = None, max_size: int | None = None) -> DataFrame:
    """``grp, itemset, size, support``: frequent itemsets of a start and at least two more items.

    ``held`` has ``grp, start, basket_id, items, skip`` for each basket that
    holds a start, with the items that may join it, in an order that all baskets
    share.  The first item to join belongs to one of ``heaps`` heaps, and a
    basket goes to a heap once, with what follows its first item there.  Itemsets
    whose first item is in ``skip`` are left out.  ``thresholds`` and ``part``
    are those of mining.
    """
    th = thresholds.select(F.col("grp").alias("_part"), "threshold")
    heap = lambda x: F.when(~F.coalesce(F.array_contains("skip", x), F.lit(False)), F.pmod(F.xxhash64(x), F.lit(heaps)))
    dealt = held.withColumn("heaps", F.transform("items", heap)).select("*", F.explode(F.array_distinct("heaps")).alias("heap")).where("heap is not null")
    begin = F.array_position("heaps", F.col("heap")).cast("int")
    firsts = F.filter(F.transform("heaps", lambda x, i: F.when(x == F.col("heap"), i + 1 - begin)), lambda i: i.isNotNull())
    rows = dealt.withColumn("_part", part if part is not None else F.col("grp")).join(F.broadcast(th), "_part").select(
        "grp", "start", "heap", F.col("_part").cast("string").alias("part"), "threshold",
        firsts.alias("firsts"), F.slice("items", begin, F.size("items")).alias("items"),
    ).where(F.size("items") > 1)

    def grow(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        start = key[1].as_py()
        held, firsts = (table[name].combine_chunks() for name in ("items", "firsts"))
        items = held.flatten().dictionary_encode()
        rows, names = items.indices.to_numpy(), items.dictionary
        ends = np.cumsum(pc.list_value_length(held).to_numpy(), dtype=np.int64)
        parts = table["part"].combine_chunks().dictionary_encode().indices.to_numpy()
        least = table["threshold"].to_numpy()[np.unique(parts, return_index=True)[1]]
        basket = np.repeat(np.arange(len(held)), pc.list_value_length(firsts).to_numpy())
        at = np.r_[0, ends][basket] + firsts.flatten().to_numpy()
        by_first = np.argsort(rows[at], kind="stable")
        for some in np.split(by_first, np.flatnonzero(np.diff(rows[at][by_first])) + 1):
            # What follows the first item in each basket that holds it.
            begins, many = at[some] + 1, ends[basket[some]] - at[some] - 1
            inside = np.repeat(np.arange(len(some)), many)
            after = rows[np.arange(len(inside)) + (begins - np.cumsum(many) + many)[inside]]
            for found, support in _blocks(_joined(after, inside, parts[basket[some]], least, len(names), max_size and max_size - len(start) - 1)):
                used, members = np.unique(found, return_inverse=True)
                # Column after column: neighbours mostly begin alike, so this packs well.
                packed = (pa.compress(x.astype(np.int32).tobytes(), "zstd", asbytes=True) for x in (members.reshape(found.shape).T, support))
                whole = [*start, names[int(rows[at[some[0]]])].as_py()]
                row = [whole, names.take(pa.array(used)).to_pylist(), len(whole) + found.shape[1], len(found), *packed]
                yield pa.RecordBatch.from_arrays([pa.repeat(key[0], 1), *(pa.array([x], kind) for x, kind in zip(row, kinds))], fields)

    kinds = [pa.list_(pa.string()), pa.list_(pa.string()), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    fields = ["grp", "start", "names", "size", "n", "members", "support"]
    schema = _itemset_schema(held.schema["grp"].dataType)
    packs = StructType().add("grp", schema["grp"].dataType).add("start", ArrayType(StringType())).add("names", ArrayType(StringType()))
    packs = packs.add("size", "integer").add("n", "integer").add("members", "binary").add("support", "binary")
    # One start can have most of the itemsets, so they are dealt out before they are written in full.
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.groupBy("grp", "start", "heap").applyInArrow(grow, packs).repartition(tasks).mapInArrow(_named, schema)


def _itemset_schema(grp: DataType) -> StructType:
    return StructType().add("grp", grp).add("itemset", ArrayType(StringType())).add("size", "integer").add("support", "long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``BATCH`` rows, but for the last."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= BATCH:
            yield pa.Table.from_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.Table.from_batches(waiting)


def packed_itemsets(asked: DataFrame) -> DataFrame:
    """``first, heap, slices, names, sizes, members, weights``: many itemsets of one ``first`` and ``heap`` to a row.

    ``members`` numbers the ``names``, itemset after itemset, so itemsets move in a few bytes per item.
    ``weights`` has the ``weight`` of each, if ``asked`` has that column.
    """
    weighted = "weight" in asked.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            first, sets = (table[name].combine_chunks() for name in ("first", "itemset"))
            first = first.dictionary_encode()
            heaps, slices = table["heap"].to_numpy(), table["slices"].to_numpy()
            order = np.lexsort((heaps, first.indices.to_numpy()))
            items = sets.flatten().dictionary_encode()
            sizes = pc.list_value_length(sets).to_numpy()
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            members = pa.ListArray.from_arrays(offsets, items.indices).take(pa.array(order)).flatten().to_numpy()
            sizes, heaps, firsts = sizes[order], heaps[order], first.indices.to_numpy()[order]
            begins = np.flatnonzero(np.r_[True, (heaps[1:] != heaps[:-1]) | (firsts[1:] != firsts[:-1])])
            ends = np.cumsum(sizes)
            names, packs = [], []
            for at, stop in zip(begins, np.r_[begins[1:], len(order)]):
                used, inside = np.unique(members[ends[at] - sizes[at]:ends[stop - 1]], return_inverse=True)
                names.append(items.dictionary.take(pa.array(used)))
                weights = table["weight"].to_numpy()[order[at:stop]].tobytes() if weighted else None
                packs.append((sizes[at:stop].astype(np.int32).tobytes(), inside.astype(np.int32).tobytes(), weights))
            bounds = np.concatenate([[0], np.cumsum([len(some) for some in names])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                first.dictionary.take(pa.array(firsts[begins])), pa.array(heaps[begins]), pa.array(slices[order][begins]),
                pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(names)), *(pa.array(some, pa.binary()) for some in zip(*packs)),
            ], ["first", "heap", "slices", "names", "sizes", "members", "weights"])

    return asked.select("first", "heap", "slices", "itemset", *(["weight"] if weighted else [])).mapInArrow(
        pack, "first string, heap long, slices long, names array<string>, sizes binary, members binary, weights binary"
    )


def _unpacked(held: pa.Table, packs: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Names of baskets and items, the bits of each item, and the packed itemsets as sizes and item numbers."""
    baskets, items = (held[name].combine_chunks().dictionary_encode() for name in ("basket", "item"))
    # An item that no basket holds has a row without bits.
    names = pa.concat_arrays([items.dictionary, *(some.values for some in packs["names"])]).unique()
    bits = as_bits(items.indices.to_numpy(), baskets.indices.to_numpy(), (len(names), max(1, len(baskets.dictionary))))
    sizes, members = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for some, size, inside in zip(packs["names"], packs["sizes"], packs["members"]):
        sizes.append(np.frombuffer(size.as_py(), np.int32))
        members.append(pc.index_in(some.values, value_set=names).to_numpy()[np.frombuffer(inside.as_py(), np.int32)])
    return baskets.dictionary, names, bits, np.concatenate(sizes), np.concatenate(members)


def held_itemsets(held: DataFrame, packs: DataFrame, key: list[str]) -> DataFrame:
    """``grp, itemset, size, support``: how many baskets hold each packed itemset, where any does.

    Rows of ``held`` (``basket, item``) and ``packs`` (`packed_itemsets`) meet where they agree in ``key``,
    which begins with ``grp``.  An itemset packed several times there is counted once.
    """
    def count(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        _, names, bits, sizes, members = _unpacked(left, right)
        starts = np.cumsum(sizes) - sizes
        found = [pa.table({"grp": pa.array([], key[0].type), "itemset": pa.array([], pa.list_(pa.string())), "size": pa.array([], pa.int32()), "support": pa.array([], pa.int64())})]
        for size in np.unique(sizes):
            sets = members[starts[sizes == size][:, None] + np.arange(size)]
            sets = np.ascontiguousarray(sets, np.int32)
            once = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * int(size)), len(sets), [None, pa.py_buffer(sets)]).unique()
            sets = np.frombuffer(once.buffers()[1], np.int32, len(once) * size, 4 * once.offset * size).reshape(-1, size)
            room = max(1, BLOCK // bits.shape[1])
            support = np.zeros(len(sets), np.int64)
            for at in range(0, len(sets), room):
                some = sets[at:at + room]
                both = bits[some[:, 0]]
                for k in range(1, size):
                    both &= bits[some[:, k]]
                support[at:at + room] = held_by(both)
            sets, support = sets[support > 0], support[support > 0]
            whole = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * size), names.take(pa.array(sets.ravel())))
            found.append(pa.table({"grp": pa.repeat(key[0], len(sets)), "itemset": whole, "size": pa.array(np.full(len(sets), size, np.int32)), "support": support}))
        return pa.concat_tables(found)

    schema = _itemset_schema(held.schema["grp"].dataType)
    return held.groupBy(*key).cogroup(packs.groupBy(*key)).applyInArrow(count, schema)


def surest_items(held: DataFrame, packs: DataFrame, key: list[str], n: int) -> DataFrame:
    """``basket, item, weight``: for each basket the ``n`` new items of most weight, ties to the smaller item.

    The packed itemsets are rules: the last item follows from the others, with
    the rule's weight.  Rows of ``held`` and ``packs`` meet as in `held_itemsets`;
    a basket has up to ``n`` rows from each group of rows that meet.
    """
    def suggest(left: pa.Table, right: pa.Table) -> pa.Table:
        baskets, names, bits, sizes, members = _unpacked(left, right)
        weights = np.concatenate([np.zeros(0), *(np.frombuffer(some.as_py()) for some in right["weights"])])
        place = np.empty(len(names), np.int64)
        place[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        ends = np.cumsum(sizes)
        order = np.lexsort((-weights, members[ends - 1]))
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        item, covered = -1, bits[:0]
        room = max(1, BLOCK // bits.shape[1])
        for at in range(0, len(order), room):
            some = order[at:at + room]
            begins, last = ends[some] - sizes[some], members[ends[some] - 1]
            both = bits[members[begins]]
            for k in range(1, int(sizes[some].max()) - 1):
                more = np.flatnonzero(sizes[some] - 1 > k)
                both[more] &= bits[members[begins[more] + k]]
            found = [best]
            cuts = np.flatnonzero(np.r_[True, last[1:] != last[:-1], True])
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if last[start] != item:
                    # Baskets that hold the item need no suggestion of it.
                    item = last[start]
                    covered = bits[item]
                # The surest rule comes first; it alone counts for the baskets that it covers.
                so_far = np.bitwise_or.accumulate(np.vstack([covered, both[start:stop]]), axis=0)
                rule, word = np.nonzero(so_far[1:] ^ so_far[:-1])
                new = (so_far[1:] ^ so_far[:-1])[rule, word]
                which, bit = np.nonzero(np.unpackbits(new.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                covered = so_far[-1]
                found.append((word[which] * 64 + bit, np.full(len(which), item, np.int64), weights[some[start + rule[which]]]))
            basket, what, weight = (np.concatenate(x) for x in zip(*found))
            first = np.lexsort((place[what], -weight, basket))
            basket = basket[first]
            kept = np.arange(len(basket)) - np.searchsorted(basket, basket) < n
            best = basket[kept], what[first][kept], weight[first][kept]
        return pa.table({"basket": baskets.take(pa.array(best[0])), "item": names.take(pa.array(best[1])), "weight": best[2]})

    return held.groupBy(*key).cogroup(packs.groupBy(*key)).applyInArrow(suggest, "basket string, item string, weight double")
