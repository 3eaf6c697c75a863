"""Links between similar sets and the groups they form, at any group size.

Similar sets share at least one band of MinHash values with high probability. Sets
that share bands first form candidate groups, which are only as large as chains
of likely neighbours. Then every two members of a candidate group are compared on
their full sets, in blocks, so that a large group is spread over many tasks and a
task emits at most one link for each of its rows. Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.session import run_folder
from ecomlens.sources.checkpoint import checkpoint_table

BLOCK_ROWS = 96
#: Slices of a large group of small sets, such as lines.
SLICE_ROWS = 512
PIVOT_ROUNDS = 3
LINK_BITS, LEAVE_BITS = 0.45, 0.75
#: Tables of more rows are never sent whole to every task in a join.
BROADCAST_ROWS = 20_000
#: Bits for each marked id, the most bits in all (4 MB), and bits of one page of marks.
MARK_BITS, MOST_MARK_BITS, PAGE_BITS = 16, 1 << 25, 1 << 15


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    return checkpoint_table(df, run_folder(df.sparkSession, name))


def spread(table: DataFrame) -> DataFrame:
    """A saved table, to be joined by a shuffle unless it is small.

    The planner goes by the size of the compressed files. Tables that look small to it can hold many times as much,
    and each one that it sends to all tasks passes through the driver's memory.
    """
    return table if table.count() <= BROADCAST_ROWS else table.hint("merge")


def parted(table: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts: rows whose ``key`` may be in the column ``id`` of ``ids``, and rows that surely aren't.

    Long rows such as texts are parted where they are read, so that a join has to shuffle only the first part. Every id
    marks one bit of a bitmap of bounded size, which all tasks get. A few other rows meet a marked bit by chance.
    """
    bits = min(MOST_MARK_BITS, max(PAGE_BITS, 1 << (MARK_BITS * ids.count()).bit_length()))

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    def page(column: str) -> Column:
        return F.shiftright(place(column), PAGE_BITS.bit_length() - 1)

    pages = ids.groupBy(page("id").alias("_page")).agg(
        F.bitmap_construct_agg(place("id") % PAGE_BITS).alias("_marks"))
    at = (place(key) % PAGE_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    met = table.join(F.broadcast(save(pages, "marks")), page(key) == F.col("_page"), "left")
    return met.where(marked).drop("_page", "_marks"), met.where(~marked).drop("_page", "_marks")


def components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` for every end of ``edges`` (``a``, ``b``): the smallest id reachable.

    Each round points every node at its first neighbour in an order that changes
    from round to round, then contracts the graph. The number of nodes falls by a
    constant factor a round, also along chains. Ends without a partner (loops) are left out.
    """
    edges = save(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                 "edges")
    labels, turn = None, 0
    while not edges.isEmpty():
        def order(column: str, turn: int = turn) -> Column:
            return F.struct((F.col(column) if turn == 0 else F.xxhash64(column, F.lit(turn))).alias("o"),
                            F.col(column).alias("id"))

        ends = edges.select("a", "b").union(edges.select("b", "a"))
        first = save(ends.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"))
                     .select("node", F.least("near", order("node"))["id"].alias("target")), "targets")
        targets = spread(first)
        if labels is None:
            labels = first.select(F.col("node").alias("id"), F.col("target").alias("label"))
        else:
            labels = labels.join(targets, F.col("label") == F.col("node"), "left").select(
                "id", F.coalesce("target", "label").alias("label"))
        labels = save(labels, "labels")
        for end in ("a", "b"):
            edges = (edges.join(targets.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("target", end))
        edges = save(edges.where("a <> b").select("a", "b").distinct(), "edges")
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    least = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return spread(labels).join(least, "label").select("id", "component_id")


def similarity_from_sketches(left: str, right: str, samples: int, bits: int) -> Column:
    """Estimated share of equal MinHash samples from the parity bitmaps of two sets.

    Every sample flips one bit, so samples that agree cancel out in the XOR. With
    ``2 * samples * (1 - J)`` flips left, a share ``(1 - exp(-2 * flips / bits)) / 2`` of
    the bits is set; solving for J gives the estimate.
    """
    differing = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    left_over = F.greatest(F.lit(1e-9), 1 - 2 * differing / F.lit(float(bits)))
    return 1 + F.log(left_over) * bits / (4.0 * samples)


def candidate_groups(items: DataFrame, samples: int = 0) -> DataFrame:
    """``id, group_id`` of items that may have a similar partner.

    ``items`` has ``id``, ``bands`` (band hashes) and, if ``samples`` is given, ``sketch`` (the
    parity bitmap of so many MinHash samples, as longs). Items in a bucket are compared with
    the bucket's first item, its pivot. Without sketches all are linked to it. With them, only
    items with an estimate of at least ``LINK_BITS`` are; those above ``LEAVE_BITS`` are done,
    as by the triangle inequality whatever is similar to them is linked to the pivot
    too. The others meet a new pivot. What is left after ``PIVOT_ROUNDS`` is linked unseen:
    groups may be too wide, never too narrow, and full comparison decides.
    """
    rows = items.select("id", F.explode("bands").alias("bucket"))
    sketches = spread(items).select("id", "sketch") if samples else None
    links = None
    for turn in range(PIVOT_ROUNDS + 1 if samples else 1):
        pivots = (rows.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
                  .where("pivot <> last").select("bucket", "pivot"))
        met = rows.join(pivots, "bucket").where("id <> pivot")
        if not samples or turn == PIVOT_ROUNDS:
            found = met.select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
            links = found if links is None else links.union(found)
            break
        met = save(met, "met")
        pairs = (met.select("id", "pivot").distinct().join(sketches, "id")
                 .join(sketches.select(F.col("id").alias("pivot"), F.col("sketch").alias("other")), "pivot"))
        if met.isEmpty():
            break
        bits = 64 * items.select(F.size("sketch")).head()[0]
        pairs = save(pairs.select("id", "pivot", similarity_from_sketches("sketch", "other", samples, bits)
                                  .alias("near")), "estimates")
        found = pairs.where(F.col("near") >= LINK_BITS).select(F.col("pivot").alias("a"), F.col("id").alias("b"))
        links = found if links is None else links.union(found)
        rows = met.join(spread(pairs).where(F.col("near") < LEAVE_BITS), ["id", "pivot"]).select("id", "bucket")
    if links is None:
        links = items.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    return components(links).withColumnRenamed("component_id", "group_id")


def dealt_in_blocks(groups: DataFrame, block_rows: int = BLOCK_ROWS, slice_rows: int | None = None) -> DataFrame:
    """``id, block``: every two members of a group meet in at least one block.

    Small groups share blocks of about ``block_rows``. A large group is cut into slices of about
    ``slice_rows`` (the same by default), and each two slices make a block.
    """
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("size"))
    slices = F.ceil(F.col("size") / (slice_rows or block_rows)).cast("int")
    total = groups.count()
    bins = max(1, 2 * total // block_rows)
    own = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    small = F.pmod(F.xxhash64("group_id"), F.lit(bins))
    return (spread(groups).join(sizes.withColumn("slices", slices), "group_id")
            .select("id", "group_id", "slices", own.alias("own"), other.alias("other"))
            .select("id", F.when(F.col("slices") == 1, F.xxhash64(small))
                    .otherwise(F.xxhash64("group_id", F.least("own", "other"), F.greatest("own", "other")))
                    .alias("block")))


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected with."""
    label = np.arange(len(linked))
    open_rows = linked.sum(axis=1) > 1
    for i in np.flatnonzero(open_rows):
        if not open_rows[i]:
            continue
        reached = np.zeros(len(linked), dtype=bool)
        reached[i] = True
        front = reached.copy()
        while front.any():
            front = linked[front].any(axis=0) & ~reached
            reached |= front
        label[reached] = i
        open_rows &= ~reached
    return label


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Intersection sizes of every two sets, from products of bounded slabs of their incidence matrix."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    keep = common[place]
    rows, place = rows[keep], number[place[keep]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(common.sum()), columns):
        a, b = np.searchsorted(place, [low, low + columns])
        slab = np.zeros((len(sets), columns), dtype=np.float32)
        slab[rows[a:b], place[a:b] - low] = 1
        counts += slab @ slab.T
    return counts


def confirmed_links(dealt: DataFrame, percent: int,
                    to_sets: Callable[[pd.Series], list[np.ndarray]] = list) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets whose Jaccard similarity is at least ``percent`` / 100.

    ``dealt`` has ``id``, ``block`` and ``items``: the full set, as distinct longs, or whatever
    ``to_sets`` makes sets of.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        ids, sets = rows["id"].to_numpy(), to_sets(rows["items"])
        both = shared_counts(sets)
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        near = spanning_links(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
        moved = near != np.arange(len(ids))
        return pd.DataFrame({"a": ids[near[moved]], "b": ids[moved]})

    return dealt.groupBy("block").applyInPandas(compare, "a long, b long")


def _shared_by_pair(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection size of ``left[i]`` and ``right[i]``, sets of distinct values, for every i."""
    sizes = [len(values) for values in (*left, *right)]
    owners = np.repeat(np.tile(np.arange(len(left)), 2), sizes)
    values = np.concatenate([*left, *right])
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    twice = (owners[1:] == owners[:-1]) & (values[1:] == values[:-1])
    return np.bincount(owners[1:][twice], minlength=len(left))


def dealt_across(members: DataFrame, block_rows: int = BLOCK_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``id, block``: every member of a group with ``side`` 0 meets every one with ``side`` 1 in a block.

    Both sides are cut into slices of about ``slice_rows``, and each two slices of different sides make a block.
    """
    slices = [F.greatest(F.lit(1), F.ceil(F.count_if(F.col("side") == side) / slice_rows)).cast("int")
              .alias(f"slices_{side}") for side in (0, 1)]
    sizes = members.groupBy("group_id").agg(*slices).withColumn("small", F.col("slices_0") + F.col("slices_1") == 2)
    bins = F.lit(max(1, members.count() // block_rows))
    first = F.col("side") == 0
    own = F.pmod(F.xxhash64("id"), F.when(first, F.col("slices_0")).otherwise(F.col("slices_1"))).cast("int")
    other = F.sequence(F.lit(0), F.when(first, F.col("slices_1")).otherwise(F.col("slices_0")) - 1)
    return (spread(members).join(sizes, "group_id")
            .select("id", "group_id", "small", "side", own.alias("own"), F.explode(other).alias("other"))
            .select("id", F.when(F.col("small"), F.xxhash64(F.pmod(F.xxhash64("group_id"), bins)))
                    .otherwise(F.xxhash64("group_id", F.when(F.col("side") == 0, F.col("own")).otherwise(F.col("other")),
                                          F.when(F.col("side") == 0, F.col("other")).otherwise(F.col("own"))))
                    .alias("block")))


def links_within(groups: DataFrame, sets: DataFrame, percent: int,
                 to_sets: Callable[[pd.Series], list[np.ndarray]] = list, rounds: int = PIVOT_ROUNDS) -> DataFrame:
    """Links (``a``, ``b``) that connect all members of a group whose similarity is at least ``percent`` / 100.

    ``groups`` has ``id, group_id`` and ``sets`` has ``id, items``, as for ``confirmed_links``. First every member is
    compared with one of its group, the pivot. Those linked to it are connected and needn't meet each
    other. Jaccard distance is a metric, so they can only be linked to others within twice the greatest distance of
    a link from the pivot: the border. All outside go on with a new pivot. So work grows with the size of
    a group of near copies, not with its square. What ``rounds`` pivots leave open is compared in blocks.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, pivots = to_sets(batch["items"]), to_sets(batch["pivot_items"])
                both = _shared_by_pair(own, pivots)
                union = np.array([len(s) for s in own]) + np.array([len(s) for s in pivots]) - both
                near = np.where(100 * both >= percent * union, 2, 100 * both >= (2 * percent - 100) * union)
                yield pd.DataFrame({"id": batch["id"], "pivot": batch["pivot"], "near": near})

    sets = spread(sets)
    links, dealt = [], []
    for _ in range(rounds):
        pivots = groups.groupBy("group_id").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
        pivots = pivots.where("pivot <> last").drop("last")
        pairs = (spread(groups).join(pivots, "group_id").where("id <> pivot").join(sets, "id")
                 .join(sets.select(F.col("id").alias("pivot"), F.col("items").alias("pivot_items")), "pivot"))
        met = save(pairs.select("id", "pivot", "items", "pivot_items")
                   .mapInPandas(compare, "id long, pivot long, near int"), "met")
        links.append(met.where("near = 2").select(F.col("pivot").alias("a"), F.col("id").alias("b")))
        bordered = met.where("near = 1").select("pivot").distinct()
        across = save(spread(met).where("near > 0").join(bordered, "pivot", "left_semi").select(
            "id", F.col("pivot").alias("group_id"), (F.col("near") - 1).alias("side")), "across")
        if not across.isEmpty():
            dealt.append(dealt_across(across))
        groups = met.where("near < 2").select("id", F.col("pivot").alias("group_id"))
        if groups.isEmpty():
            break
    else:
        dealt.append(dealt_in_blocks(groups, slice_rows=SLICE_ROWS))
    if dealt:
        links.append(confirmed_links(reduce(DataFrame.union, dealt).join(sets, "id"), percent, to_sets))
    return reduce(DataFrame.union, links)
