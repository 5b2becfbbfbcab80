"""Near-duplicate documents: an exact Jaccard join on sets of word shingles, split by set size.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  How candidates are found depends on the size of a set.

* **Light sets** have few large subsets.  All subsets large enough to be shared
  with a partner are enumerated, and equal subsets meet.
* **Heavy sets** are found through inverted lists from shingles to sets.  Two
  similar sets share one of their rarest shingles, so only those are listed.

The boundary is the size up to which enumerating subsets costs less than
scanning lists.  Sets just below it are also listed, to meet partners above it.

"Rare" is judged by a table of 2**20 counters over all shingles of the corpus.
It has the same size for any input, so it can be broadcast.  Any order of
shingles gives right results; this one keeps lists short.

Equal sets are joined first and stand for all their documents.  In each list,
every set is compared with the smallest id.  Most groups of copies are then
connected, and only sets of different groups that still share a list are
compared further.  Bitmaps rule out most pairs without reading their texts; a
short one of fixed length goes first, then one as long as the set needs.

A group of similar texts that aren't copies can hold very many such pairs.  They
are never passed on one by one: a task that compares a list sends just enough of
them to keep everything connected that they connect.  Sets connected in this way
form a *candidate group*, whose members meet once, with their whole shingle sets,
and are compared exactly.  Again only links that connect something are returned,
so what is stored and shuffled grows with the number of sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staryard.operators.components import connected_components
from staryard.llm.corpus import documents, small_batches, stored, text_or_empty
from staryard.llm.word_hashes import chunks, mix, sequence_hashes, word_hashes

CELL_BITS = 20
CELLS_PER_ROW = 4096
BITMAP_BITS = 256
LIST_COST = 64  # most entries of one list that the boundary reckons with
BLOCK = 4096  # sets of one list that are compared in one task
GROUP_SHINGLES = 1 << 20  # shingles of one candidate group that a task compares with as many others
BROADCAST_IDS = 2_000_000  # about 64 MB in each executor

_SUBSET = np.uint64(0xA0761D6478BD642F)


def shingles(texts: list[bytes], width: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, repeats included; a text with fewer words is one shingle."""
    for first, end in chunks(texts):
        words, starts = word_hashes(texts[first:end], lower)
        runs = sequence_hashes(words, width)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= width:
                yield runs[a : b - width + 1]
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else words[:0]


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


class Sizes:
    """What a similarity threshold, in percent, means for set sizes."""

    def __init__(self, percent: int, load: float):
        self.percent = percent
        self.light = 0
        while self.subsets(self.light + 1) <= self.listed(self.light + 1) * min(max(load, 1.0), LIST_COST):
            self.light += 1

    def shared(self, size: int) -> int:
        """Least number of shingles that a set of this size shares with a linked one."""
        return -(-size * self.percent // 100)

    def listed(self, size: int) -> int:
        """Number of its rarest shingles of which any linked set holds one."""
        return size - self.shared(size) + 1

    def subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(size - self.shared(size) + 1))

    def needs_lists(self, size: int) -> bool:
        return size * 100 // self.percent > self.light


def subset_keys(own: np.ndarray, least: int) -> np.ndarray:
    """A key for each subset of ``own`` with at least ``least`` elements; equal subsets have equal keys."""
    values = mix(own ^ _SUBSET)
    whole = values.sum(dtype=np.uint64)
    keys = []
    for k in range(len(own) - least + 1):
        left_out = np.array(list(combinations(range(len(own)), k)), dtype=np.int64).reshape(comb(len(own), k), k)
        keys.append(whole - values[left_out].sum(axis=1, dtype=np.uint64) + _SUBSET * np.full(1, len(own) - k, np.uint64))
    return mix(np.concatenate(keys))


def parity_bitmap(own: np.ndarray, bits: int) -> np.ndarray:
    """Bit i tells whether an odd number of shingles fall on i, so two sets differ in at least as many places as their bitmaps."""
    places = (own & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def differing_bits(one: bytes, two: bytes) -> int:
    """In how many places two bitmaps of power-of-two lengths differ, the longer one folded to the shorter one's length."""
    x, y = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
    words = min(len(x), len(y))
    folded = np.bitwise_xor.reduce(np.concatenate([x.reshape(-1, words), y.reshape(-1, words)]), axis=0)
    return int(np.bitwise_count(folded).sum())


def text_bytes(batch: pa.RecordBatch, column: int = 1) -> list[bytes]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def shingle_load(rows: DataFrame, width: int, lower: bool = True) -> np.ndarray:
    """How many shingles of the corpus (``id``, ``text``) fall into each of the 2**20 cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in small_batches(batches):
            for found in _grouped(shingles(text_bytes(batch), width, lower)):
                total += np.bincount(cells(found), minlength=len(total))
        yield from _counter_rows({i: c for i, c in enumerate(total.reshape(-1, CELLS_PER_ROW)) if c.any()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from _counter_rows(total)

    schema = "part int, counts binary"
    load = np.zeros((1 << CELL_BITS) // CELLS_PER_ROW * CELLS_PER_ROW, dtype=np.int64).reshape(-1, CELLS_PER_ROW)
    for row in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add_up, schema).collect():  # 8 MB at most
        load[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return load.reshape(-1)


def _grouped(arrays: Iterator[np.ndarray], size: int = 1 << 18) -> Iterator[np.ndarray]:
    held, n = [], 0
    for a in arrays:
        held.append(a)
        n += len(a)
        if n >= size:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _counter_rows(counters: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if counters:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters), pa.int32()), pa.array([c.tobytes() for c in counters.values()], pa.binary())],
            names=["part", "counts"],
        )


def shingle_sets(rows: DataFrame, width: int, percent: int, load: np.ndarray) -> DataFrame:
    """Per row of ``rows`` (``id``, ``text``): set size ``n``, its 128-bit mark, two bitmaps and the keys it is found by."""
    shared = rows.sparkSession.sparkContext.broadcast(load)
    sizes = Sizes(percent, float(load.mean()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        for batch in small_batches(batches):
            out: list[tuple] = []
            for found in shingles(text_bytes(batch), width):
                own = np.unique(found)
                n = len(own)
                keys = []
                if 0 < n <= sizes.light:
                    keys.append(subset_keys(own, sizes.shared(n)))
                if n and sizes.needs_lists(n):
                    keys.append(own[np.argsort(rank[cells(own)], kind="stable")[: sizes.listed(n)]])
                mark = mix(own ^ np.uint64(1)).sum(dtype=np.uint64), mix(own ^ np.uint64(2)).sum(dtype=np.uint64)
                out.append(
                    (
                        n,
                        int(mark[0].view(np.int64)),
                        int(mark[1].view(np.int64)),
                        parity_bitmap(own, BITMAP_BITS).view(np.int64),
                        parity_bitmap(own, max(BITMAP_BITS, 1 << n.bit_length())).tobytes(),
                        np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64),
                    )
                )
            n, m1, m2, bitmap, wide, keys = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(m1, pa.int64()),
                    pa.array(m2, pa.int64()),
                    pa.array(bitmap, pa.list_(pa.int64())),
                    pa.array(wide, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n", "m1", "m2", "bitmap", "wide", "keys"],
            )

    return rows.mapInArrow(describe, "id long, n long, m1 long, m2 long, bitmap array<long>, wide binary, keys array<long>")


def _may_link(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that sizes and bitmaps don't rule out: sets differ in as many places as their bitmaps at least."""
    one, two = (distinct.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("bitmap").alias(f"bits{c}")) for c in "ab")
    differ = sum(F.bit_count(F.get("bitsa", i).bitwiseXOR(F.get("bitsb", i))) for i in range(BITMAP_BITS // 64))
    return (
        pairs.join(one, "a")
        .join(two, "b")
        .where(F.least("na", "nb") * 100 >= percent * F.greatest("na", "nb"))
        .where(differ * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb")))
        .select("a", "b")
    )


def _may_link_closely(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that the longer bitmaps don't rule out either."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(2, 5)]
            keep = [differing_bits(x, y) * (100 + percent) <= (100 - percent) * both for both, x, y in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (distinct.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("wide").alias(f"wide{c}")) for c in "ab")
    found = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("na") + F.col("nb")).alias("both"), "widea", "wideb")
    return found.mapInArrow(near, "a long, b long")


def few_or_all(ids: DataFrame, name: str) -> DataFrame:
    """``ids`` stored, and broadcast to whatever joins them while they are few, so that texts needn't be shuffled."""
    ids = stored(ids, name)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _members(rows: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The full shingle sets (``id``, ``shingles``) of some ids; only their texts are read again."""
    wanted = few_or_all(ids, "candidate-ids")
    found = rows.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_full_sets(width), "id long, shingles array<long>")
    return stored(found, "candidate-sets")


def _linked(pairs: DataFrame, distinct: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = stored(_may_link_closely(pairs, distinct, percent), "candidate-pairs")
    members = _members(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), width)
    left = members.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = members.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(both * 100 >= percent * (F.size("sa") + F.size("sb") - both))
        .select("a", "b")
    )


class Forest:
    """Which of ``n`` things are connected so far, as an array with the same number for connected ones."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def top(self, i: int) -> int:
        while self.root[i] != i:
            i = self.root[i]
        return i

    def connect(self, a: int, b: int) -> bool:
        """Connects two things; false if they already were."""
        a, b = self.top(a), self.top(b)
        self.root[max(a, b)] = min(a, b)
        return a != b

    def flatten(self) -> None:
        while ((higher := self.root[self.root]) != self.root).any():
            self.root = higher


def _unsettled_pairs(lists: DataFrame, labelled: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that connect all those which share a list but no component yet and may be linked.

    A long list is cut into blocks, and each task compares one pair of blocks.
    """
    lists = lists.join(labelled.select("id", "component"), "id")
    mixed = lists.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("length")
    )
    blocks = F.ceil(F.col("length") / BLOCK)
    open_lists = lists.join(mixed.where(F.col("low") < F.col("high")).select("key", blocks.alias("blocks")), "key")
    dealt = _in_pairs_of_blocks(open_lists.drop("component").join(labelled, "id")).select(
        "key", "first", "second", "block", "id", "n", "component", "bitmap", "wide"
    )

    ordered = dealt.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            keys = np.stack([table[c].to_numpy() for c in ("key", "first", "second")])
            last = len(table) - int((keys == keys[:, -1:]).all(axis=0).sum()) if len(table) else 0
            yield _connecting_pairs(table.slice(0, last), percent)
            held = table.slice(last)  # one pair of blocks at most
        if held:
            yield _connecting_pairs(held, percent)

    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _in_pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Deals rows with an ``id`` into ``blocks`` blocks and repeats them for every pair of blocks (``first``, ``second``) they are part of."""
    return (
        members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )


def _connecting_pairs(table: pa.Table, percent: int) -> pa.RecordBatch:
    """For a table sorted by ``key``, ``first``, ``second``: pairs that connect all rows of a pair of blocks that may be linked."""
    key, first, second, block, ids, sizes, groups = (
        table[c].to_numpy() for c in ("key", "first", "second", "block", "id", "n", "component")
    )
    bitmaps = table["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), BITMAP_BITS // 64)
    wide = table["wide"].to_pylist()
    forest = Forest(len(ids))
    found = []
    x = np.arange(len(ids))
    for step in range(1, len(ids)):
        x = x[x + step < len(ids)]
        y = x + step
        x = x[(key[x] == key[y]) & (first[x] == first[y]) & (second[x] == second[y])]
        if not len(x):
            break
        y = x + step
        near = (groups[x] != groups[y]) & (forest.root[x] != forest.root[y]) & ((block[x] != block[y]) | (first[x] == second[x]))
        near &= np.minimum(sizes[x], sizes[y]) * 100 >= percent * np.maximum(sizes[x], sizes[y])
        a, b = x[near], y[near]
        differ = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64)
        most = (100 - percent) * (sizes[a] + sizes[b])
        keep = differ * (100 + percent) <= most
        before = len(found)
        for i, j, limit in zip(a[keep].tolist(), b[keep].tolist(), most[keep].tolist(), strict=True):
            if differing_bits(wide[i], wide[j]) * (100 + percent) <= limit and forest.connect(i, j):
                found.append((ids[i], ids[j]))
        if len(found) > before:
            forest.flatten()
    return _pairs(found)


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.unique(np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _links_in_groups(pairs: DataFrame, labelled: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all linked sets of each candidate group, the components of ``pairs``.

    ``labelled`` gives each set's ``component`` by the links found so far.  A
    large group is cut into blocks, and each task compares one pair of blocks.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = ids.join(connected_components(pairs).withColumnRenamed("component", "group"), "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    members = _members(rows, ids, width).join(groups, "id").join(labelled, "id")
    sizes = groups.join(labelled, "id").groupBy("group").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    dealt = _in_pairs_of_blocks(members.join(sizes, "group"))

    def compare(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_links(table, percent)])

    return dealt.groupBy("group", "first", "second").applyInArrow(compare, "a long, b long")


def _links(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Linked pairs that connect all linked rows of one pair of blocks of a candidate group."""
    ids, block, component = (table[c].to_numpy() for c in ("id", "block", "component"))
    sets = table["shingles"].combine_chunks()
    ends = np.cumsum(np.append(0, sets.value_lengths().to_numpy()))
    places = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    sizes = np.diff(ends)
    across = len(np.unique(block)) > 1
    labels = np.unique(component, return_inverse=True)[1]
    forest = Forest(int(labels.max(initial=-1)) + 1)
    held = np.zeros(int(places.max(initial=-1)) + 1, dtype=bool)
    found = []
    for i in range(len(ids)):
        apart = forest.root[labels[i + 1 :]] != forest.root[labels[i]]
        apart &= np.minimum(sizes[i + 1 :], sizes[i]) * 100 >= percent * np.maximum(sizes[i + 1 :], sizes[i])
        if across:
            apart &= block[i + 1 :] != block[i]
        others = np.flatnonzero(apart) + i + 1
        if not len(others):
            continue
        own = places[ends[i] : ends[i + 1]]
        held[own] = True
        starts = np.cumsum(np.append(0, sizes[others][:-1]))
        both = np.add.reduceat(held[np.concatenate([places[ends[j] : ends[j + 1]] for j in others])].astype(np.int64), starts)
        held[own] = False
        linked = others[both * 100 >= percent * (sizes[others] + sizes[i] - both)]
        found += [(ids[i], ids[j]) for j in linked if forest.connect(labels[i], labels[j])]
        forest.flatten()
    return _pairs(found)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Shingles are ``width`` consecutive words (ASCII space separates words, A-Z
    count as a-z); a text with fewer words is one shingle.  Two documents are
    linked when 100 * |intersection| >= ``percent`` * |union|.  A NULL text or
    one without words has no shingles and no links.  Rows that share an id are
    one node.  A row with a NULL id has no links and a NULL component.  Ids are
    integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    sets = stored(shingle_sets(rows, width, percent, shingle_load(rows.select("id", "text"), width)), "shingle-sets")
    filled = sets.where((F.col("n") > 0) & F.col("id").isNotNull())
    marks = ["n", "m1", "m2"]
    groups = filled.groupBy(*marks).agg(F.min("id").alias("first"))
    distinct = stored(
        filled.join(groups, marks).where(F.col("id") == F.col("first")).select("id", "n", "bitmap", "wide", "keys").dropDuplicates(["id"]),
        "distinct-sets",
    )

    entries = distinct.select("id", F.explode("keys").alias("key"))
    heads = entries.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
    lists = stored(entries.join(heads.where(F.col("head") < F.col("last")).drop("last"), "key"), "shingle-lists")
    stars = lists.where(F.col("id") != F.col("head")).select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = _linked(_may_link(stars, distinct, percent), distinct, rows, width, percent).checkpoint()
    parts = connected_components(links)
    labelled = distinct.drop("keys").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    pairs = stored(_unsettled_pairs(lists.select("key", "id"), labelled, percent), "connecting-pairs")
    more = _links_in_groups(pairs, labelled.select("id", "n", "component"), rows, width, percent).checkpoint()
    known = parts.toDF("a", "b")  # says the same as the first links, in fewer rounds
    components = connected_components(known.unionByName(more)).withColumnRenamed("id", "first")

    return (
        sets.select("id", *marks)
        .join(groups, marks, "left")
        .join(components, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when((F.col("n") == 0) | F.col("id").isNull(), F.col("id"))
            .otherwise(F.coalesce("component", "first"))
            .alias("component_id"),
        )
    )


def _full_sets(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [np.unique(s).view(np.int64) for s in shingles(text_bytes(batch), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["id", "shingles"]
            )

    return full


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns, keeping of each group of linked documents only the one with the smallest ``doc_id``."""
    groups = near_duplicates(docs, width, percent)
    dropped = few_or_all(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), width=3, percent=90)
