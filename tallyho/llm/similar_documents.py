"""Groups of documents that share most of their word shingles.

Documents with equal shingle sets form one class, and classes link when the
Jaccard similarity of their sets reaches a percentage. No link is lost:

1. Similar sets share one of their rarest shingles, so classes meet under
   these as keys. Rarity comes from counts over all documents.
2. Every class is compared with up to four classes under each of its keys, the
   key's pivots. That joins most groups without ever pairing all their members.
3. Under keys whose classes are still apart, a tree over group counts finds
   the pairs across that may be similar, block by block.

In both steps group counts rule out pairs first, and whole sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored, with_possible_keys
from tallyho.llm.count_tree import (
    FINE_GROUPS,
    GROUPS,
    PAIRS,
    CountTree,
    group_counts,
    large_may_share,
    may_reach,
    may_share,
    odd_groups,
    odd_groups_of_large,
)
from tallyho.llm.shingles import mix, shingle_sets
from tallyho.operators.graph import connected_components

CELLS = 1 << 16
BLOCK = 512
# Rows of whole sets, and of group counts, weigh so many times the rows of other stored tables.
SET_WEIGHT = 50
COUNTS_WEIGHT = 5
ROWS = 512
# A key's pivots are its smallest classes after flipping these bits, which draws
# three as classes are hashes, and the one whose rarest shingles are most common:
# among near copies, the least edited.
FLIPS = (0, -1, 0x5555555555555555)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _class(shingles: np.ndarray) -> int:
    """One number for a set, the same in whatever order and place it is found."""
    a = mix(shingles).sum(keepdims=True, dtype=np.uint64)
    b = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(keepdims=True, dtype=np.uint64)
    return int(mix(a + np.uint64(31) * mix(b)).view(np.int64)[0])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def classes_and_counts(documents: DataFrame, width: int) -> DataFrame:
    """Per document its class and set size; besides, rows that count shingles per cell of their hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in _small(batches):
            sets = shingle_sets(batch.column("text"), width)
            if any(map(len, sets)):
                cells += np.bincount((np.concatenate(sets) >> np.uint64(48)).astype(np.int64), minlength=CELLS)
            kinds = pa.array([_class(s) if len(s) else None for s in sets], pa.int64())
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), kinds, none, none], names)
        used = np.flatnonzero(cells)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(used), pa.array(cells[used])], names)

    names = ["doc_id", "n_shingles", "class", "cell", "count"]
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, ", ".join(f"{n} bigint" for n in names))


def rare_keys(documents: DataFrame, width: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """(key, class, common) for the rarest shingles of each class, and (class, counts) once for each class and task.

    ``common`` tells how common these shingles are in the whole corpus.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _small(batches):
            keys, owners, common, new, counts = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                if not len(shingles) or (own := _class(shingles)) in seen:
                    continue
                seen.add(own)
                by_rarity = ranks[(shingles >> np.uint64(48)).astype(np.int64)] | (shingles & np.uint64((1 << 48) - 1))
                length = len(shingles) - -(-percent * len(shingles) // 100) + 1
                keys.append(np.partition(by_rarity, length - 1)[:length])
                owners.append(np.full(length, own, np.int64))
                common.append(np.full(length, (keys[-1] >> np.uint64(48)).sum() // np.uint64(length), np.int32))
                new.append(own)
                counts.append(_packed(group_counts(shingles)) + odd_groups(shingles).tobytes() + odd_groups_of_large(shingles).tobytes())
            if new:
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(common)), pa.nulls(sum(map(len, keys)), pa.binary())], names)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(new), pa.int64()), pa.array(new, pa.int64()), pa.nulls(len(new), pa.int32()), pa.array(counts, pa.binary())], names)

    names = ["key", "class", "common", "counts"]
    return documents.select("text").mapInArrow(read, "key bigint, class bigint, common int, counts binary")


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, all their lowest ones first: the others are mostly zeros, which shuffles then compress away."""
    return counts.astype("<u4").view(np.uint8).reshape(GROUPS, 4).T.tobytes()


def _points(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Group counts and odd fine groups of each row, and those of large sets."""
    rows = column.to_pylist()
    fixed = 4 * GROUPS + FINE_GROUPS // 8
    both = np.frombuffer(b"".join(r[:fixed] for r in rows), np.uint8).reshape(-1, fixed)
    counts = np.ascontiguousarray(both[:, : 4 * GROUPS].reshape(-1, 4, GROUPS).transpose(0, 2, 1))
    odd = np.ascontiguousarray(both[:, 4 * GROUPS :]).view("<u4")
    return counts.view("<u4")[:, :, 0], odd, [np.frombuffer(r, "<u4", offset=fixed) for r in rows]


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Join a class's value to either end of each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("class").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _possible(pairs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, odd_a, large_a), (b, odd_b, large_b) = (_points(batch.column(f"counts_{end}")) for end in "ab")
            sizes = a.sum(axis=1, dtype=np.int64), b.sum(axis=1, dtype=np.int64)
            near = may_reach(np.minimum(a, b).sum(axis=1, dtype=np.int64), *sizes, percent) & may_share(odd_a, odd_b, *sizes, percent)
            for k in np.flatnonzero(near):
                near[k] = large_may_share(large_a[k], large_b[k], sizes[0][k], sizes[1][k], percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return _with_both(pairs, counts, "counts").select("a", "b", "counts_a", "counts_b").mapInArrow(read, "a bigint, b bigint")


def _linked(pairs: DataFrame, documents: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of classes whose whole sets are similar enough. ``first`` has a document of each class."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("class"), found], ["class", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(bool(may_reach(np.int64(shared), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    chosen = stored(first.select("class", "doc_id").join(wanted, "class"), "compared", 2 * pairs.count())
    texts = with_possible_keys(documents.select("doc_id", "text"), "doc_id", chosen).join(chosen, "doc_id")
    whole = stored(texts.select("class", "text").mapInArrow(sets, "class bigint, set binary"), "sets", SET_WEIGHT * chosen.count())
    return _with_both(pairs, whole, "set").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def _across(shared: DataFrame, components: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different components that meet under a key and may be similar.

    Keys with many classes are cut into blocks, and every two blocks meet in a
    task of their own. Pairs with a key's pivots were compared before. The
    shingles of a passage are keys of the same classes, of which one is enough.
    """
    named = shared.join(components.select(F.col("node").alias("class"), "component"), "class", "left")
    rows = shared.count()
    named = stored(named.withColumn("component", F.coalesce("component", "class")), "members", rows)
    alike = [F.bit_xor("class").alias("x"), F.bit_xor(F.xxhash64("class")).alias("y")]
    apart = named.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), *alike)
    apart = apart.where("n > 2 and low < high").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    apart = stored(apart.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "apart", rows)
    members = named.where(~F.array_contains("pivots", F.col("class"))).join(apart, "key").join(counts, "class")
    own = F.pmod(F.hash("class"), F.col("blocks"))
    met = members.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = met.select("key", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "own", "class", "component", "counts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            tile = np.stack([table.column(c).to_numpy() for c in ("key", "i", "j")], axis=1)
            cuts = np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = table.slice(last)
            yield from found(table.slice(0, last), np.append(0, cuts))
        if rest is not None:
            yield from found(rest, np.array([0, rest.num_rows]))

    def found(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        points, odd, large = _points(table.column("counts"))
        sizes = points.sum(axis=1, dtype=np.int64)
        i, j, own, component, kind = (table.column(c).to_numpy() for c in ("i", "j", "own", "component", "class"))
        some = set()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if (component[a:b] == component[a]).all():
                continue
            here = np.arange(a, b)[own[a:b] == i[a]]
            there = np.arange(a, b)[own[a:b] == j[a]]
            if not len(here) or not len(there):
                continue
            tree = CountTree(points[here])
            x, y = tree.pairs(tree if i[a] == j[a] else CountTree(points[there]), percent)
            x, y = here[x], there[y]
            new = component[x] != component[y]
            x, y = x[new], y[new]
            for k in range(0, len(x), PAIRS):
                p, q = x[k : k + PAIRS], y[k : k + PAIRS]
                near = may_share(odd[p], odd[q], sizes[p], sizes[q], percent)
                near[near] = [large_may_share(large[m], large[n], sizes[m], sizes[n], percent) for m, n in zip(p[near], q[near], strict=True)]
                one, other = kind[p[near]], kind[q[near]]
                some.update(zip(np.minimum(one, other).tolist(), np.maximum(one, other).tolist(), strict=True))
        yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in some], pa.int64()), "b": pa.array([p[1] for p in some], pa.int64())})

    dealt = tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def group_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``documents``, which has doc_id and text.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at least ``percent`` per cent Jaccard similarity of distinct shingles of
    ``width`` words. A text with fewer words is one shingle; texts without
    words, and null, link with nothing. Ids are unique.
    """
    read = stored(classes_and_counts(documents, width), "classes")
    rows = read.where("cell is null").select("doc_id", "n_shingles", "class")
    n = rows.count()
    cells = np.zeros(CELLS, np.int64)
    for r in read.where("cell is not null").groupBy("cell").agg(F.sum("count").alias("n")).collect():
        cells[r.cell] = r.n
    ranks = np.empty(CELLS, np.uint64)
    ranks[np.argsort(cells, kind="stable")] = np.arange(CELLS, dtype=np.uint64) << np.uint64(48)
    of_class = [F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size")]
    first = stored(rows.where("class is not null").groupBy("class").agg(*of_class), "first", n)

    keyed = stored(rare_keys(documents, width, percent, ranks), "keys")
    keys = keyed.where("key is not null").select("key", "class", "common")
    counts = stored(keyed.where("key is null").groupBy("class").agg(F.first("counts").alias("counts")), "counts", n)
    flipped = [F.min(F.col("class").bitwiseXOR(F.lit(f).cast("bigint"))).alias(f"p{k}") for k, f in enumerate(FLIPS)]
    pivots = F.array_distinct(F.array("typical", *[F.col(f"p{k}").bitwiseXOR(F.lit(f).cast("bigint")) for k, f in enumerate(FLIPS)]))
    # Most keys have one class. Only the others are worth their pivots.
    often = keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    keys = stored(keys.join(stored(often, "often"), "key"), "repeated")
    met = keys.groupBy("key").agg(F.max_by("class", "common").alias("typical"), *flipped).select("key", pivots.alias("pivots")).where(F.size("pivots") > 1)
    shared = stored(keys.drop("common").join(stored(met, "met"), "key").distinct(), "shared")

    tried = shared.select(F.explode("pivots").alias("pivot"), "class").where("pivot != class")
    pairs = tried.select(F.least("pivot", "class").alias("a"), F.greatest("pivot", "class").alias("b")).distinct()
    most = shared.count()
    # Sets whose sizes differ too much can't be similar, whatever they share.
    sized = _with_both(pairs, first, "size").where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    near = stored(_possible(stored(sized.select("a", "b"), "pairs", most), counts, percent), "near", COUNTS_WEIGHT * most)
    links = stored(_linked(near, documents, first, width, percent), "links", SET_WEIGHT * near.count())
    joined = connected_components(links.toDF("src", "dst"))
    across = stored(_across(shared, joined, counts, percent), "across", COUNTS_WEIGHT * most)
    more = _linked(across, documents, first, width, percent).toDF("src", "dst")
    edges = joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionAll(more)
    components = stored(connected_components(edges), "components", n)

    member = first.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    member = stored(member, "member", n)
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(member.select("class", "component").join(stored(smallest, "smallest", n), "component").select("class", "component_id"), "named", n)
    return rows.join(named, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return group_similar(read_table(spark, folder, "documents").select("doc_id", "text"), width=4, percent=85)
