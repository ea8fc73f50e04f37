"""Groups of embedding vectors that point almost the same way.

Spherical k-means deals the vectors to cells, and cosines are computed between
blocks of vectors within each cell. No link is lost at a border: a vector also
visits every other cell in which a vector similar enough to it may lie. The
number of cells is the one that leaves the fewest pairs to compare. The clearer
the vectors' clusters, the more cells and the less work; vectors spread evenly
in all directions have borders everywhere, and nearly every two blocks meet.

Dense groups of near copies would make their cell's work grow with the square
of the group. A centre that has many vectors within half the linking angle gets
a ball of its own: these all link to each other, so they are counted rather
than compared, and only vectors from around the ball are compared with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored
from tallyho.llm.vectors import all_finite, lists, matrix, pieces, usual_length
from tallyho.operators.graph import connected_components

# Centres are fitted to about so many vectors each, drawn by hash, in so many rounds.
FITTED_TO = 64
ROUNDS = 3
# Sample by which the number of cells is chosen.
TRIED = 1024
# Vectors within half the linking angle of a centre that make it a ball.
DENSE = 256
BLOCK = 8192
CHUNK = 512
# Keeps rounding errors from dropping vectors at a border.
MARGIN = 1e-9
# Cosines in single precision are this exact at least; those that may reach the limit are computed again.
ROUGHLY = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, length: int, count: int) -> np.ndarray:
    """Centres of spherical k-means, one for every root of ``count`` vectors, those of most vectors first.

    They are fitted to a sample of about FITTED_TO vectors a centre. Links
    don't depend on where the centres lie, only the amount of work does.
    """
    cells = math.ceil(math.sqrt(count))
    order = F.xxhash64("vector")
    share = min(1.0, FITTED_TO * cells / count)
    drawn = vectors.where(F.pmod(order, F.lit(1 << 20)) < F.lit(math.ceil(share * (1 << 20)))).select("vector")
    sample = stored(drawn, "fitted-vectors")
    first = sample.orderBy(order, "vector").limit(cells)
    centres = unit(np.array([r.vector for r in first.collect()], np.float64))

    for _ in range(ROUNDS):

        def nearest(batches: Iterator[pa.RecordBatch], now: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, len(now)):
                x = unit(matrix(batch.column("vector"), length))
                yield pa.RecordBatch.from_pydict({"cell": (x @ now.T).argmax(axis=1), "unit": lists(x)})

        def middle(table: pa.Table) -> pa.Table:
            total = matrix(table.column("unit").combine_chunks(), length).sum(axis=0)
            return pa.table({"n": [table.num_rows], "centre": lists(total[None])})

        dealt = sample.mapInArrow(nearest, "cell bigint, unit array<double>")
        found = dealt.groupBy("cell").applyInArrow(middle, "n bigint, centre array<double>").collect()
        found = sorted((r for r in found if any(r.centre)), key=lambda r: (-r.n, r.centre))
        if not found:
            break
        centres = unit(np.array([r.centre for r in found]))
    return centres


def far_apart(centres: np.ndarray, most: float) -> np.ndarray:
    """The first centre, and every later one whose cosines with those taken before stay below ``most``."""
    taken, n = centres.copy(), 1
    for c in centres[1:]:
        if (taken[:n] @ c).max() < most:
            taken[n] = c
            n += 1
    return taken[:n]


def visited(x: np.ndarray, cells: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and all cells that may hold vectors similar enough to it.

    Vectors of another cell lie beyond the plane halfway between both centres.
    Those as far from the plane as linked vectors can be apart don't visit it.
    """
    cosines = x @ cells.T
    own = cosines.argmax(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * cells[own] @ cells.T))
    reach = math.sqrt(2 - 2 * least)
    return own, cosines[np.arange(len(x)), own][:, None] - cosines <= reach * between + MARGIN


def fewest_pairs(sample: np.ndarray, centres: np.ndarray, least: float) -> np.ndarray:
    """One centre, all of them, or those apart from each other: whichever leave the fewest pairs within cells."""
    tried = [centres[:1], *[far_apart(centres, most) for most in (0.2, 0.4, 0.6, 0.8)], centres]
    return min(tried, key=lambda cells: (visited(sample, cells, least)[1].sum(axis=0).astype(float) ** 2).sum())


def dense_centres(vectors: DataFrame, length: int, centres: np.ndarray, half: float) -> np.ndarray:
    """Centres with at least DENSE vectors nearest to them that lie within half the linking angle."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(centres), np.int64)
        for batch in pieces(batches, len(centres)):
            cosines = unit(matrix(batch.column("vector"), length)) @ centres.T
            n += np.bincount(cosines.argmax(axis=1)[cosines.max(axis=1) >= half], minlength=len(centres))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"centre": used, "n": n[used]})

    found = vectors.select("vector").mapInArrow(close, "centre bigint, n bigint").groupBy("centre").agg(F.sum("n").alias("n"))
    return centres[sorted(r.centre for r in found.where(F.col("n") >= DENSE).collect())]


def placed(vectors: DataFrame, length: int, balls: np.ndarray, cells: np.ndarray, least: float) -> DataFrame:
    """Where each vector is compared: rows (cell, inner, counts, vertex, node, copies, unit).

    A ball's own vectors are ``inner``; they share one vertex of the graph of
    links. Cells follow the balls in number. ``counts`` tells whether the
    vector's links are counted there, which holds in one place for every link.
    """
    angle = math.acos(least)
    half, around = math.cos(angle / 2) + MARGIN, math.cos(min(math.pi, 1.5 * angle)) - MARGIN

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, length * (len(balls) + len(cells))):
            x = unit(matrix(batch.column("vector"), length))
            rows = np.arange(len(x))
            places = []
            in_ball = np.zeros(len(x), bool)
            if len(balls):
                to_balls = x @ balls.T
                own = to_balls.argmax(axis=1)
                in_ball = to_balls[rows, own] >= half
                visits = to_balls >= around
                visits[rows, own] &= ~in_ball
                places.append((rows[in_ball], own[in_ball], True, True))
                for outside in (False, True):
                    r, c = np.nonzero(visits & (in_ball != outside)[:, None])
                    places.append((r, c, False, outside))
            own, visits = visited(x, cells, least)
            visits[in_ball] = False
            r, c = np.nonzero(visits)
            for home in (False, True):
                chosen = (own[r] == c) == home
                places.append((r[chosen], c[chosen] + len(balls), False, home))
            for r, c, inner, counts in places:
                if len(r):
                    node = batch.column("node").to_numpy()[r]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "cell": c,
                            "inner": np.full(len(r), inner),
                            "counts": np.full(len(r), counts),
                            "vertex": np.where(in_ball[r], -1 - to_balls[r].argmax(axis=1), node) if len(balls) else node,
                            "node": node,
                            "copies": batch.column("copies").to_numpy()[r],
                            "unit": lists(x[r]),
                        }
                    )

    schema = "cell bigint, inner boolean, counts boolean, vertex bigint, node bigint, copies bigint, unit array<double>"
    return vectors.select("node", "copies", "vector").mapInArrow(deal, schema)


def tiles(places: DataFrame) -> DataFrame:
    """Deal the rows of each cell to pairs of blocks, so that every two blocks meet in one tile.

    Blocks of a ball's own vectors meet only the blocks of its visitors.
    """
    sizes = places.groupBy("cell").agg(F.count_if("inner").alias("inside"), F.count_if(~F.col("inner")).alias("outside"))
    blocks = sizes.select("cell", *[F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("inside", "outside")])
    cut = places.join(F.broadcast(blocks.where("outside > 0")), "cell")
    ball = F.col("inside") > 0
    own = F.pmod(F.hash("node"), F.when(F.col("inner"), F.col("inside")).otherwise(F.col("outside")))
    opposite = F.when(ball & ~F.col("inner"), F.col("inside")).otherwise(F.col("outside"))
    met = cut.withColumn("ball", ball).withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), opposite - 1)))
    left = F.when(F.col("ball"), F.when(F.col("inner"), F.col("own")).otherwise(F.col("met"))).otherwise(F.least("own", "met"))
    right = F.when(F.col("ball"), F.when(F.col("inner"), F.col("met")).otherwise(F.col("own"))).otherwise(F.greatest("own", "met"))
    is_left = F.when(F.col("ball"), F.col("inner")).otherwise(F.col("own") == left)
    return met.select("cell", "ball", left.alias("i"), right.alias("j"), is_left.alias("left"), "counts", "vertex", "node", "copies", "unit")


def compared(dealt: DataFrame, length: int, least: float) -> DataFrame:
    """Links found by each tile: rows (node, links) and edges (vertex, to)."""

    def compare(tile: pa.Table) -> pa.Table:
        units = matrix(tile.column("unit").combine_chunks(), length)
        left, counts, ball, vertex, node, copies = (tile.column(c).to_numpy() for c in ("left", "counts", "ball", "vertex", "node", "copies"))
        same = not ball[0] and tile.column("i")[0] == tile.column("j")[0]
        rows = np.flatnonzero(left)
        columns = rows if same else np.flatnonzero(~left)
        near = np.empty((len(rows), len(columns)), bool)
        rough, right = units.astype(np.float32), units[columns].T
        for k in range(0, len(rows), CHUNK):
            part = rows[k : k + CHUNK]
            near[k : k + CHUNK] = rough[part] @ rough[columns].T >= least - ROUGHLY
            some = k + np.flatnonzero(near[k : k + CHUNK].any(axis=1))
            near[some] = units[rows[some]] @ right >= least
        if same:
            np.fill_diagonal(near, False)
        links = np.zeros(len(node), np.int64)
        for k in range(0, len(rows), CHUNK):
            links[rows[k : k + CHUNK]] = near[k : k + CHUNK] @ copies[columns]
            if not same:
                links[columns] += copies[rows[k : k + CHUNK]] @ near[k : k + CHUNK]
        some, label = near.any(axis=1), vertex.copy()
        rows, near = rows[some], near[some]
        before = None
        while not np.array_equal(before, label):
            before = label.copy()
            for r, linked in zip(rows, near, strict=True):
                around = columns[linked]
                label[r] = label[around] = min(label[r], label[around].min())
        counted, joined = (links > 0) & counts, np.unique(np.stack([vertex, label])[:, vertex != label], axis=1)
        none = [None] * joined.shape[1]
        return pa.table(
            {
                "node": pa.array([*node[counted].tolist(), *none], pa.int64()),
                "links": pa.array([*links[counted].tolist(), *none], pa.int64()),
                "vertex": pa.array([None] * int(counted.sum()) + joined[0].tolist(), pa.int64()),
                "to": pa.array([None] * int(counted.sum()) + joined[1].tolist(), pa.int64()),
            }
        )

    return dealt.groupBy("cell", "i", "j").applyInArrow(compare, "node bigint, links bigint, vertex bigint, to bigint")


def group_near(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings``, which has vec_id and embedding.

    Two rows link when the cosine of their vectors is at least ``least``, over
    a half. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks the one row that
    stands for the group. Repeated rows are rows of their own and link with
    each other. A vector that is null, empty, zero, of another length than
    most, or holds null or non-finite entries links with nothing.
    """
    if not 0.5 < least <= 1:
        raise ValueError("the least cosine must be over 0.5 and at most 1")
    vector = F.col("embedding")
    usable = all_finite(vector) & F.coalesce(F.exists(vector, lambda c: c != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, vector.cast("array<double>")).alias("vector"))
    length = usual_length(rows.where("vector is not null"), "vector")
    rows = rows.withColumn("vector", F.when(F.size("vector") == length, F.col("vector")))
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not length:
        return alone.withColumn("kept", F.lit(True))

    distinct = rows.where("vector is not null").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low"))
    vectors = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    centres = fit_centres(vectors, length, vectors.count())
    half = math.cos(math.acos(least) / 2) + MARGIN
    balls = dense_centres(vectors, length, far_apart(centres, half), half)
    drawn = vectors.orderBy(F.xxhash64("vector", F.lit(1)), "vector").limit(TRIED).select("vector").collect()
    cells = fewest_pairs(unit(np.array([r.vector for r in drawn])), centres, least)
    places = stored(placed(vectors, length, balls, cells, least), "places")
    found = stored(compared(tiles(places), length, least), "links")

    inner = F.col("inner")
    home = places.where("counts").groupBy("node").agg(F.min("vertex").alias("vertex"))
    links = found.where("node is not null").groupBy("node").agg(F.sum("links").alias("links"))
    inside = places.where(inner).groupBy("vertex").agg(F.sum("copies").alias("inside"))
    joined = connected_components(found.where("vertex is not null").select(F.col("vertex").alias("src"), F.col("to").alias("dst")))
    joined = joined.select(F.col("node").alias("vertex"), "component")
    each = vectors.drop("vector").join(home, "node").join(links, "node", "left").join(F.broadcast(inside), "vertex", "left").join(joined, "vertex", "left")
    own_links = F.coalesce("links", F.lit(0)) + F.coalesce("inside", "copies") - 1
    each = stored(each.select("node", "low", own_links.alias("n_links"), F.coalesce("component", "vertex").alias("component")), "linked")
    lowest = stored(each.groupBy("component").agg(F.min("low").alias("component_id")), "lowest")
    named = each.join(lowest, "component").select("node", "n_links", "component_id")
    known = stored(vectors.select("vector", "node").join(named, "node").drop("node"), "named")
    together = rows.join(known, "vector").select("vec_id", "n_links", "component_id").unionByName(alone)
    return together.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings with a cosine of at least 0.95."""
    return group_near(read_table(spark, folder, "embeddings"))
