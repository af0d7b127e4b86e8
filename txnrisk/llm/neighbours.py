"""Near-duplicate vectors through a pruned neighbour graph.

Tight groups are first bundled: vectors within half the linking angle of a
centre are all linked to each other, so a bundle stands for its members and a
group of copies never becomes a set of pairs.  A robust-pruned flat graph of the
bundles is built on overlapping shards and searched from each shard's medoid;
what is found is verified exactly, and an audit against a full comparison of a
few vectors decides whether more overlap is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper
from txnrisk.llm.components import connected_components
from txnrisk.llm.vectors import as_lists, is_finite, matrix, one_per_id, spread_directions

#: Rows compared with each other at once; also the most that one task holds of a shard.
BLOCK_ROWS = 2048
#: Shards aim at this many rows; up to ``MAX_SHARDS`` centroids are fitted on ``SAMPLE_ROWS`` vectors.
SHARD_ROWS, MAX_SHARDS, SAMPLE_ROWS = 1024, 1024, 16_384
#: Out-links per vector and shard, candidates they are pruned from, and how much closer a link must be to replace another.
DEGREE, CANDIDATES, ALPHA = 12, 48, 1.2
#: Best vectors that a search keeps open, and searches run side by side.
BEAM, SEARCHES = 4, 256
#: Vectors compared with all others by the audit, and the share of their links that must have been found.
AUDIT_ROWS, LEAST_RECALL = 1000, 0.98
#: More than the rounding error of an angle.
SLACK = 1e-7

Bundle = "id long, bundle long, center array<double>, radius double, size long"


def units(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; a zero row stays zero."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, initial=0, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def bundle_rows(centers: np.ndarray, radii: np.ndarray, sizes: np.ndarray, widest: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of two rows or more that lie within ``widest`` of a common centre: members, centre, radius."""
    near = (centers.astype(np.float32) @ centers.astype(np.float32).T) >= math.cos(widest)
    np.fill_diagonal(near, False)
    free, found, degree = np.ones(len(centers), bool), [], near.sum(axis=1)
    for i in np.argsort(-degree, kind="stable")[: np.count_nonzero(degree)]:
        members = np.flatnonzero(near[i] & free)
        if not free[i] or not len(members):
            continue
        members = np.append(members, i)
        center = units((centers[members] * sizes[members, None]).sum(axis=0, keepdims=True))[0]
        reach = _angle(centers[members] @ center) + radii[members]
        members, reach = members[reach <= widest - SLACK], reach[reach <= widest - SLACK]
        if len(members) > 1:
            free[members] = False
            found.append((members, center, float(reach.max())))
    return found


def _bundle(batches, dim: int, widest: float):
    """Bundle the rows of each block; the member with the smallest id carries the bundle's centre, radius and size."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            ids, centers = np.asarray(block["id"]), matrix(block["center"], dim).copy()
            radii, sizes = np.asarray(block["radius"]).copy(), np.asarray(block["size"]).copy()
            heads, is_head = ids.copy(), np.ones(len(ids), bool)
            for members, center, radius in bundle_rows(centers, radii, sizes, widest):
                head = members[np.argmin(ids[members])]
                total = sizes[members].sum()
                heads[members], is_head[members] = ids[head], False
                is_head[head], centers[head], radii[head], sizes[head] = True, center, radius, total
            lists = as_lists(centers).to_pylist()
            kept = pa.array([c if h else None for c, h in zip(lists, is_head)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([block["id"], pa.array(heads), kept, pa.array(radii), pa.array(sizes)], ["id", "bundle", "center", "radius", "size"])


def _bundles(rows: DataFrame, dim: int, widest: float, keep) -> tuple[DataFrame, DataFrame]:
    """``id, bundle`` of every row, and the bundles ``id, center, radius, size``.

    Blocks of rows are bundled where they lie.  Bundles of several rows are then
    sorted so that close ones meet, and merged until that no longer helps, which
    leaves a group of copies with one bundle however many blocks it was in.
    """
    run = lambda batches: _bundle(batches, dim, widest)
    first = keep(rows.select("id", "center", F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size")).mapInArrow(run, Bundle), "bundled-0")
    owners, heads = first.select("id", "bundle"), first.where("center IS NOT NULL").drop("bundle")
    alone, groups = heads.where("size = 1"), heads.where("size > 1")
    count, step = groups.count(), 0
    while count > 1:
        step += 1
        few = matrix(pa.array([r.center for r in groups.orderBy(F.xxhash64("id")).limit(BLOCK_ROWS).select("center").collect()]), dim)
        ways = spread_directions(few, 64)

        def locate(batches):
            for batch in batches:
                near = matrix(batch["center"], dim) @ ways.T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmax(axis=1)), pa.array(-near.max(axis=1))], [*batch.schema.names, "way", "off"])

        located = groups.select("id", "center", "radius", "size").mapInArrow(locate, "id long, center array<double>, radius double, size long, way long, off double")
        sorted_groups = located.repartitionByRange(-(-count // BLOCK_ROWS), "way", "off", "id").sortWithinPartitions("way", "off", "id").drop("way", "off")
        merged = keep(sorted_groups.mapInArrow(run, Bundle), f"bundled-{step}")
        moved = merged.select(F.col("id").alias("old"), F.col("bundle").alias("new"))
        owners = keep(owners.join(moved, F.col("bundle") == F.col("old"), "left").select("id", F.coalesce("new", "bundle").alias("bundle")), f"owners-{step}")
        groups = merged.where("center IS NOT NULL").drop("bundle")
        before, count = count, groups.count()
        if before <= BLOCK_ROWS or count > 0.9 * before:
            break
    return owners, keep(alone.unionByName(groups), "bundles")


def fit_centroids(sample: np.ndarray, count: int, steps: int = 6) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors."""
    centers = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(steps):
        own = (sample @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, sample)
        centers = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, units(sums), centers)
    return centers


def pruned_links(rows: np.ndarray) -> np.ndarray:
    """Out-links of each row, robust-pruned from its nearest rows; unused places hold the row itself.

    The nearest candidate is linked and removes those that are ``ALPHA`` times
    closer to it than to the row, then the next one left, and so on.
    """
    n = len(rows)
    here = np.arange(n)
    apart = 2 - 2 * (rows.astype(np.float32) @ rows.astype(np.float32).T)
    apart[here, here] = np.inf
    width = min(CANDIDATES, n - 1)
    if not width:
        return here[:, None]
    near = np.argpartition(apart, width - 1, axis=1)[:, :width]
    order = np.argsort(apart[here[:, None], near], axis=1, kind="stable")
    near = near[here[:, None], order]
    far = apart[here[:, None], near]
    apart[here, here] = 0
    left, links = np.ones(near.shape, bool), np.tile(here[:, None], DEGREE)
    for k in range(min(DEGREE, width)):
        at = left.argmax(axis=1)
        some = left[here, at]
        chosen = np.where(some, near[here, at], here)
        links[:, k] = chosen
        left &= ~(some[:, None] & (ALPHA * apart[chosen[:, None], near] <= far))
        left[here, at] = False
    return links


def range_search(rows: np.ndarray, links: np.ndarray, limit, queries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and row of all pairs in range that a search of the graph meets.

    Each query walks greedily from the medoid and keeps the ``BEAM`` best rows
    open.  Then the range expands: the links of every row in range, and of the
    query's own row where ``own`` is not negative, are followed while they lead to
    more.  ``limit(query, row)`` is the least product in range.
    """
    n, count = len(rows), len(queries)
    medoid = int(np.argmax(rows @ rows.mean(axis=0)))
    each = np.arange(count)
    seen = np.zeros((count, n), bool)
    seen[:, medoid] = True
    at, score, opened = np.full((count, BEAM), medoid), np.full((count, BEAM), -np.inf, np.float32), np.zeros((count, BEAM), bool)
    score[:, 0] = queries @ rows[medoid]
    start = np.flatnonzero(score[:, 0] >= limit(each, np.full(count, medoid)))
    found = [(start, np.full(len(start), medoid))]
    while True:
        waiting = np.where(opened, -np.inf, score)
        best = waiting.argmax(axis=1)
        live = np.flatnonzero(waiting[each, best] > -np.inf)
        if not len(live):
            break
        opened[live, best[live]] = True
        step = links[at[live, best[live]]]
        new = ~seen[live[:, None], step]
        seen[live[:, None], step] = True
        value = np.where(new, np.einsum("qd,qwd->qw", queries[live], rows[step]), -np.inf).astype(np.float32)
        a, b = np.nonzero(new)
        a, b, v = live[a], step[a, b], value[a, b]
        near = v >= limit(a, b)
        found.append((a[near], b[near]))
        all_scores = np.concatenate([score[live], value], axis=1)
        top = np.argpartition(-all_scores, BEAM - 1, axis=1)[:, :BEAM]
        side = np.arange(len(live))[:, None]
        score[live] = all_scores[side, top]
        at[live] = np.concatenate([at[live], step], axis=1)[side, top]
        opened[live] = np.concatenate([opened[live], np.zeros(step.shape, bool)], axis=1)[side, top]
    has = np.flatnonzero(own >= 0)
    fresh = has[~seen[has, own[has]]]
    seen[fresh, own[fresh]] = True
    a, b = np.concatenate([*(f[0] for f in found), fresh]), np.concatenate([*(f[1] for f in found), own[fresh]])
    found.append((fresh, own[fresh]))
    while len(a):
        reached = np.unique((a[:, None] * n + links[b]).ravel())
        a, b = reached // n, reached % n
        new = ~seen[a, b]
        a, b = a[new], b[new]
        seen[a, b] = True
        near = np.concatenate([np.einsum("pd,pd->p", queries[a[i : i + 65_536]], rows[b[i : i + 65_536]]) for i in range(0, len(a), 65_536)] or [np.array([])]) >= limit(a, b)
        a, b = a[near], b[near]
        found.append((a, b))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _place(bundles: DataFrame, centroids: np.ndarray, overlap: int, dim: int) -> DataFrame:
    """Each bundle once for each of its ``overlap`` nearest shards."""

    def run(batches):
        for batch in batches:
            near = np.argsort(-(matrix(batch["center"], dim) @ centroids.T), axis=1, kind="stable")[:, :overlap]
            which = pa.array(np.repeat(np.arange(batch.num_rows), near.shape[1]))
            yield pa.RecordBatch.from_arrays([*(c.take(which) for c in batch.columns), pa.array(near.ravel())], [*batch.schema.names, "shard"])

    return bundles.select("id", "center", "radius", "size").mapInArrow(run, "id long, center array<double>, radius double, size long, shard long")


def _graph_pairs(bundles: DataFrame, centroids: np.ndarray, overlap: int, dim: int, least: float, keep, step: int) -> DataFrame:
    """``a, b, size_a, size_b, sure``: pairs of bundles of which all members are linked, or perhaps some."""
    widest = math.acos(least)
    placed = keep(_place(bundles, centroids, overlap, dim), f"placed-{step}")
    parts = placed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    placed = keep(placed.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")), f"parts-{step}")

    def build(rows: pa.Table) -> pa.Table:
        ids = np.asarray(rows["id"])
        return pa.table([rows["id"], as_lists(ids[pruned_links(matrix(rows["center"], dim))])], ["id", "links"])

    built = placed.groupBy("shard", "part").applyInArrow(build, "id long, links array<long>")
    graph = keep(built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links")), f"graph-{step}")

    def search(key, nodes: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if nodes.num_rows and asking.num_rows:
            nodes = nodes.sort_by("id")
            ids, radii, sizes = (np.asarray(nodes[c]) for c in ("id", "radius", "size"))
            other_ids, other_radii, other_sizes = (np.asarray(asking[c]) for c in ("id", "radius", "size"))
            rows, queries = matrix(nodes["center"], dim), matrix(asking["center"], dim)
            lists = nodes["links"].combine_chunks()
            counts, flat = np.asarray(lists.value_lengths()), np.asarray(lists.flatten())
            where = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
            links = np.tile(np.arange(len(ids))[:, None], counts.max())
            used = np.arange(links.shape[1]) < counts[:, None]
            links[used] = np.where(ids[where] == flat, where, links[used])
            own = np.minimum(np.searchsorted(ids, other_ids), len(ids) - 1)
            own = np.where(ids[own] == other_ids, own, -1)
            short_rows, short_queries = rows.astype(np.float32), queries.astype(np.float32)
            for start in range(0, len(queries), SEARCHES):
                few = slice(start, start + SEARCHES)
                limit = lambda q, r: np.cos(np.minimum(np.pi, widest + other_radii[few][q] + radii[r])) - 1e-5
                q, r = range_search(short_rows, links, limit, short_queries[few], own[few])
                q = q + start
                cosine, spread = np.einsum("pd,pd->p", queries[q], rows[r]), other_radii[q] + radii[r]
                sure = np.where(spread == 0, cosine >= least, _angle(cosine) + spread <= widest - SLACK)
                fits = (other_ids[q] != ids[r]) & (sure | ((spread > 0) & (_angle(cosine) - spread <= widest + SLACK)))
                q, r, sure = q[fits], r[fits], sure[fits]
                first = other_ids[q] < ids[r]
                pick = lambda x, y: (np.where(first, x[q], y[r]), np.where(first, y[r], x[q]))
                found.append((*pick(other_ids, ids), *pick(other_sizes, sizes), sure))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 4 + [np.array([], bool)]
        return pa.table(columns, ["a", "b", "size_a", "size_b", "sure"])

    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    nodes = keep(placed.join(graph, "id"), f"nodes-{step}").withColumn("asking_part", every_part)
    asking = placed.drop("links").withColumnRenamed("part", "asking_part").withColumn("part", every_part)
    keys = ["shard", "part", "asking_part"]
    pairs = nodes.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "a long, b long, size_a long, size_b long, sure boolean")
    return keep(pairs.groupBy("a", "b", "size_a", "size_b").agg(F.max("sure").alias("sure")), f"pairs-{step}")


def _member_links(rows: DataFrame, owners: DataFrame, unsure: DataFrame, dim: int, least: float) -> DataFrame:
    """``id, bundle, other, n``: how many members of a neighbouring bundle each member is linked to, where that is not all of them."""
    pairs = unsure.select("a", "b", *[F.ceil(F.col(f"size_{x}") / BLOCK_ROWS).cast("int").alias(f"parts_{x}") for x in "ab"])
    members = rows.join(owners, "id")

    def side(mine: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), f"parts_{mine}").cast("int").alias(f"part_{mine}")
        joined = members.join(pairs, F.col("bundle") == F.col(mine))
        blocks = joined.select("a", "b", part, F.explode(F.sequence(F.lit(0), F.col(f"parts_{other}") - 1)).alias(f"part_{other}"), "id", "center")
        return blocks.toDF(*blocks.columns)  # columns of its own, as both sides come from the same rows

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = key[0].as_py(), key[1].as_py()
        close = matrix(left["center"], dim) @ matrix(right["center"], dim).T >= least if left.num_rows and right.num_rows else np.zeros((left.num_rows, right.num_rows), bool)
        n = np.r_[close.sum(axis=1), close.sum(axis=0)].astype(np.int64)
        own = np.repeat([a, b], [left.num_rows, right.num_rows])
        return pa.table([np.r_[np.asarray(left["id"], np.int64), np.asarray(right["id"], np.int64)], own, a + b - own, n], ["id", "bundle", "other", "n"])

    keys = ["a", "b", "part_a", "part_b"]
    met = side("a", "b").groupBy(*keys).cogroup(side("b", "a").groupBy(*keys))
    return met.applyInArrow(compare, "id long, bundle long, other long, n long").where("n > 0")


def _recall(rows: DataFrame, found: DataFrame, dim: int, least: float) -> float:
    """Share of the links of up to ``AUDIT_ROWS`` vectors, compared with all rows, that ``found`` counts."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(AUDIT_ROWS).collect()
    ids, few = np.array([r.id for r in chosen]), matrix(pa.array([r.center for r in chosen]), dim)

    def count(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            total += (matrix(batch["center"], dim) @ few.T >= least).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "n"])

    true = rows.select("center").mapInArrow(count, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("n"))
    row = true.join(found, "id").agg(F.sum(F.least("n", "n_links")).alias("met"), F.sum("n").alias("all")).first()
    return row.met / row.all if row.all else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.9, overlap: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component_id``: how many other vectors have a cosine of ``least`` or more, and the group they form.

    The component is the smallest id that links lead to, its own included.
    Cosines are verified in double precision, so no pair below ``least`` is linked.
    Links that the graph search misses are bounded by an audit: while under
    ``LEAST_RECALL`` of the links of a sample are found, ``overlap``, the number of
    shards that each vector is in, is doubled.

    One row is returned for each id.  Null and zero vectors and those with null or
    non-finite components have no links; rows without an id are left out; of rows
    repeated with an id, the least vector counts.  Short vectors are padded with
    zeros.  ``least`` must be positive.  An empty table gives no rows.
    """
    keep = keeper(vectors.sparkSession, "near_vectors")
    listed = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("center"))
    every = listed.select("id").where("id IS NOT NULL").distinct()
    rows = one_per_id(listed.where(is_finite(F.col("center")) & F.exists("center", lambda x: x != 0)), "id")
    dim = rows.agg(F.max(F.size("center"))).first()[0] or 1

    def normalise(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], as_lists(units(matrix(batch["center"], dim)))], ["id", "center"])

    rows = keep(rows.mapInArrow(normalise, "id long, center array<double>"), "rows")
    owners, bundles = _bundles(rows, dim, math.acos(least) / 2, keep)
    count = bundles.count()
    if not count:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = matrix(pa.array([r.center for r in bundles.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("center").collect()]), dim)
    shards = min(-(-count // SHARD_ROWS), MAX_SHARDS, len(sample))
    centroids, step = fit_centroids(sample, shards), 0
    while True:
        pairs = _graph_pairs(bundles, centroids, min(overlap, shards), dim, least, keep, step)
        partly = keep(_member_links(rows, owners, pairs.where("NOT sure"), dim, least), f"partly-{step}")
        whole = pairs.where("sure")
        ends = whole.select(F.col("a").alias("bundle"), F.col("size_b").alias("n")).unionByName(whole.select(F.col("b").alias("bundle"), F.col("size_a").alias("n")))
        sums = ends.groupBy("bundle").agg(F.sum("n").alias("whole"))
        totals = bundles.select(F.col("id").alias("bundle"), "size").join(sums, "bundle", "left")
        totals = keep(totals.select("bundle", (F.col("size") - 1 + F.coalesce("whole", F.lit(0))).alias("inner")), f"totals-{step}")
        own = partly.groupBy("id").agg(F.sum("n").alias("outer"))
        found = owners.join(totals, "bundle").join(own, "id", "left").select("id", "bundle", (F.col("inner") + F.coalesce("outer", F.lit(0))).alias("n_links"))
        found = keep(found, f"found-{step}")
        if overlap >= shards or _recall(rows, found, dim, least) >= LEAST_RECALL:
            break
        overlap, step = overlap * 2, step + 1
    links = whole.select("a", "b").unionByName(partly.select(F.col("bundle").alias("a"), F.col("other").alias("b")).distinct())
    roots = keep(connected_components(links).select(F.col("node").alias("bundle"), "component"), "roots")
    linked = found.join(roots, "bundle", "left").select("id", "n_links", F.coalesce("component", "bundle").alias("component_id"))
    return every.join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
