"""Near-duplicate vectors, found by searching a flat graph of pruned neighbour lists.

Vectors are dealt to the shards of their nearest pivots, four or more each, so
neighbours meet in at least one. Each shard links its vectors by robust
pruning, and the lists that a vector got in different shards are united.
Every vector is then looked up: a greedy walk from the medoids leads near it,
and from there the search spreads over all neighbours within the range. A
sample of the lookups is compared with all vectors; if too many links are
missing, the shards overlap more and the search runs again.

Groups of near copies are gathered into balls first, small enough that all
their members are linked. A ball takes part as one point with a radius, so a
third of all vectors being near copies costs no pairs. Two balls are linked as
a whole where their distance settles it; else their members are compared and
only the numbers of links are passed on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.components import connected_components
from tripwright.llm.frames import known_id, original_id, saved

#: Vectors that pivots are chosen from, at most, and the most pivots.
SAMPLE, MAX_PIVOTS = 20_000, 1024
#: Vectors of a shard, about; larger ones are cut into blocks that meet pair by pair.
SHARD = 1500
#: Neighbours kept by pruning, and how much closer a kept neighbour must be to rule one out.
DEGREE, SLACK = 12, 1.2
#: Candidates for pruning: nearest ones, and some from anywhere that keep the graph in one piece.
NEAREST, ANYWHERE = 40, 12
ENTRIES = 16
#: Members of a ball, at least; smaller groups are linked pair by pair.
MIN_BALL = 20
#: Joins deal the members of a ball to this many groups.
SPLITS = 64
#: Rows of a similarity matrix, and pairs of a search, that are held at a time.
ROWS, PAIRS = 256, 50_000
#: Radians by which angles may be off.
MARGIN = 1e-6
#: Shards of each vector, at first.
OVERLAP = 4
#: Lookups compared with all vectors, and the share of links that must be found.
AUDITED, MIN_RECALL = 1000, 0.9


BALLS = "id bigint, vector array<double>, radius double"


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means centres of a sample."""
    pivots = sample[np.linspace(0, len(sample) - 1, n).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ pivots.T).argmax(axis=1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(norms > 0, sums / np.maximum(norms, 1e-300), pivots)
    return pivots


def prune(points: np.ndarray) -> np.ndarray:
    """(n, DEGREE) neighbour lists by robust pruning, filled up with the point itself.

    The nearest candidate is kept, and rules out those that it is much closer
    to than the point is; then the nearest one left, and so on. Only a few rows
    of the similarity matrix exist at a time.
    """
    n = len(points)
    anywhere = np.random.default_rng(0).integers(0, n, (n, ANYWHERE))
    k = min(NEAREST, n - 1)
    lists = np.repeat(np.arange(n)[:, None], DEGREE, axis=1)
    for low in range(0, n, ROWS):
        own = np.arange(low, min(low + ROWS, n))
        here = np.arange(len(own))
        near = points[own] @ points.T
        near[here, own] = -2
        candidates = np.argpartition(near, n - k, axis=1)[:, n - k:] if k else np.zeros((len(own), 0), dtype=np.int64)
        candidates = np.concatenate([candidates, anywhere[own]], axis=1)
        far = 1 - np.take_along_axis(near, candidates, 1)
        order = np.argsort(far, axis=1, kind="stable")
        candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
        alive = candidates != own[:, None]
        for i in range(DEGREE):
            first = alive.argmax(axis=1)
            some = alive[here, first]
            kept = np.where(some, candidates[here, first], own)
            lists[own, i] = kept
            to_kept = np.einsum("rd,rcd->rc", points[kept], points[candidates])
            alive &= (SLACK * (1 - to_kept) > far) | ~some[:, None]
            alive[here, first] = False
    return lists


def gather(points: np.ndarray, radii: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, radius) of disjoint balls whose members are all linked, densest first.

    radii: those of points that are balls themselves.
    """
    widest = np.arccos(threshold) / 2 - MARGIN
    near = np.concatenate([points[i:i + ROWS] @ points.T >= threshold for i in range(0, len(points), ROWS)])
    free = np.ones(len(points), dtype=bool)
    sizes = near.sum(axis=1)
    balls = []
    for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes >= MIN_BALL)]:
        members = np.flatnonzero(near[i] & free) if free[i] else ()
        if len(members) < MIN_BALL:
            continue
        centre = points[members].mean(axis=0)
        centre /= np.linalg.norm(centre)
        reach = np.arccos(np.minimum(points[members] @ centre, 1)) + radii[members]
        members, reach = members[reach <= widest], reach[reach <= widest]
        if len(members) >= MIN_BALL:
            free[members] = False
            balls.append((members, centre, float(reach.max())))
    return balls


def search(points: np.ndarray, lists: np.ndarray, radii: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, found, cosine) of the pairs that may hold links; every point is a query.

    lists: neighbour lists, -1 where there is none. Two points link at a cosine
    of `threshold`; balls may at an angle wider by their radii.
    """
    n = len(points)
    own = np.arange(n)
    medoids = [int((points @ points.mean(axis=0)).argmax())]
    closest = points @ points[medoids[0]]
    for _ in range(min(ENTRIES, n) - 1):  # each next one is the farthest from those before
        medoids.append(int(closest.argmin()))
        closest = np.maximum(closest, points @ points[medoids[-1]])
    to_entries = points @ points[medoids].T
    at, best = np.array(medoids)[to_entries.argmax(axis=1)], to_entries.max(axis=1)
    moving = own
    while len(moving):
        steps = lists[at[moving]]
        near = np.where(steps >= 0, np.einsum("qd,qkd->qk", points[moving], points[steps]), -2)
        choice = near.argmax(axis=1)
        better = near[np.arange(len(moving)), choice] > best[moving] + 1e-12
        moving, choice, near, steps = moving[better], choice[better], near[better], steps[better]
        at[moving], best[moving] = steps[np.arange(len(moving)), choice], near[np.arange(len(moving)), choice]

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for low in range(0, n, ROWS):
        queries = own[low:low + ROWS]
        seen = np.zeros(len(queries) * n, dtype=bool)  # by query and point
        seen[(queries - low) * n + queries] = True
        # From where the walks ended and from each query's own place, over all points within the range.
        query, node = np.concatenate([queries, queries]), np.concatenate([at[queries], queries])
        new = [np.unique((at[queries] + (queries - low) * n)[at[queries] != queries])]
        seen[new[0]] = True
        while len(query):
            for i in range(0, len(query), PAIRS):
                steps = lists[node[i:i + PAIRS]]
                pairs = ((query[i:i + PAIRS, None] - low) * n + np.where(steps >= 0, steps, query[i:i + PAIRS, None])).ravel()
                new.append(np.unique(pairs[~seen[pairs]]))
                seen[new[-1]] = True
            wave = []
            for pairs in new:
                for i in range(0, len(pairs), PAIRS):
                    query, node = np.divmod(pairs[i:i + PAIRS], n)
                    query += low
                    near = np.einsum("pd,pd->p", points[query], points[node])
                    wider = radii[query] + radii[node]
                    close = near >= np.where(wider > 0, np.cos(np.minimum(np.arccos(threshold) + wider + MARGIN, np.pi)), threshold)
                    wave.append((query[close], node[close], near[close]))
            found += wave
            query, node = (np.concatenate([np.zeros(0, np.int64), *(w[i] for w in wave)]) for i in range(2))
            new = []
    return tuple(np.concatenate(part) for part in zip(*found))


def _near_pivots(vectors: DataFrame, pivots: np.ndarray, overlap: int) -> DataFrame:
    """`vectors` once for each of their nearest pivots, with pivot, blocks (of that pivot) and block."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    @F.pandas_udf("array<int>")
    def nearest(rows: pd.Series) -> pd.Series:
        near = unit(rows) @ shared.value.T
        return pd.Series(list(np.argsort(-near, axis=1)[:, :overlap].astype(np.int32)))

    dealt = vectors.withColumn("pivot", F.explode(nearest("vector")))
    sizes = dealt.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).cast("int").alias("blocks"))
    return (dealt.join(F.broadcast(sizes), "pivot")  # one row per pivot
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))


def gather_balls(vectors: DataFrame, pivots: np.ndarray, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(balls, moved): points and balls (id, vector, radius), and (id, ball) of the vectors that went into another's ball.

    Each round gathers within blocks of bounded size, so the balls of a large
    group meet again in the next; it ends when none is left to gather.
    """
    def gathered(rows: pd.DataFrame) -> pd.DataFrame:
        ids, radii = rows["id"].to_numpy(), rows["radius"].to_numpy().copy()
        balls, centres = ids.copy(), rows["vector"].tolist()
        for members, centre, radius in gather(unit(rows["vector"]), radii, threshold):
            first = members[ids[members].argmin()]
            balls[members] = ids[first]
            centres[first], radii[first] = centre, radius
        return pd.DataFrame({"id": ids, "vector": centres, "radius": radii, "ball": balls})

    balls = vectors.select("id", "vector", F.lit(0.0).alias("radius"))
    moved = vectors.sparkSession.createDataFrame([], "id bigint, ball bigint")
    while True:
        found = saved(_near_pivots(balls, pivots, 1).select("id", "vector", "radius", "pivot", "block")
                      .groupBy("pivot", "block").applyInPandas(gathered, f"{BALLS}, ball bigint"), "balls")
        balls, changes = found.where("id = ball").drop("ball"), found.where("id <> ball").select("id", "ball")
        if changes.isEmpty():
            return balls, moved
        later = changes.select(F.col("id").alias("ball"), F.col("ball").alias("later"))
        moved = saved(moved.join(later, "ball", "left").select("id", F.coalesce("later", "ball").alias("ball")).unionAll(changes), "moved")


def find_links(balls: DataFrame, pivots: np.ndarray, overlap: int, threshold: float) -> DataFrame:
    """(a, b, whole): pairs of different balls that may hold links, in both directions; whole: all members are linked."""
    def built(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": list(ids[prune(unit(rows["vector"]))])})

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, radii = rows["id"].to_numpy(), rows["radius"].to_numpy()
        width = rows["near"].str.len().max()
        lists = np.full((len(ids), width), -1)
        for i, near in enumerate(rows["near"]):
            place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists[i, :len(near)] = np.where(ids[place] == near, place, -1)  # others are in other shards
        query, found, near = search(unit(rows["vector"]), lists, radii, threshold)
        wider = radii[query] + radii[found]
        whole = (wider == 0) | (np.arccos(np.clip(near, -1, 1)) + wider + MARGIN <= np.arccos(threshold))
        return pd.DataFrame({"a": ids[query], "b": ids[found], "whole": whole})

    groups = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.concat_ws(
        "-", F.col("pivot"), F.least(other, F.col("block")), F.greatest(other, F.col("block"))))
    shards = saved(_near_pivots(balls, pivots, overlap).select("id", "vector", "radius", F.explode(groups).alias("shard")), "shards")
    graph = (shards.groupBy("shard").applyInPandas(built, "id bigint, near array<bigint>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    found = shards.join(graph, "id").groupBy("shard").applyInPandas(searched, "a bigint, b bigint, whole boolean")
    return (found.unionAll(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "whole"))
            .groupBy("a", "b").agg(F.bool_and("whole").alias("whole")))


def _at_members(members: DataFrame, balls: DataFrame) -> DataFrame:
    """Join the rows of `balls` (ball, n_members, ...) to the members of each ball, which are split over many tasks."""
    splits = F.when(F.col("n_members") > 1, F.sequence(F.lit(0), F.lit(SPLITS - 1))).otherwise(F.array(F.lit(0)))
    split = F.when(F.col("id") == F.col("ball"), F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(SPLITS)).cast("int"))
    return (members.withColumn("split", split).join(balls.withColumn("split", F.explode(splits)).drop("n_members"), ["ball", "split"])
            .drop("split"))


def _compare_members(members: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """(id, a, b, n): how many vectors of ball b each member of ball a links with, for the given pairs (a, b).

    Members are compared block by block. Rows without a link are left out.
    """
    sizes = members.groupBy("ball").agg(F.count(F.lit(1)).alias("n"))
    pairs = (pairs.select("a", "b").join(sizes.select(F.col("ball").alias("a"), F.col("n").alias("a_members")), "a")
             .join(sizes.select(F.col("ball").alias("b"), F.col("n").alias("b_members")), "b"))

    def side(own: str, other: str) -> DataFrame:
        blocks = {ball: F.ceil(F.col(f"{ball}_members") / SHARD).cast("int") for ball in (own, other)}
        balls = pairs.select(F.col(own).alias("ball"), F.col(f"{own}_members").alias("n_members"), "a", "b",
                             blocks[own].alias("own_blocks"), blocks[other].alias("other_blocks"))
        return _at_members(members, balls).select(
            "id", "vector", "copies", "a", "b", F.lit(own == "a").alias("asks"),
            F.pmod(F.xxhash64("id"), F.col("own_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias(f"{other}_block"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        asking, asked = rows[rows["asks"]], rows[~rows["asks"]]
        n = np.zeros(len(asking), dtype=np.int64)
        if len(asking) and len(asked):
            n = (unit(asking["vector"]) @ unit(asked["vector"]).T >= threshold) @ asked["copies"].to_numpy()
        return asking[["id", "a", "b"]].assign(n=n)[n > 0]

    return (side("a", "b").unionByName(side("b", "a")).groupBy("a", "b", "a_block", "b_block")
            .applyInPandas(compared, "id bigint, a bigint, b bigint, n bigint").groupBy("id", "a", "b").agg(F.sum("n").alias("n")))


def _recall(members: DataFrame, links: DataFrame, threshold: float) -> float:
    """The share of a sample's links, by comparison with all vectors, that lie in one ball or in a pair of `links`.

    The smaller of two shares: one of all links, which large groups decide, and
    one of the links between balls, where a vector weighs less the more it has,
    so that small groups count as much as large ones.
    """
    def sample(rows: DataFrame) -> pd.DataFrame:
        return rows.orderBy(F.xxhash64("id", F.lit("audit"))).limit(AUDITED).select("id", "vector", "ball").toPandas()

    anywhere = sample(members)
    asked, n_any = pd.concat([anywhere, sample(members.where("id = ball"))], ignore_index=True), len(anywhere)
    queries, ids, balls = unit(asked["vector"]), asked["id"].to_numpy(), asked["ball"].to_numpy()

    def compared(batches):
        for batch in batches:
            row, query = np.nonzero((unit(batch["vector"]) @ queries.T >= threshold) & (batch["id"].to_numpy()[:, None] != ids))
            yield pd.DataFrame({"query": query, "a": balls[query], "b": batch["ball"].to_numpy()[row]}).value_counts().rename("n").reset_index()

    true = members.select("id", "vector", "ball").mapInPandas(compared, "query int, a bigint, b bigint, n bigint")
    between = F.when(F.col("a") != F.col("b"), F.col("n")).otherwise(0)
    missed = F.when((F.col("a") != F.col("b")) & F.col("whole").isNull(), F.col("n")).otherwise(0)
    counts = (true.join(links, ["a", "b"], "left").groupBy("query")
              .agg(F.sum("n").alias("n"), F.sum(between).alias("between"), F.sum(missed).alias("missed")).toPandas())
    pooled = counts[counts["query"] < n_any]
    single = counts[(counts["query"] >= n_any) & (counts["between"] > 0)]
    weights = 1 / single["between"]
    return float(min(1 - pooled["missed"].sum() / max(pooled["n"].sum(), 1),
                     1 - (weights * single["missed"] / single["between"]).sum() / weights.sum() if len(single) else 1.0))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept, recall) of every row of `embeddings`.

    n_links: other rows at a cosine of `threshold` or more; component_id: the
    smallest vec_id reachable over such links (nulls last); kept: whether that
    is the row itself; recall: the audited share of links found, over all
    links or with small groups counting as much as large ones, whichever is less. Equal vectors
    are searched for once and counted as often as they come, and told apart by
    a 64-bit hash, as a vec_id may repeat. Vectors of different lengths don't link, so each
    length that occurs is searched by itself. Vectors that are null or zero, or hold
    null or non-finite components, link with nothing.
    """
    rows = embeddings.select(known_id("vec_id").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    sizes = rows.where(usable).groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    sizes = [r["size"] for r in sizes]  # a table holds the vectors of a few models
    searched = usable & F.size("vector").isin(sizes)
    alone = rows.where(~searched).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component"))
    return reduce(DataFrame.unionAll, [_links_of_length(rows.where(usable & (F.size("vector") == size)), threshold) for size in sizes],
                  _named(alone, 1.0))


def _links_of_length(rows: DataFrame, threshold: float) -> DataFrame:
    """near_duplicate_vectors of rows (vec_id, vector) whose vectors are usable and equally long."""
    vectors = saved(rows.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("id", F.xxhash64("vector")), "vectors")
    n = vectors.count()
    sample = unit(vectors.orderBy("id").limit(SAMPLE).select("vector").toPandas()["vector"])
    pivots = choose_pivots(sample, min(MAX_PIVOTS, len(sample), -(-n // SHARD)))
    balls, moved = gather_balls(vectors, pivots, threshold)
    members = saved(vectors.join(moved, "id", "left").withColumn("ball", F.coalesce("ball", "id")), "members")
    overlap = OVERLAP
    while True:
        pairs = saved(find_links(balls, pivots, overlap, threshold), "vector-links")
        recall = _recall(members, pairs, threshold)
        if recall >= MIN_RECALL or overlap >= len(pivots):
            break
        overlap *= 2
    single = saved(_compare_members(members, pairs.where("NOT whole"), threshold), "member-links")
    labels = connected_components(pairs.where("whole").select("a", "b").unionAll(single.select("a", "b").distinct()))
    sizes = members.groupBy("ball").agg(F.sum("copies").alias("size"), F.count(F.lit(1)).alias("n_members"), F.min("first").alias("first"))
    linked = (pairs.where("whole").join(sizes.select(F.col("ball").alias("b"), "size"), "b")
              .groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("others")))
    classes = (sizes.join(linked, "ball", "left").join(labels.withColumnRenamed("node", "ball"), "ball", "left")
               .select("ball", "n_members", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "first", F.coalesce("label", "ball").alias("label")))
    smallest = classes.groupBy("label").agg(F.min("first").alias("component"))
    found = (_at_members(members.select("id", "vector", "ball"), classes.join(smallest, "label").select("ball", "n_members", "links", "component"))
             .join(single.groupBy("id").agg(F.sum("n").alias("more")), "id", "left")
             .select("vector", (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links"), "component"))
    return _named(rows.join(found, "vector").select("vec_id", "n_links", "component"), recall)


def _named(found: DataFrame, recall: float) -> DataFrame:
    return found.select(original_id(F.col("vec_id")).alias("vec_id"), "n_links", original_id(F.col("component")).alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"), F.lit(recall).alias("recall"))
