"""Graph jobs on an edge DataFrame, expressed as joins and aggregations.

Iterative jobs (components, rank) write their state to the session's shared folder in every
round (:class:`cinestream.storage.RollingState`), so plans stay the same size and a lost
executor recomputes at most one round.  They read back one row per round to decide when to
stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestream import storage
from cinestream.operators.dedup import top_k_per_group

# Paths of two links that one task counts.
PATHS_PER_TASK = 5_000_000


def neighbours(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected adjacency ``(u, v)``: both orientations of every link, each pair once."""
    fwd = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    back = edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))
    return fwd.unionByName(back).filter(F.col("u") != F.col("v")).distinct()


def nodes_of(edges: DataFrame, src: str, dst: str, name: str = "id") -> DataFrame:
    return (
        edges.select(F.col(src).alias(name))
        .unionByName(edges.select(F.col(dst).alias(name)))
        .distinct()
    )


def common_neighbour_counts(adj: DataFrame) -> DataFrame:
    """For every neighbour pair ``a < b``: ``common``, the number of nodes adjacent to both.

    Each pair is probed from its lower-degree endpoint (the *pivot*): the pivot's neighbours are
    looked up in the other endpoint's adjacency with an equi-join.  The work is the sum over
    pairs of the smaller degree, and no hub ever has all pairs of its neighbours enumerated.
    Pairs with no common neighbour get 0.  The adjacency is materialized once, since it is read
    four times.
    """
    adj = storage.materialize(adj, "adjacency")
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    pairs = (
        adj.filter(F.col("u") < F.col("v"))
        .join(deg.select(F.col("u"), F.col("d").alias("du")), "u")
        .join(deg.select(F.col("u").alias("v"), F.col("d").alias("dv")), "v")
    )
    u_is_pivot = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    oriented = pairs.select(
        F.col("u").alias("a"),
        F.col("v").alias("b"),
        F.when(u_is_pivot, F.col("u")).otherwise(F.col("v")).alias("pivot"),
        F.when(u_is_pivot, F.col("v")).otherwise(F.col("u")).alias("other"),
    )
    probes = oriented.join(adj.withColumnRenamed("u", "pivot").withColumnRenamed("v", "c"), "pivot")
    hits = probes.join(
        adj.select(F.col("u").alias("other"), F.col("v").alias("c")), ["other", "c"], "left_semi"
    )
    counts = hits.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return (
        oriented.select("a", "b")
        .join(counts, ["a", "b"], "left")
        .select("a", "b", F.coalesce(F.col("common"), F.lit(0)).alias("common"))
    )


def connected_components(adj: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, component)`` where component is the smallest id of the node's connected component.

    Alternates two rewirings of the links that keep components as they are: every node links
    its larger neighbours, then its smaller ones, to the smallest node it knows.  Each link
    joins one minimum per node, so a node with very many links is pre-aggregated on the way
    and its join partition can be split.  The rewiring ends when every component is a star
    around its smallest id, after a number of rounds that grows with the logarithm of its size.
    """
    state = storage.RollingState("links")
    smaller = F.least("u", "v")
    larger = F.greatest("u", "v")
    links = state.store(
        adj.filter(F.col("u") != F.col("v")).select(larger.alias("u"), smaller.alias("v")).distinct()
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outward = (
            both.join(least.hint("merge"), "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        links = state.store(outward)
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        inward = links.join(least.hint("merge"), "u").filter(F.col("v") != F.col("m"))
        links = state.store(
            inward.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.select("id").join(roots, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def core_numbers(adj: DataFrame) -> DataFrame:
    """``(id, core)``: the greatest k such that the node is in a group whose nodes each have at
    least k neighbours ``(u, v)`` within the group.

    Every node starts with its number of neighbours and then takes, round after round, the
    greatest h of which it has h neighbours valued at least h.  That only ever lowers values, and
    where it stops they are the cores.  A hub's neighbours are counted by value before they meet,
    at most as many values as its own.  Social graphs need some tens of rounds; a long chain
    needs half as many as it has nodes.
    """
    state = storage.RollingState("cores")
    cores = state.store(adj.groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core")))
    total = None
    while True:
        now = cores.agg(F.sum("core")).first()[0]
        if now == total:
            return cores
        total = now
        # Merge joins: a broadcast would send all cores through the driver in every round.
        own = cores.select(F.col("id").alias("u"), F.col("core").alias("own")).hint("merge")
        valued = adj.join(cores.withColumnRenamed("id", "v").hint("merge"), "v").join(own, "u")
        counts = valued.groupBy("u", F.least("core", "own").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("u").orderBy(F.col("value").desc()))
        lower = counts.select("u", F.least("value", at_least).cast("int").alias("core"))
        cores = state.store(lower.groupBy(F.col("u").alias("id")).agg(F.max("core").alias("core")))


def core_circles(adj: DataFrame) -> DataFrame:
    """``(id, core, circle)``: with each node's core, the smallest id that it reaches through nodes
    whose core is at least its own.

    Nodes of equal core that are linked are one circle at any level, so they are merged first.
    What is left are links between merged groups of different cores.  Such a link holds at every
    level up to the smaller core; one search for components over all levels settles them together.
    """
    names = numbered(adj.select(F.col("u").alias("id")).distinct())
    adj = storage.materialize(_by_number(adj.select("u", "v"), names, "u", "v"), "adjacency")
    cores = storage.materialize(core_numbers(adj), "core_numbers")
    ends = adj.filter(F.col("u") < F.col("v"))
    for end in ("u", "v"):
        ends = ends.join(cores.select(F.col("id").alias(end), F.col("core").alias(f"core_{end}")).hint("merge"), end)
    ends = storage.materialize(ends, "valued_links")
    level = ends.filter("core_u = core_v").select("u", "v")
    groups = connected_components(level.unionByName(level.select(F.col("v").alias("u"), F.col("u").alias("v"))), cores)
    groups = storage.materialize(groups.join(cores, "id").select("id", "core", F.col("component").alias("group")), "groups")

    between = ends.filter("core_u != core_v").select("u", "v", F.least("core_u", "core_v").alias("core"))
    for end in ("u", "v"):
        between = between.join(groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}")).hint("merge"), end)
    between = between.select("core", "group_u", "group_v").distinct()
    levels = cores.select(F.col("core").alias("level")).distinct()
    # The set of levels is small: k nodes at least are needed for a core of k.
    at = between.join(F.broadcast(levels), F.col("level") <= F.col("core"))
    links = at.select(F.struct("level", F.col("group_u").alias("id")).alias("u"), F.struct("level", F.col("group_v").alias("id")).alias("v"))
    links = storage.materialize(links, "links_by_level")
    found = connected_components(links, nodes_of(links, "u", "v"))
    circles = found.select(
        F.col("id.level").alias("core"), F.col("id.id").alias("group"), F.col("component.id").alias("circle")
    )
    found = groups.join(circles.hint("merge"), ["core", "group"], "left").select("id", "core", F.coalesce("circle", "group").alias("circle"))
    return _by_id(found, names, "id", "circle").select("id", "core", "circle")


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float | None = None,
    rel_error: float = 0.01,
) -> DataFrame:
    """Stationary random-surfer probability ``(id, score)`` of a directed graph.

    With probability ``damping`` the surfer follows a uniformly chosen outgoing link, otherwise
    (and always from a node without links) it jumps to a uniformly chosen node.  Power
    iteration stops when the L1 change of a round falls below ``tol``, if that is given.  By
    default it stops when no score changes by more than ``rel_error`` times ``(1 - d) / n``, the
    part of each score that comes from jumps alone.  What later rounds would still add is then
    below ``rel_error`` times the score itself, at every node.  Every round shrinks the change at
    least by the factor ``damping``, so the iteration always ends.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1, or the scores need not converge")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    names = numbered(nodes)
    nodes = names.select(F.col("number").alias("id"))
    edges = storage.materialize(_by_number(edges.select("src", "dst"), names, "src", "dst"), "numbered_links")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("k"))
    links = storage.materialize(
        edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("k")).alias("w")), "links"
    )
    has_out = out_deg.select(F.col("src").alias("id"), F.lit(True).alias("_out"))
    state = storage.RollingState("ranks")
    ranks = state.store(
        nodes.join(has_out, "id", "left").select(
            "id", F.col("_out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("score")
        )
    )
    dangling = 1.0 - ranks.filter("has_out").count() / n
    while True:
        flow = (
            links.join(ranks.select(F.col("id").alias("src"), "score"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("w")).alias("_in"))
        )
        jump = (1.0 - damping) / n + damping * dangling / n
        ranks = state.store(
            ranks.join(flow.withColumnRenamed("dst", "id"), "id", "left").select(
                "id",
                "has_out",
                (F.lit(jump) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score"),
                F.abs(F.lit(jump) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)) - F.col("score")).alias("change"),
            )
        )
        total, largest, dangling = ranks.agg(
            F.sum("change"), F.max("change"), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0))
        ).first()
        if (total < tol) if tol is not None else (largest <= rel_error * (1.0 - damping) / n):
            return _by_id(ranks, names, "id").select("id", "score")


def _group_positions(members: DataFrame, group: str, item: str) -> DataFrame:
    """``(group, item, pos)``: 1-based position of each item within its group in item order.

    A range-partitioned global sort plus per-partition offsets, so a group holding a large
    share of all items is spread over many tasks instead of one window.
    """
    spark = members.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = members.repartitionByRange(parts, group, item).sortWithinPartitions(group, item)
    local = ordered.select(
        group,
        item,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).withColumn("_local", F.col("_mid") - F.col("_pid").cast("long") * F.lit(1 << 33))
    local = storage.materialize(local.drop("_mid"), "group_positions")
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    indexed = local.join(F.broadcast(offsets), "_pid").select(
        group, item, (F.col("_off") + F.col("_local")).alias("_g")
    )
    first = indexed.groupBy(group).agg(F.min("_g").alias("_g0"))
    return indexed.join(first, group).select(group, item, (F.col("_g") - F.col("_g0") + 1).alias("pos"))


def numbered(nodes: DataFrame) -> DataFrame:
    """``(id, number)``: a distinct long per node, in the order of the ids.

    Graph jobs move numbers instead of long string ids and put the ids back at the end.
    """
    parts = max(1, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = nodes.select("id").repartitionByRange(parts, "id").sortWithinPartitions("id")
    return storage.materialize(ordered.withColumn("number", F.monotonically_increasing_id()), "node_numbers")


def _by_number(df: DataFrame, names: DataFrame, *ends: str) -> DataFrame:
    """``df`` with the ids in the columns ``ends`` replaced by their numbers."""
    for end in ends:
        numbers = names.select(F.col("id").alias(end), F.col("number").alias("_number")).hint("merge")
        df = df.join(numbers, end).drop(end).withColumnRenamed("_number", end)
    return df


def _by_id(df: DataFrame, names: DataFrame, *ends: str) -> DataFrame:
    """``df`` with the numbers in the columns ``ends`` replaced by their ids."""
    return _by_number(df, names.select(F.col("number").alias("id"), F.col("id").alias("number")), *ends)


def friend_of_friend_top(adj: DataFrame, k: int = 5, hub_degree: int | None = None) -> DataFrame:
    """For every node ``a``: up to ``k`` non-neighbours ``c`` ranked by common neighbours
    (descending, then id ascending), as ``(account_id, rank, candidate_id, common)``.

    Exact without enumerating all pairs around a hub.  Nodes of degree above ``hub_degree``
    (default: the square root of the adjacency size) are hubs.  Other nodes send their list of
    neighbours to each neighbour, and candidates are counted where the lists arrive, so pairs are
    neither shuffled nor stored.  A candidate reached only through hubs scores the number of hubs
    it shares with ``a``, which depends only on its hub signature.  So for each (node, signature)
    pair only a prefix of that signature's members in id order is read: ``k`` plus the node's
    neighbours among them.
    """
    names = numbered(adj.select(F.col("u").alias("id")).distinct())
    adj = storage.materialize(_by_number(adj, names, "u", "v"), "adjacency")
    deg = storage.materialize(adj.groupBy("u").agg(F.count(F.lit(1)).alias("d")), "degrees")
    if hub_degree is None:
        hub_degree = max(1, int(adj.count() ** 0.5))
    hubs = deg.filter(F.col("d") > hub_degree).select(F.col("u").alias("v"))
    sig = storage.materialize(
        adj.join(hubs, "v", "left_semi")
        .groupBy("u")
        .agg(F.array_sort(F.collect_list("v")).alias("sig")),
        "hub_signatures",
    )
    order = [F.col("common").desc(), F.col("c").asc()]

    # Candidates reached through other nodes, with the hubs they share with ``a`` added.
    light = deg.filter(F.col("d") <= hub_degree)
    paths = light.agg(F.sum(F.col("d") * F.col("d"))).first()[0] or 0
    signed = adj.join(sig.select(F.col("u").alias("v"), F.col("sig").alias("sc")), "v", "left")
    near = (
        signed.join(light.select("u"), "u", "left_semi")
        .groupBy("u")
        .agg(F.collect_list(F.struct(F.col("v").alias("c"), "sc")).alias("near"))
    )
    sent = near.select(F.explode("near").alias("x"), "near").select(
        F.col("x.c").alias("a"), F.col("x.sc").alias("sa"), "near", F.lit(False).alias("linked")
    )
    # A node's own neighbours, and itself, come along as marks and are left out after.
    own = adj.join(sig, "u", "left").join(sig.select(F.col("u").alias("v"), F.col("sig").alias("sc")), "v", "left").select(
        F.col("u").alias("a"), F.col("sig").alias("sa"), F.array(F.struct(F.col("v").alias("c"), "sc")).alias("near"), F.lit(True).alias("linked")
    )
    reached = (
        sent.unionByName(own)
        .repartition(paths // PATHS_PER_TASK + 1, "a")
        .select("a", "sa", "linked", F.explode("near").alias("x"))
        .select("a", "sa", "linked", "x.c", "x.sc")
        .filter(F.col("a") != F.col("c"))
        .groupBy("a", "c", "sa", "sc")
        .agg(F.count(F.lit(1)).alias("light"), F.max("linked").alias("linked"))
        .filter(~F.col("linked"))
        .select("a", "c", (F.col("light") + F.coalesce(F.size(F.array_intersect("sa", "sc")), F.lit(0))).alias("common"))
    )
    reached = top_k_per_group(reached, ["a"], order, k).select("a", "c", "common")

    # Candidates that share hubs, grouped by hub signature.  Those also reached otherwise may come
    # again with too low a count: the greater count is kept, and where that one was cut off above,
    # k better candidates are known.
    members = sig.select(F.col("sig"), F.col("u").alias("c"))
    positions = _group_positions(members, "sig", "c")
    signatures = members.select("sig").distinct()
    pairs = (
        sig.select(F.col("u").alias("a"), F.explode("sig").alias("h"))
        .join(signatures.select("sig", F.explode("sig").alias("h")), "h")
        .groupBy("a", "sig")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    excluded = adj.select(F.col("u").alias("a"), F.col("v").alias("e")).unionByName(
        deg.select(F.col("u").alias("a"), F.col("u").alias("e"))
    )
    ex_counts = (
        excluded.join(sig.select(F.col("u").alias("e"), "sig"), "e")
        .groupBy("a", "sig")
        .agg(F.count(F.lit(1)).alias("ex"))
    )
    wanted = pairs.join(ex_counts, ["a", "sig"], "left").select(
        "a", "sig", "common", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("ex", F.lit(0)).cast("int"))).alias("pos")
    )
    sharing = (
        wanted.join(positions, ["sig", "pos"])
        .join(excluded.select("a", F.col("e").alias("c")), ["a", "c"], "left_anti")
        .select("a", "c", "common")
    )
    both = reached.unionByName(sharing).groupBy("a", "c").agg(F.max("common").alias("common"))
    top = top_k_per_group(both, ["a"], order, k)
    return _by_id(top, names, "a", "c").select(
        F.col("a").alias("account_id"), "rank", F.col("c").alias("candidate_id"), "common"
    )
