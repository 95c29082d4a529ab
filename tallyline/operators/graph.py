"""Connected components of an edge list, by contracting neighbourhoods into stars.

Each round hangs every vertex below the smallest vertex it can see, first over its
larger neighbours and then over its smaller ones. Paths shorten by a constant factor
per round, so the number of rounds grows with the logarithm of the longest chain,
whatever the size of the input. The driver only reads one count, one checksum and the
hubs of a round; each round is checkpointed to the shared folder, so lineage stays short and a
lost executor costs one round at most. Hubs, vertices with a large share of all edges, would
fill a task each; their few rows are broadcast, and their neighbours stay spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import ensure_checkpoint_dir

#: A hub has more larger neighbours than this, and than this part of all edges; so there are fewer hubs than this.
HUB_LINKS = 1000


def _hubs(pairs: DataFrame, keys: list[str], edges: int) -> DataFrame | None:
    """The hubs among the vertices that `pairs` link to, if there are any."""
    if edges <= HUB_LINKS:
        return None
    sizes = pairs.groupBy(*keys, F.col("v").alias("u")).agg(F.count(F.lit(1)).alias("links"))
    hubs = sizes.where(F.col("links") > max(HUB_LINKS, edges // HUB_LINKS)).drop("links")
    found = hubs.collect()
    return pairs.sparkSession.createDataFrame(found, hubs.schema) if found else None


def _larger_to_least(pairs: DataFrame, keys: list[str], hubs: DataFrame | None) -> DataFrame:
    """For each vertex, link its larger neighbours to the least vertex among it and them."""
    both = pairs.unionByName(pairs.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger, on = both.where(F.col("v") > F.col("u")), [*keys, "u"]
    if hubs is None:
        joined = larger.join(least, on)
    else:
        of_hubs = F.broadcast(least.join(F.broadcast(hubs), on, "left_semi"))
        joined = larger.join(of_hubs, on).unionByName(larger.join(F.broadcast(hubs), on, "left_anti").join(least, on))
    return joined.select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_to_least(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """For each vertex, link it and its smaller neighbours to the least of them."""
    least = pairs.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, [*keys, "u"]).where(F.col("v") != F.col("m"))
    return (
        moved.select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(least.select(*keys, "u", F.col("m").alias("v")))
        .distinct()
    )


def components(edges: DataFrame, group: str | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected edge list with the smallest vertex of its component.

    `edges` has columns (src, dst) and, if named, `group`; components never cross
    groups. An edge from a vertex to itself only states that the vertex exists.
    Edges with a null end are ignored. Returns (group, vertex, label).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    keys = [group] if group else []
    given = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        *keys, F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")
    ).distinct().checkpoint()
    pairs, before = given.where(F.col("u") != F.col("v")), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        linked = _larger_to_least(pairs, keys, _hubs(pairs, keys, state[0]))
        pairs, before = _smaller_to_least(linked, keys).checkpoint(), state
    vertices = given.select(*keys, F.col("u").alias("vertex")).union(given.select(*keys, "v")).distinct()
    stars = pairs.select(*keys, F.col("u").alias("vertex"), F.col("v").alias("label"))
    return vertices.join(stars, [*keys, "vertex"], "left").select(
        *keys, "vertex", F.coalesce("label", "vertex").alias("label")
    )


def platoons(latest: DataFrame) -> DataFrame:
    """Vehicles linked through leading-vehicle references on the same route.

    A link joins id and leadingVehicleId when both are set, differ, and the leader
    is itself a vehicle of that route in the table. One row per (routeId, id) in
    a component of two or more vehicles.
    """
    vehicles = latest.where(F.col("id").isNotNull()).select("routeId", F.col("id").alias("dst")).distinct()
    links = (
        latest.where(
            F.col("id").isNotNull() & F.col("leadingVehicleId").isNotNull() & (F.col("id") != F.col("leadingVehicleId"))
        )
        .select("routeId", F.col("id").alias("src"), F.col("leadingVehicleId").alias("dst"))
        .join(vehicles, ["routeId", "dst"], "left_semi")
        .distinct()
    )
    labels = components(links, "routeId")
    sizes = labels.groupBy("routeId", "label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["routeId", "label"]).select(
        "routeId", F.col("vertex").alias("id"), F.col("label").alias("platoon_id"), "size"
    )
