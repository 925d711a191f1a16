"""Hash trees over tables: one root that any change of a row changes, and a proof for each row.

The leaves of a group, in their order, are hashed in runs of ``FANOUT``, the results likewise,
and so on up to the group's subroot; the subroots, in order of their groups, form the tree that
ends in the root.  A node links to the node above it by a segment: the hashes of the siblings to
its left and right.  Joining the links with themselves doubles how far up they lead and strings
their segments together, until all lead to the root.  Only runs of leaves take part in this, not
single leaves, and a link meets at most ``FANOUT ** distance`` others, so no key is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.ordering import with_places
from linkrank.llm.tables import stored

FANOUT = 16

# Number of the tree over all subroots; those of the groups count from 0.
TOP = -1


def record_hash(*values: F.Column) -> F.Column:
    """SHA-256 of a row's values, each as its number of UTF-8 bytes, a colon and the value.

    Null is written as ``-``, so no two different rows are written alike.
    """
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def proof_text(proof: F.Column) -> F.Column:
    """All sibling hashes of a proof, from the leaf's level up, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def folded(digest: F.Column, proof: F.Column) -> F.Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _node(tree: F.Column, level: F.Column, at: F.Column) -> F.Column:
    return F.concat_ws("/", tree.cast("string"), level.cast("string"), at.cast("string"))


def _joined(members: F.Column) -> F.Column:
    return F.array_join(F.transform(members, lambda m: m["digest"]), "")


def _segment(members: F.Column, place: F.Column) -> F.Column:
    """Hashes beside the member at ``place`` (from 0), as an array of one segment."""
    before = F.slice(members, F.lit(1), place)
    after = F.slice(members, place + 2, F.lit(FANOUT))
    return F.array(F.struct(_joined(before).alias("left"), _joined(after).alias("right")))


# A run that is alone in its tree and has one member only: the tree has ended in that member.
ALONE = "run = 0 and size(members) = 1"


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Build trees upwards from their lowest ``nodes`` (``tree, level, at, digest``).

    Returns the links between the nodes, the last node of each tree, and the number of levels.
    """
    links, tops, levels = None, None, 0
    while True:
        members = F.sort_array(F.collect_list(F.struct("at", "digest")))
        run = F.floor(F.col("at") / FANOUT).alias("run")
        runs = stored(nodes.groupBy("tree", "level", run).agg(members.alias("members")), "runs")
        top = runs.filter(ALONE).select("tree", "level", F.lit(0).cast("long").alias("at"), F.col("members")[0]["digest"].alias("digest"))
        rest = runs.filter(f"not ({ALONE})")
        up = rest.select("tree", "level", "run", "members", F.posexplode("members").alias("place", "member")).select(
            _node(F.col("tree"), F.col("level"), F.col("member.at")).alias("node"),
            _node(F.col("tree"), F.col("level") + 1, F.col("run")).alias("up"),
            _segment(F.col("members"), F.col("place")).alias("path"),
            F.lit(None).cast("string").alias("subroot"),
        )
        links = up if links is None else links.unionByName(up)
        tops = top if tops is None else tops.unionByName(top)
        if rest.isEmpty():
            return links, tops, levels
        nodes = rest.select("tree", F.col("level") + 1, F.col("run").alias("at"), F.sha2(_joined(F.col("members")), 256)).toDF("tree", "level", "at", "digest")
        levels += 1


def _to_root(links: DataFrame, root: str, levels: int) -> DataFrame:
    """Double the distance of ``links`` until each leads to ``root``, ``levels`` up at most."""
    links = stored(links, "links")
    for _ in range(math.ceil(math.log2(max(levels, 1)))):
        onward = links.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"))
        moved = links.filter(F.col("up") != root).join(onward, "up").select(
            "node", F.col("_up").alias("up"), F.concat("path", "_path").alias("path"), F.coalesce("subroot", "_subroot").alias("subroot")
        )
        links = stored(links.filter(F.col("up") == root).unionByName(moved), "links")
    return links


def hash_tree(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The rows of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``digest`` is a leaf's hash in lowercase hex.  Groups are ordered by their value, null first,
    and a group's leaves by ``order``, null first and ties by hash.  ``proof`` lists, from the
    leaf's level up, the joined hashes of the siblings to the ``left`` and ``right``; a level
    without siblings has an empty segment, and a lone leaf is its group's subroot itself.
    Repeated rows are leaves of their own; an empty table gives no rows; further columns are
    carried along, and those named like a result are replaced.
    """
    carried = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    packed = stored(
        leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*carried).alias("row")), "leaves"
    )
    placed = with_places(packed, ["group", "order", "digest"])
    groups = with_places(stored(placed.groupBy("group").agg(F.min("place").alias("start")), "groups"), ["group"])
    # Joined by group and sorting task, so that a large group is not gathered in one place.
    pieces = placed.select("group", "part").distinct().alias("piece").join(
        groups.alias("known"), F.col("piece.group").eqNullSafe(F.col("known.group"))
    ).select(F.col("piece.group").alias("_group"), F.col("piece.part").alias("_part"), F.col("known.place").alias("tree"), "start")
    leaf = F.struct((F.col("place") - F.col("start")).alias("at"), "digest", "row")
    runs = stored(
        placed.join(pieces, (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group")))
        .groupBy("tree", F.floor((F.col("place") - F.col("start")) / FANOUT).alias("run"))
        .agg(F.array_sort(F.collect_list(leaf), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("members")),
        "leaf-runs",
    )
    run_digest = F.when(F.expr(ALONE), F.col("members")[0]["digest"]).otherwise(F.sha2(_joined(F.col("members")), 256))
    links, subroots, height = _climb(runs.select("tree", F.lit(1).alias("level"), F.col("run").alias("at"), run_digest.alias("digest")))
    # A group's subroot is a leaf of the top tree, reached without a segment.
    entries = subroots.select(
        _node(F.col("tree"), F.col("level"), F.col("at")).alias("node"),
        _node(F.lit(TOP), F.lit(0), F.col("tree")).alias("up"),
        F.array().cast(links.schema["path"].dataType).alias("path"),
        F.col("digest").alias("subroot"),
    )
    above, tops, top_height = _climb(subroots.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"), "digest"))
    top = tops.first()
    root = f"{TOP}/{top['level']}/0" if top else ""
    paths = _to_root(links.unionByName(entries).unionByName(above), root, height + 1 + top_height)
    own = F.when(F.expr(ALONE), F.array().cast(links.schema["path"].dataType)).otherwise(_segment(F.col("members"), F.col("place")))
    return (
        runs.withColumn("node", _node(F.col("tree"), F.lit(1), F.col("run")))
        .join(paths, "node")
        .select("run", "members", "path", "subroot", F.posexplode("members").alias("place", "member"))
        .select("member.row", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), F.concat(own, "path").alias("proof"))
        .select("row.*", "subroot", "root", "proof")
    )
