"""Connected components: of nodes joined by links, and of members sharing hubs.

``link_components`` takes plain links. Every round a node takes the least label
among its neighbours and then the label of that label, so a chain of n links
needs about log(n) rounds.

Members (for example student ids and state ids) are linked when they share a
hub (for example an exactly equal name). Edges run only between a member and
its hubs, so a hub shared by k members costs k edges, not k*k pairs.

Components are found by min-label propagation: every member starts with its
own value as label; each round, a hub takes the least label of its members
and a member the least label of its hubs. Labels only decrease, so the loop
ends, after about as many rounds as the longest chain of links. Labels are
checkpointed every round, which keeps the plan from growing with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import ensure_checkpoint_dir


def hub_components(memberships: DataFrame, member: str = "member", hub: str = "hub") -> DataFrame:
    """``(member, component)`` with ``component`` the least member of its component.

    ``memberships`` holds ``(member, hub)`` rows; members need only be orderable
    (a struct orders field by field). A member without hubs is its own component.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    edges = memberships.select(F.col(member).alias("m"), F.col(hub).alias("h")).dropDuplicates().checkpoint(eager=True)
    labels = edges.select("m").distinct().select("m", F.col("m").alias("label")).checkpoint(eager=True)
    while True:
        hub_labels = edges.join(labels, "m").groupBy("h").agg(F.min("label").alias("hub_label"))
        offered = edges.join(hub_labels, "h").groupBy("m").agg(F.min("hub_label").alias("offer"))
        updated = labels.join(offered, "m", "left").select(
            "m", "label", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("next")
        ).checkpoint(eager=True)
        if updated.filter(F.col("next") < F.col("label")).isEmpty():
            return updated.select(F.col("m").alias(member), F.col("next").alias("component"))
        labels = updated.select("m", F.col("next").alias("label"))


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the least
    node of its component. Links may repeat and run either way; NULLs link nothing."""
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).filter("node <> other")
    both = ends.union(ends.select("other", "node")).dropDuplicates().checkpoint(eager=True)
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint(eager=True)
    while True:
        near = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        offered = both.join(near, "other").groupBy("node").agg(F.min("near").alias("offer"))
        hooked = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("hook")
        ).checkpoint(eager=True)
        jump = hooked.select(F.col("node").alias("hook"), F.col("hook").alias("jump"))
        labels = hooked.join(jump, "hook").select(
            "node", "before", F.least("hook", "jump").alias("component")
        ).checkpoint(eager=True)
        if labels.filter("component < before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
