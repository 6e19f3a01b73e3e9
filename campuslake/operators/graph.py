"""Connected components of a bipartite membership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.skew import frequent_keys, join_lookup
from campuslake.sources.sinks import checkpoint_root


def bipartite_components(links: DataFrame, member: str, group: str) -> DataFrame:
    """Label each member with the smallest member id of its connected component.

    ``links`` holds ``(member, group)`` pairs; two members are connected when
    they share a group, directly or through other members.  The graph is
    kept bipartite (members and groups as separate nodes), so a group with
    many members costs one row per member rather than all pairs.

    Labels propagate by alternating grouped minimums (member -> group ->
    member), each a partial-then-final aggregate.  Members, groups and labels
    with a large share of the rows are looked up by broadcast, so no task
    gathers them.  A label is also
    replaced by its own label's label on every round (pointer jumping), so
    long chains converge in logarithmically many rounds.  Each round's
    labels are checkpointed to the session's checkpoint folder, which cuts
    the lineage and lets a lost executor be recovered from storage.

    Returns ``(member, component)`` for every member with a link.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct().checkpoint()
    labels = edges.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    busy_members, busy_groups = frequent_keys(edges, "m"), frequent_keys(edges, "g")
    while True:
        group_label = join_lookup(edges, labels, "m", busy_members).groupBy("g").agg(F.min("label").alias("glabel"))
        hop = join_lookup(edges, group_label, "g", busy_groups).groupBy("m").agg(F.min("glabel").alias("hop"))
        stepped = labels.join(hop, "m").select("m", F.least("label", "hop").alias("label")).checkpoint()
        heads = stepped.select(F.col("m").alias("label"), F.col("label").alias("next"))
        jumped = join_lookup(stepped, heads, "label", frequent_keys(stepped, "label"))
        new_labels = jumped.select("m", F.least("label", "next").alias("label")).checkpoint()
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), "m")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
