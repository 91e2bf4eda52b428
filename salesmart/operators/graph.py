"""Connected components of a bipartite membership graph.

Members (for example authors) are linked when they share a group (for
example a title). Rather than emitting every pair of members of a group,
which grows with the square of the group size, labels travel over the
membership edges themselves: each group takes the smallest label of its
members, each member the smallest label of its groups, and a pointer-jumping
step lets a member adopt its label's own label. Each round is two
aggregations over the edges (combined map-side, so one huge group costs no
more than its edges), and the labels are checkpointed to the shared
checkpoint folder so the lineage stays short. Rounds stop when no label
changes; the final label of every member is the smallest member id of its
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def connected_components(edges: DataFrame, member_col: str, group_col: str) -> DataFrame:
    """Return member, component (smallest member id of its component).

    ``edges`` holds one row per (member, group) membership.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = (edges.select(F.col(member_col).alias("m"), F.col(group_col).alias("g"))
             .where(F.col("m").isNotNull() & F.col("g").isNotNull())
             .distinct().checkpoint())
    labels = edges.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    changed = True
    while changed:
        group_label = (edges.join(labels, "m")
                       .groupBy("g").agg(F.min("label").alias("glabel")))
        via_groups = (edges.join(group_label, "g")
                      .groupBy("m").agg(F.min("glabel").alias("nlabel")))
        stepped = (labels.join(via_groups, "m", "left")
                   .select("m", F.least("label", F.coalesce("nlabel", "label")).alias("label")))
        parent = stepped.select(F.col("m").alias("label"), F.col("label").alias("plabel"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("m", F.least("label", F.coalesce("plabel", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "m")
                   .where(F.col("label") != F.col("old")).limit(1).count() > 0)
        labels = jumped
    return labels.select(F.col("m").alias(member_col), F.col("label").alias("component"))
