"""Artist identity clusters: artist ids the catalog links by a shared name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.components import min_label_components


def artist_identity_clusters(records: DataFrame) -> DataFrame:
    """One row per artist id of any record: its cluster (smallest artist id in
    its connected component, linking ids whose records share an exact
    non-null ``artist_name``) and the cluster's size."""
    with_id = records.where(F.col("artist_id").isNotNull())
    members = with_id.select("artist_id")
    links = with_id.select("artist_id", "artist_name").where(F.col("artist_name").isNotNull())
    labels = min_label_components(members, links, "artist_id", "artist_name")
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "artist_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
