"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from cohortstats.operators.lookup import salted_join
from cohortstats.sources.workspace import releasing, stage


@releasing
def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the minimum node in its component. Roots have no row of their own.

    ``links`` holds edges from a ``node`` to a smaller ``parent``. Large-star and small-star steps (Kiveris
    et al., "Connected components in MapReduce and beyond", 2014) alternate until convergence. They halve
    long paths and distribute the work for high-degree nodes without increasing the edge count.
    """
    links = stage(links.select("node", "parent").distinct())
    while True:
        # Large-star: connect each node's children to its minimum parent.
        grandparents_df = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        large_star_df = salted_join(links, grandparents_df, ["parent"]).select(
            "node",
            coalesce("above", "parent").alias("parent"),
            col("above").isNotNull().alias("moved"),
        )
        # Small-star: connect each node and its other parents to its minimum parent.
        min_parents_df = large_star_df.groupBy("node").agg(
            F.min("parent").alias("least")
        )
        is_non_min_parent = col("parent") != col("least")
        observation = Observation()
        links = stage(
            salted_join(large_star_df, min_parents_df, ["node"], sized_by=links)
            .groupBy(
                when(is_non_min_parent, col("parent"))
                .otherwise(col("node"))
                .alias("node"),
                col("least").alias("parent"),
            )
            .agg(F.max(col("moved") | is_non_min_parent).alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return links.withColumnRenamed("parent", "root")
