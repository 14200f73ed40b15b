"""Connected components of an undirected graph, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.sources.workspace import fresh_dir


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b), the smallest node reachable: (node, component).

    Every node takes the smallest label among its neighbours, then the label of its
    label, until nothing changes. Each round is written to the shared work folder,
    which keeps plans short and survives lost executors. Edges with a null end are
    ignored.
    """
    spark = edges.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    links = edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select("a", "b")
    links = written(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        around = (
            links.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lowered = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("lower"))
        of_label = labels.select(F.col("node").alias("lower"), F.col("component").alias("jump"))
        stepped = written(lowered.join(of_label, "lower", "left").select("node", F.col("component").alias("before"), F.least("lower", "jump").alias("component")), "labels")
        labels = stepped.select("node", "component")
        if stepped.where("before != component").isEmpty():
            return labels
