"""Connected components of links, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For each number in columns ``a`` and ``b`` of ``links``: ``node`` and ``component``, the smallest one it reaches.

    Every round, each node takes the smallest label among its neighbours' and then that label's
    own label, so the number of rounds grows with the logarithm of the longest path.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        next_ = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        moved = stored(next_.join(jump, "new").select("node", F.least("new", "further").alias("component"),
                                                      (F.least("new", "further") < F.col("old")).alias("moved")), "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
