"""Connected components of a graph given by its links, without collecting any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.session import new_work_dir


def with_least_neighbour(links: DataFrame, path: str) -> DataFrame:
    """Each link ``a, b`` with ``least``, the smallest neighbour of ``a`` or ``a`` itself.

    The neighbours are stored at ``path``.  The join then shuffles both of its
    sides by itself, so Spark can split a node that holds many of the links.
    """
    links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).write.mode("overwrite").parquet(path)
    return links.join(links.sparkSession.read.parquet(path), "a")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``; a component is named by its smallest node.

    Alternates two steps until nothing changes: larger neighbours move over to a
    node's smallest neighbour, then so do the smaller ones and the node itself.
    Each round is written to the shared folder, so a lost executor costs at most
    one round, and the number of rounds grows with the logarithm of the longest
    chain.
    """
    spark = links.sparkSession
    path = new_work_dir(spark, "components")
    before, step = None, 0
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links.write.mode("overwrite").parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        # xor tells link sets apart and, unlike a sum, can't overflow
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = state, step + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_least_neighbour(both, f"{path}/{step}-larger").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        smaller = with_least_neighbour(larger, f"{path}/{step}-smaller")
        links = (smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
