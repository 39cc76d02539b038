"""Connected components of a graph given as a table of links, by alternating star operations.

Every round rewrites the links with two grouped minima and two joins, and ends when the links
form stars around the smallest member of each component. The rows never outgrow the links given;
a node with very many links is only ever reduced by partial aggregation or met in a join that
Spark can split. Each round is written as a table to the shared folder, which cuts the lineage
and lets a lost executor's work be redone from files. Only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import new_workspace

MAX_ROUNDS = 60


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node in its neighbourhood."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = links.where("a > b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that the links ``(a, b)`` join to another node, the
    component being its smallest node. Links with a null end and links of a node to itself count
    for nothing; repeated links and either direction are fine; no links give no rows."""
    spark = links.sparkSession
    root = new_workspace(spark, "components")

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{root}/{name}")
        table = spark.read.schema(df.schema).parquet(f"{root}/{name}")
        row = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(row)

    kept = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = written(kept.distinct(), "links")
    for k in range(MAX_ROUNDS):
        if state[0] == 0:
            break
        stars, now = written(_small_star(_large_star(stars)), f"round-{k}")
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
