"""Connected components of a link table, by alternating star contractions on Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sinks.workspace import stager


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b): the component is the
    smallest node that links reach. Nodes are numbers or text.

    Each round points every node at its smallest neighbour. Neighbourhoods are only reduced to
    their minimum and joined back, never gathered, so a node with very many links is no problem.
    Every round is written to the shared folder, where a lost executor's work can be read again.
    An empty input gives no rows; a link from a node to itself is ignored."""
    stage = stager(links.sparkSession, "components")
    links = stage(links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        # Large star: larger neighbours of a node move to the smallest one it knows.
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        links = both.where("b > a").join(smallest, "a").selectExpr("b AS a", "m AS b").distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stage(links.join(smallest, "a")
                      .selectExpr("inline(array(named_struct('a', a, 'b', m), named_struct('a', b, 'b', m)))")
                      .where("a != b").distinct())
    return links.selectExpr("a AS node", "b AS component").union(links.selectExpr("b", "b").distinct())
