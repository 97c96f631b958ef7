"""A sparse rule ensemble that scores text quality.

Shallow trees over simple text statistics propose conjunctive rules, such as "few distinct words
and long lines". A lasso logistic regression keeps the few rules that matter and weighs them. The
model is then one Spark column expression, so scoring a corpus runs no code outside the engine.
"""

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import read_table, spread

WORDS = r"split(trim(text), '\\s+')"
STATISTICS = {
    "characters": "n",
    "capitals": r"regexp_count(text, '\\p{Lu}') / n",
    "symbols": r"regexp_count(text, '[^\\p{L}\\p{N}\\s]') / n",
    "digits": r"regexp_count(text, '\\d') / n",
    "word_length": f"n / size({WORDS})",
    "distinct_words": f"size(array_distinct({WORDS})) / sqrt(size({WORDS}))",
    "repeated_words": f"1 - size(array_distinct({WORDS})) / size({WORDS})",
    "repeated_lines": r"1 - size(array_distinct(split(text, '\n'))) / size(split(text, '\n'))",
}


def text_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """Replaces the text by its statistics; a null text counts as empty."""
    kept = [f"`{c}`" for c in docs.columns if c != text_column]
    texts = docs.selectExpr(*kept, f"coalesce(`{text_column}`, '') AS text")
    texts = texts.selectExpr(*kept, "text", "greatest(char_length(text), 1) AS n")
    return texts.selectExpr(*kept, *(f"cast({e} AS double) AS {name}" for name, e in STATISTICS.items()))


def tree_rules(tree: str) -> set[tuple[str, ...]]:
    """Every path of a printed decision tree, from the root to each inner turn and leaf, as
    conditions; of several bounds on one statistic in one direction only the tightest counts."""
    names, path, rules = list(STATISTICS), [], set()
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, names[int(found[2])], found[3], float(found[4]))]
            tightest = {}
            for _, name, side, bound in path:
                pick = min if side == "<=" else max
                tightest[name, side] = pick(bound, tightest.get((name, side), bound))
            rules.add(tuple(sorted(f"{n} {s} {b!r}D" for (n, s), b in tightest.items())))
    return rules


def train_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
                seed: int = 1) -> dict[str, float]:
    """Weights of SQL conditions over the statistics, and of ``true`` for the intercept, from
    rows with the statistics and a 0/1 ``label``."""
    # Fitting passes over the sample many times; a few partitions hold it.
    sample = stager(labelled.sparkSession, "quality")(labelled.select("label", *STATISTICS)).coalesce(8)
    features = sample.withColumn("features", array_to_vector(F.array(*STATISTICS))).cache()
    if features.select("label").distinct().count() < 2:
        share = features.agg(F.avg("label")).first()[0]
        features.unpersist()
        return {"true": 0.0 if share is None else 8.0 * share - 4.0}
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(features)
    rules = sorted(" AND ".join(r) for r in set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    holds = array_to_vector(F.array(*(F.expr(f"double({r})") for r in rules)))
    lasso = LogisticRegression(labelCol="label", featuresCol="holds", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=100)
    model = lasso.fit(features.select("label", holds.alias("holds")))
    features.unpersist()
    return {"true": model.intercept} | {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def rule_score(weights: dict[str, float]) -> Column:
    """The probability of label 1 as a column expression over the statistics."""
    total = " + ".join(f"if({rule}, {weight!r}D, 0D)" for rule, weight in weights.items())
    return F.expr(f"1 / (1 + exp(-({total})))")


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, threshold: float = 0.7,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Scores all documents by rules learned from ``labels`` (id, 0/1 label).

    Fits on about ``sample`` random labelled documents, or on all if there are fewer. Returns the
    other columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on),
    which replace columns of such names. Null and empty texts are scored by their statistics like
    any other. Null labels are ignored; without both labels all documents get one constant
    score; an empty input gives no rows."""
    kept = [c for c in docs.columns if c not in ("score", "predicted", text_column)]
    # The other columns travel in one, so that none can clash with a statistic.
    docs = docs.select(F.struct(*kept).alias("row_"), F.col(text_column).alias("text"))
    labels = labels.where(f"`{label_column}` IS NOT NULL")
    n = max(1, labels.count())
    chosen = (labels.where(f"pmod(xxhash64(`{id_column}`, 3), {n}) < {sample}")
              .select(F.col(id_column).alias("id_"), F.col(label_column).cast("double").alias("label")))
    # The sample is bounded, so it can go to the documents instead of their texts to it.
    weights = train_rules(text_statistics(
        spread(docs.select(F.col("row_").getField(id_column).alias("id_"), "text"))
        .join(F.broadcast(chosen), "id_").drop("id_"), "text"))
    scored = text_statistics(spread(docs), "text").withColumn("score", rule_score(weights))
    return scored.select(*(F.col("row_").getField(c).alias(c) for c in kept), "score",
                         F.expr(f"int(score >= {threshold})").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents. One document in four is held out of training by its id."""
    held_out = "crc32(string(doc_id)) % 4 = 2"
    docs = read_table(spark, tables_dir, "documents").selectExpr("doc_id", f"{held_out} AS held_out", "text")
    labels = read_table(spark, tables_dir, "labels").where(f"NOT ({held_out})")
    return score_quality(docs, labels.select("doc_id", "quality"))
