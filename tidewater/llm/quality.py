"""A quality classifier made of rules, learned from labelled documents.

A random forest over statistics of the text is taken apart into rules: each path from a
root is a conjunction of comparisons. A logistic regression with an L1 penalty keeps the
few rules that matter and weighs them. The result is a plain Spark column expression, so
scoring runs no model code and needs no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table

TREES, DEPTH = 20, 3
PENALTY = 0.001
GOOD = 0.7
SEED = 7

STATISTICS = [
    "log_chars",
    "word_length",
    "upper_share",
    "digit_share",
    "mark_share",
    "distinct_words",
    "repeated_next",
    "distinct_lines",
]
# Characters other than letters, digits, white space and the punctuation of prose.
MARKS = r"""[^\p{L}\p{N}\s.,;:'"?()-]+"""

CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def with_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """The ``keep`` columns and the text's STATISTICS, which are 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        *keep,
        text.alias("_text"),
        F.char_length(text).alias("_n"),
        F.split(text, r"[ \t-\r]+").alias("_words"),
        F.split(text, "\n").alias("_lines"),
    )
    words, n_words = F.col("_words"), F.size("_words")
    following = F.zip_with(words, F.slice(words, F.lit(2), n_words), lambda a, b: a == b)

    def share_of(pattern: str) -> Column:
        return 1 - F.char_length(F.regexp_replace("_text", pattern, "")) / F.greatest("_n", F.lit(1))

    has_text = (F.col("_n") > 0).cast("double")
    found = {
        "log_chars": F.ln(F.col("_n") + F.lit(1.0)),
        "word_length": F.col("_n") / n_words,
        "upper_share": share_of(r"\p{Lu}+") * has_text,
        "digit_share": share_of(r"\p{N}+") * has_text,
        "mark_share": share_of(MARKS) * has_text,
        "distinct_words": F.size(F.array_distinct(words)) / n_words * has_text,
        "repeated_next": F.size(F.filter(following, lambda same: same)) / n_words,
        "distinct_lines": F.size(F.array_distinct("_lines")) / F.size("_lines") * has_text,
    }
    names = parts.columns[: len(keep)]
    return parts.select(*[F.col(f"`{c}`") for c in names], *[found[s].alias(s) for s in STATISTICS])


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(and_, [condition.column() for condition in rule]).cast("double")


def tree_paths(description: str) -> list[Rule]:
    """Every path from a root to a node, from the forest's printed trees."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            depth, feature, sign, threshold = found.groups()
            path = [(d, c) for d, c in path if d < len(depth)]
            path.append((len(depth), Condition(STATISTICS[int(feature)], sign == ">", float(threshold))))
            rules.add(tuple(sorted(c for _, c in path)))
    return sorted(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    bias: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """A column over the STATISTICS of ``with_statistics``."""
        total = reduce(add, [_holds(rule) * F.lit(w) for rule, w in self.weights.items()], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def fit(examples: DataFrame) -> RuleModel:
    """Learn from rows with the STATISTICS and a ``label`` of 0 or 1.

    Without both labels there is nothing to tell apart, and every text gets the share of
    label 1 (0.5 without any examples).
    """
    found = examples.agg(F.count("label").alias("n"), F.sum("label").alias("good")).first()
    if not found.n or found.good in (0, found.n):
        return RuleModel(0.0 if not found.n else 10.0 if found.good else -10.0, {})
    features = array_to_vector(F.array(*[F.col(s).cast("double") for s in STATISTICS]))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird", minInstancesPerNode=5
    ).fit(examples.select("label", features.alias("features")))
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleModel(0.0, {})
    held = examples.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=40).fit(held)
    return RuleModel(
        float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    )


def _examples(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of the labelled documents that aren't held out, with their label."""
    known = labels.filter("quality IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    return statistics.filter(~F.col("held_out")).join(known, "id").drop("id", "held_out")


def held_out(id_col: Column) -> Column:
    """A fourth of the documents, told by the CRC-32 of the id, is kept from learning."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _learn(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, RuleModel]:
    doc_id = F.col("doc_id")
    statistics = saved(with_statistics(docs, "text", [doc_id.alias("id"), held_out(doc_id).alias("held_out")]), "statistics")
    return statistics, fit(saved(_examples(statistics, labels), "examples"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from 0 to 1; from GOOD on it is predicted to be labelled 1."""
    statistics, model = _learn(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    scored = statistics.select(F.col("id").alias("doc_id"), "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of good quality, with their columns unchanged.

    All of them, if the labels are too few or too alike to learn any rules from.
    """
    _, model = _learn(docs, labels)
    if not model.weights:
        return docs
    judged = with_statistics(docs, "text", [F.struct("*").alias("doc")])
    return judged.filter(model.score() >= GOOD).select("doc.*")
