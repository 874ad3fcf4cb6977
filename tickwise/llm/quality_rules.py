"""Document quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

TREES = 20
DEPTH = 3
PENALTY = 0.002  # of the lasso
SEED = 7

Condition = tuple[str, bool, float]  # statistic, whether it must be at most the threshold, threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the weight it adds to the log-odds."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in self.conditions]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The probability of good quality, as an expression over the columns of ``text_statistics``."""
        odds = reduce(lambda a, b: a + b, [F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules],
                      F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    size = F.greatest(F.char_length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))) / size

    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return {
        "log_chars": F.log1p(F.char_length(text).cast("double")),
        "symbol_share": share(r"[^\p{L}\p{N}\s]+"),
        "upper_share": share(r"\p{Lu}+"),
        "digit_share": share(r"\p{N}+"),
        "line_share": share(r"[\r\n]+"),
        # Of the words: their number and how many are distinct.
        "words": words,
    }


def with_statistics(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> tuple[DataFrame, list[str]]:
    """(id, more..., statistics...) of every row, and the names of the statistics."""
    kept = docs.select(F.col(id_col).alias("id"), *more).columns
    found = docs.select(F.col(id_col).alias("id"), *more, *[c.alias(n) for n, c in text_statistics(F.col(text_col)).items()])
    count = F.greatest(F.size("words"), F.lit(1))
    found = found.withColumns({
        "distinct_share": F.size(F.array_distinct("words")) / count,
        "word_length": F.exp("log_chars") / count,
    }).drop("words")
    return found, [c for c in found.columns if c not in kept]


def tree_rules(node, names: list[str], above: tuple[Condition, ...] = ()) -> list[Rule]:
    """The path to every node below ``node`` of a fitted tree, as a rule."""
    rules = [Rule(above)] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, limit = names[split.featureIndex()], float(split.threshold())
        rules += tree_rules(node.leftChild(), names, (*above, (name, True, limit)))
        rules += tree_rules(node.rightChild(), names, (*above, (name, False, limit)))
    return rules


def fit_rules(rows: DataFrame, names: list[str], label: str = "label") -> RuleModel:
    """Fit a forest on ``rows``, take its paths as rules, and weigh them by a lasso logistic regression.

    Rows with a null label are left out. Without two different labels the model
    has no rules and always gives the share of label 1 (0.5 without any row).

    Both models pass over the rows again and again, some hundred times. The rows are
    stored first, so that a pass has as many tasks as their size asks for, whatever
    the number of shuffle partitions: Spark's driver keeps a record of every task.
    """
    rows = rows.filter(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    rows = stored(rows.select("label", *names))
    seen, mean = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not seen or mean in (0.0, 1.0):
        return RuleModel({None: 0.0, 0.0: -20.0, 1.0: 20.0}[mean], ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="sqrt").fit(vectors)
    found = dict.fromkeys(r for tree in forest._java_obj.trees() for r in tree_rules(tree.rootNode(), names))
    rules = list(found)
    marks = rows.select("label", array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(marks)
    weighed = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleModel(float(lasso.intercept), tuple(weighed))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", learn: Column | None = None, whole: bool = False) -> DataFrame:
    """(id, score, predicted) of every row: how likely the text is of good quality, from 0 to 1.

    ``labels`` holds (id, label 0 or 1) for some documents; ``learn``, a condition on
    ``id``, limits which of them the model learns from. Only statistics of the text
    enter the score. Null texts count as empty and get a score like any other. Rows
    that repeat an id are scored each by its own text. Other columns are not read.

    With ``whole``, all columns of ``docs`` stand before the score. The statistics are then
    computed once more beside the texts: no text is stored or moves between tasks to meet its score.
    """
    statistics, names = with_statistics(docs, id_col, text_col)
    statistics = stored(statistics)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id IS NOT NULL")
    known = known.filter(learn) if learn is not None else known
    model = fit_rules(statistics.join(known, "id"), names)
    columns = F.col("id").alias(id_col)
    if whole:
        statistics, columns = with_statistics(docs, id_col, text_col, F.struct(*docs.columns).alias("row"))[0], "row.*"
    return statistics.select(columns, model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
