"""Quality rules learned as a decision list.

Sequential covering finds rules for low-quality texts one after the other. A
rule is a conjunction of thresholds on readable measures of a text, such as
``symbols_per_word >= 0.3 AND capital_share >= 0.5``. It is grown condition by
condition on two thirds of the labelled texts, pruned on the others and kept
only if it is precise there; then the texts that it covers leave the sample
and the next rule is sought. The list becomes one Spark conditional
expression: the first rule that fits rejects a text, and a text that no rule
fits is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_stats import with_statistics

MAX_LABELLED = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Measure -> (count, count it is taken relative to). None of them drifts with
# the length or the language of a text, as vocabulary size or word length would.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.measure]
        return x >= self.threshold if self.at_least else x <= self.threshold

    def column(self, measures: dict[str, Column]) -> Column:
        x = measures[self.measure]
        return x >= F.lit(self.threshold) if self.at_least else x <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def measures(stats: str = "stats") -> dict[str, Column]:
    """The measures as expressions over a struct of text statistics; 0 where the
    count they are relative to is 0."""
    return {name: F.coalesce(F.try_divide(F.col(f"{stats}.{part}"), F.col(f"{stats}.{whole}")), F.lit(0.0))
            for name, (part, whole) in MEASURES.items()}


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Measures and label (``bad``) of at most ``limit`` labelled documents.

    The documents are those whose hashed ids come first, so the sample does
    not depend on the partitioning. Rows of ``labels`` without an id or a
    quality are ignored; a document labelled twice counts with its lower label.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("quality", "text"))
    return with_statistics(texts, carry=["quality"]).select((F.col("row.quality") == 0).alias("bad"),
                                         *(m.alias(name) for name, m in measures().items()))


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                min_support: int = 5, max_conditions: int = 3, max_rules: int = 20) -> list[Rule]:
    """Learn an ordered list of rules that reject bad texts.

    ``values`` holds the measures of the labelled texts. Without bad texts, or
    without a precise rule, the list is empty and every text is kept.
    """
    third = np.arange(len(bad)) % 3 == 2
    grow, prune = ~third, third
    left = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(values, bad, left & grow, max_conditions)
        rule = _prune(rule, values, bad, left & prune)
        hits = left & _covers(rule, values, len(bad))
        if not rule or hits.sum() < min_support or bad[hits].mean() < min_precision:
            return rules
        rules.append(rule)
        left &= ~hits
    return rules


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    fits = np.ones(n, dtype=bool)
    for condition in rule:
        fits &= condition.holds(values)
    return fits


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad texts are left."""
    rule: Rule = ()
    while len(rule) < most and bad[among].any() and not bad[among].all():
        base = np.log2(bad[among].mean())
        best, found = 1e-9, None
        for name, column in values.items():
            x, order = column[among], np.argsort(column[among], kind="stable")
            x, is_bad = x[order], bad[among][order]
            cuts = np.flatnonzero(x[1:] > x[:-1]) + 1
            below, total = np.cumsum(is_bad), is_bad.sum()
            for at_least in (True, False):
                hit = total - below[cuts - 1] if at_least else below[cuts - 1]
                size = len(x) - cuts if at_least else cuts
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log2(hit / size) - base), 0)
                if len(gain) and gain.max() > best:
                    cut = cuts[int(gain.argmax())]
                    best, found = gain.max(), Condition(name, at_least, float((x[cut] + x[cut - 1]) / 2))
        if found is None:
            break
        rule = tuple(c for c in rule if (c.measure, c.at_least) != (found.measure, found.at_least)) + (found,)
        among = among & found.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> Rule:
    """Drop the last conditions as long as the rule gets no worse on texts it was not grown on."""
    def worth(short: Rule) -> float:
        hit = bad[among & _covers(short, values, len(bad))]
        return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def fit(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rules from at most ``limit`` labelled documents."""
    table = labelled_sample(docs, labels, limit).toPandas().sort_values(["bad", *MEASURES], ignore_index=True)
    values = {name: table[name].to_numpy(dtype=float) for name in MEASURES}
    return learn_rules(values, table["bad"].to_numpy(dtype=bool))


def fired_rule(rules: Sequence[Rule], stats: str = "stats") -> Column:
    """Text of the first rule that fits, as one ordered conditional expression; NULL if none does."""
    columns, result = measures(stats), F.lit(None).cast("string")
    for rule in reversed(rules):
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column(columns)
        result = F.when(fits, " AND ".join(map(str, rule))).otherwise(result)
    return result


def base_failed(stats: str = "stats") -> Column:
    """Too few words, or too many of them inside repeated passages."""
    return ((F.col(f"{stats}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{stats}.n_words")))


def judge(docs: DataFrame, rules: Sequence[Rule], carry: list[str] | None = None) -> DataFrame:
    """Judge every document: the document as struct ``row``, its ``stats``,
    ``base_failed``, the ``rule`` that rejects it and ``kept``.

    NULL and empty texts have no words and fail the base test. With ``carry``
    the struct holds only those columns.
    """
    return (with_statistics(docs, carry)
            .withColumn("base_failed", base_failed())
            .withColumn("rule", fired_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base test nor a learned rule rejects, unchanged."""
    return judge(docs, fit(docs, labels)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rules = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(docs, rules, carry=["doc_id"]).select("row.doc_id", *(f"stats.{c}" for c in counts),
                                     "base_failed", "kept", "rule")
