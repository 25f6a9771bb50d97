"""Quality rules as a learned decision list.

Statistics of each text come from Spark expressions alone. Sequential covering then learns, from
labelled texts, short conjunctions of thresholds that single out bad texts: each rule grows one
condition at a time, is pruned on texts it has not seen, and what it covers is set aside before
the next. The ordered rules become one Spark CASE expression, which a reader can check.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.common import let, sampled, table, words

SYMBOL = "[#*$%&|<>]"
#: A text fails outright with fewer words, or with a larger percentage of words in repeated runs.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Length of the runs of words that count as repeated when found twice in a text.
RUN = 5
#: Labelled texts that the rules are learned from, at most.
TRAINING_ROWS = 20_000
MOST_RULES, MOST_CONDITIONS = 12, 3
#: Share of bad texts that a rule needs among the texts it covers.
PRECISION = 0.9

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that the rules compare with thresholds, from the counts above and a few more.
MEASURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}


def _occurrences(text: Column, pattern: str) -> Column:
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def _repeated(runs: Column) -> Column:
    """How many words lie in runs found at least twice; ``runs`` holds the hash of the run at each position."""

    def count(ordered: Column) -> Column:
        size = F.size(ordered)
        value = lambda at: F.get(ordered, at)["run"]
        twice = F.filter(ordered, lambda x, k: (x["run"] == value(k - 1)) & (k > 0) | (x["run"] == value(k + 1)) & (k < size - 1))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
        step = lambda s, at: F.struct((s["covered"] + at + RUN - F.greatest(s["end"], at)).alias("covered"), (at + RUN).alias("end"))
        return F.aggregate(places, start, step, lambda s: s["covered"])

    ordered = F.array_sort(F.transform(runs, lambda x, k: F.struct(x.alias("run"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(ordered, count))


def text_counts(text: Column) -> Column:
    """One struct of counts for a whole text; all zero for null and for texts without a word.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in runs of five that occur twice or more, first occurrences included.
    """
    whole = F.coalesce(text, F.lit(""))
    def of_words(found: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(found) - RUN), lambda k: F.xxhash64(*(F.get(found, k + j) for j in range(RUN))))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.when(F.size(found) <= RUN, 0).otherwise(let(hashed, _repeated)).cast("long").alias("n_repeat_words"),
            F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
        )

    def repeats(lines: Column) -> Column:
        full = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.when(F.size(F.array_distinct(lines)) == F.size(lines), 0).otherwise(F.size(full) - F.size(F.array_distinct(full)))

    return F.struct(
        let(words(text), of_words).alias("words"),
        _occurrences(whole, SYMBOL).alias("n_symbols"),
        _occurrences(whole, "!").alias("n_exclamations"),
        let(F.split(whole, "\n"), repeats).cast("long").alias("n_dup_lines"),
    )


def measured(documents: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, the columns ``others``, the counts and ``base_failed`` of every row of ``documents``."""
    found = documents.select("doc_id", *others, text_counts(F.col("text")).alias("_counts"))
    flat = found.select("doc_id", *others, "_counts.words.*", "_counts.*").drop("words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return flat.withColumn("base_failed", failed)


@dataclass(frozen=True)
class Condition:
    """A measure that lies at or above, or at or below, a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return (operator.ge if self.above else operator.le)(value, self.threshold)


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    out = np.ones(size, dtype=bool)
    for condition in rule:
        out &= condition.holds(values[condition.measure])
    return out


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, Condition | None]:
    """The condition that gains most information about the bad texts among ``rows`` while covering many of them."""
    total = bad[rows].sum()
    before = np.log2(max(total, 1e-9) / len(rows))
    best: tuple[float, Condition | None] = (1e-9, None)
    for measure, column in values.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        value, hits = column[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(value[1:] > value[:-1])
        for above in (True, False):
            good_hits = total - hits[cuts] if above else hits[cuts]
            size = len(order) - 1 - cuts if above else cuts + 1
            gain = good_hits * (np.log2(np.maximum(good_hits, 1e-9) / size) - before)
            if len(gain) and gain.max() > best[0]:
                cut = cuts[int(gain.argmax())]
                best = float(gain.max()), Condition(measure, above, float((value[cut] + value[cut + 1]) / 2))
    return best


def learn(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that cover bad texts; empty if there are none to learn from.

    Two rows in three grow the rules, the others prune them and decide whether they stay.
    """
    size = len(bad)
    left = np.ones(size, dtype=bool)
    growing = np.arange(size) % 3 != 2
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and (bad & left & growing).any():
        rule: Rule = ()
        rows = np.flatnonzero(left & growing)
        while len(rule) < MOST_CONDITIONS and not bad[rows].all():
            _, condition = _best_condition(values, bad, rows)
            if condition is None:
                break
            rule += (condition,)
            rows = rows[_covered((condition,), values, size)[rows]]

        def worth(part: Rule) -> float:
            unseen = _covered(part, values, size) & left & ~growing
            return ((bad & unseen).sum() - (~bad & unseen).sum()) / max(1, unseen.sum())

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        covered = _covered(rule, values, size) & left
        if not rule or bad[covered].sum() < PRECISION * max(1, covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule covers, as one CASE expression over the counts."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test &= condition.holds(F.expr(MEASURES[condition.measure]))
        out = out.when(test, False)
    return out.otherwise(True)


def learn_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled documents (quality 0 is bad), chosen by the hash of their id."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_label"))
    chosen = documents.select("doc_id", "text").join(F.broadcast(sampled(known, "doc_id", rows)), "doc_id")
    found = measured(chosen, "_label").filter("not base_failed")
    found = sorted(found.select("doc_id", "_label", *(F.expr(x).alias(n) for n, x in MEASURES.items())).collect())
    bad = np.array([r["_label"] == 0 for r in found], dtype=bool)
    return learn({name: np.array([r[name] for r in found], dtype=float) for name in MEASURES}, bad)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every row of ``documents``."""
    found = measured(documents)
    return found.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from the labelled ones."""
    documents = table(spark, source_dir, "documents")
    return judge(documents, learn_rules(documents, table(spark, source_dir, "labels")))
