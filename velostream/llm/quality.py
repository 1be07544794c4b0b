"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions.

Sequential covering learns one rule after another. A rule grows by the condition that separates
low from good quality best among the documents no earlier rule covers, is pruned on documents it
did not grow on, and is kept if at least MIN_PRECISION of those it covers there are labelled low.
Spark counts the labelled documents by threshold; only these counts, a few hundred rows whatever
the number of labels, reach the driver. The list becomes one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import BLANKS, read_table, words, written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CUTS = 12  # thresholds tried for a feature, for each label
MAX_RULES, MAX_CONDITIONS = 6, 3
MIN_COVERED, MIN_PRECISION = 5, 0.95

# What the rules may look at: rates of the statistics below, so that length alone decides nothing.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(found: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, each counted once."""
    starts = F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.struct(
        F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("window"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["window"] == F.get(ordered, j)["window"]
        twice = F.filter(ordered, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    # A one-element array binds the sorted windows to a name, so that they are made once a text.
    bound = F.transform(F.array(F.sort_array(starts)), covered)
    return F.when(F.size(found) < 4, 0).otherwise(F.get(bound, F.lit(0))).cast("long")


def text_statistics(documents: DataFrame, *more: str) -> DataFrame:
    """doc_id and counts over each whole text; a null text has no words. Rows stay as they are, repeated ones too.

    The columns named in ``more`` stay beside the counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("plain", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("plain"), words(text).alias("words"), *more)
            .select("doc_id", *more,
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.translate("plain", BLANKS, "")).cast("long").alias("word_chars"),
                    _count(F.col("plain"), SYMBOLS).alias("n_symbols"),
                    F.size(lines).cast("long").alias("n_lines"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("words")).alias("n_repeat_words"),
                    _count(F.col("plain"), "!?").alias("n_marks"),
                    _count(F.col("plain"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
                    _count(F.col("plain"), "0123456789").alias("n_digits")))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.cut if self.above else value < self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    expression = F.lit(True)
    for condition in rule:
        expression = expression & condition.expression()
    return expression


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that covers a document, as text; null where none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(covers(rule), " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn rules for low quality from a written table of statistics and ``low`` (boolean).

    Without documents of both kinds there is nothing to learn and the list is empty.
    """
    table = labelled.select("*", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2).alias("grows"))
    share = [k / CUTS for k in range(CUTS + 1)]
    found = table.groupBy("low").agg(*(F.percentile_approx(F.expr(x).cast("double"), share, 10_000).alias(name)
                                       for name, x in FEATURES.items())).collect()
    if len(found) < 2:
        return []
    cuts = {name: sorted({cut for row in found for cut in row[name]}) for name in FEATURES}
    bins = F.array(*(_bin(F.expr(FEATURES[name]), cuts[name]) for name in FEATURES))
    table = written(table.withColumn("bins", bins), "labelled-bins")
    rules: list[Rule] = []
    open_rows = table
    while len(rules) < MAX_RULES:
        rule = _prune(_grow(open_rows.filter("grows"), cuts), open_rows.filter("not grows"))
        if not rule:
            break
        rules.append(rule)
        open_rows = open_rows.filter(~covers(rule))
    return rules


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts lie at or below a value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    names, rule = list(FEATURES), ()
    precision = 0.0
    while len(rule) < MAX_CONDITIONS and precision < 1:
        counted = (rows.filter(covers(rule)).select("low", F.posexplode("bins").alias("feature", "bin"))
                   .groupBy("feature", "bin").agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("good"))
                   .collect())
        best, best_score = None, -1.0
        for k, name in enumerate(names):
            by_bin = {row["bin"]: (row["low"], row["good"]) for row in counted if row["feature"] == k}
            for b, cut in enumerate(cuts[name], start=1):
                for above in (True, False):
                    inside = [n for at, n in by_bin.items() if (at >= b) == above]
                    low, good = sum(n[0] for n in inside), sum(n[1] for n in inside)
                    if low < MIN_COVERED:
                        continue
                    # Laplace precision first, then how many low documents the condition keeps.
                    score = (low + 1) / (low + good + 2) * low ** 0.25
                    if score > best_score:
                        best, best_score, reached = Condition(name, above, cut), score, low / (low + good)
        if best is None or (rule and reached <= precision):
            break
        rule, precision = (*rule, best), reached
    return rule


def _prune(rule: Rule, rows: DataFrame) -> Rule:
    """Drop last conditions as long as that costs no precision on rows the rule did not grow on."""
    if not rule:
        return ()
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.count_if(covers(x) & (F.col("low") == low)) for x in starts for low in (True, False))).first()
    scored = [(low / max(low + good, 1), low, -k, x) for k, (x, low, good) in enumerate(zip(starts, counts[::2], counts[1::2]))]
    precision, low, _, best = max(scored, key=lambda x: x[:3])
    return best if precision >= MIN_PRECISION and low >= 1 else ()


def rules_from_labels(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from a written table of text statistics and ``labels`` (doc_id, quality: 0 low, 1 good).

    Labels that are null, repeated with another value or of unknown documents teach nothing.
    """
    agreed = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).filter("quality = most"))
    return learn_rules(written(statistics.filter(~base_failed()).join(
        agreed.select("doc_id", (F.col("quality") == 0).alias("low")), "doc_id"), "labelled"))


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, kept and rule to text statistics."""
    judged = statistics.withColumn("base_failed", base_failed()).withColumn("rule", rejected_by(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from a written table of text statistics and ``labels``, and apply them to the table."""
    return apply_rules(statistics, rules_from_labels(statistics, labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document with the counts that led to it."""
    statistics = written(text_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    judged = judge(statistics, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
