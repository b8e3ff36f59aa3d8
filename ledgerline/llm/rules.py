"""Quality rules for texts, learned from rated ones as readable conditions.

Every text is reduced to a few statistics.  A rule is a conjunction of thresholds on
them that mostly poor texts meet.  Rules are learned one after the other, each on
the rated texts that the rules before it leave, and apply in that order.  All of it
runs as built-in column expressions and aggregates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, let, read_documents, saved, whole_text

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# What rules may ask about a text.  Shares are per word or per line, 0 without any.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "capitals": "n_capitals / n_words",
    "calls": "n_calls / n_words",
}

LEVELS = 24  # thresholds tried per measure: quantiles of the poor and of all rated texts
MOST_RULES = 12
MOST_CONDITIONS = 4
# A rule must be right this often, and this many times, on rated texts that it was not grown on.
LEAST_PRECISION = 0.95
LEAST_COVERED = 3


@dataclass(frozen=True)
class Condition:
    """``measure`` is above (or else at most) ``level``."""

    measure: str
    above: bool
    level: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.level!r}"


Rule = tuple[Condition, ...]


def rule_text(rule: Rule) -> str:
    """The rule as a SQL condition on :data:`MEASURES`."""
    return " and ".join(map(str, rule)) or "true"


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once.

    Windows are compared by 64-bit hashes and sorted with their places, so that
    equal ones are neighbours.
    """
    windows = F.slice(F.transform(words, lambda word, i: F.struct(
        F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("place"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def places(ordered: Column) -> Column:
        def repeats(item: Column, i: Column) -> Column:
            return (F.coalesce(F.get(ordered, i - 1)["window"] == item["window"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["window"] == item["window"], F.lit(False)))

        return F.sort_array(F.filter(ordered, repeats)["place"])

    return F.aggregate(
        let(F.sort_array(windows), places), F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda state, place: F.struct(
            place.alias("last"), (state["n"] + F.least(F.lit(3), place - state["last"])).alias("n")),
        lambda state: state["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every row's text, by built-in functions.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows found more than once), n_lines, n_distinct_words,
    n_capitals and n_calls (exclamation and question marks).  Words are parted by
    ASCII white space.  NULL counts as empty; every row gives one row; other
    columns are ignored.
    """
    text = whole_text()
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words = F.when(bare == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(bare, f"[{SPACE}]+"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"), F.size(F.array_distinct(words)).alias("n_distinct_words"))

    found = F.struct(
        let(words, counts).alias("words"),
        let(lines, lambda lines: F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
            ).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).alias("n_calls"))
    # The generator keeps the optimizer from computing the counts once per use.
    return docs.select("doc_id", F.explode(F.array(found)).alias("found")).select("doc_id", *(
        F.col(f"found.{name}").cast("long").alias(name.split(".")[-1]) for name in (
            "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
            "lines.n_lines", "words.n_distinct_words", "n_capitals", "n_calls")))


def with_measures(statistics: DataFrame) -> DataFrame:
    """``statistics`` with the :data:`MEASURES`; shares of nothing are 0."""
    return statistics.withColumns({
        name: F.coalesce(F.expr(f"try_divide({text.replace(' / ', ', ')})" if "/" in text else text).cast("double"),
                         F.lit(0.0)) for name, text in MEASURES.items()})


def _levels(rated: DataFrame) -> dict[str, list[float]]:
    """The thresholds to try for each measure."""
    shares = F.array(*(F.lit((i + 0.5) / LEVELS) for i in range(LEVELS)))
    found = rated.agg(*(
        F.array_distinct(F.concat(
            F.coalesce(F.percentile_approx(F.when(F.col("poor"), F.col(name)), shares), F.expr("cast(array() as array<double>)")),
            F.coalesce(F.percentile_approx(name, shares), F.expr("cast(array() as array<double>)")))).alias(name)
        for name in MEASURES)).first()
    return {name: sorted(found[name]) for name in MEASURES}


def _thresholds_below(measure: str, levels: list[float]) -> Column:
    below = F.filter(F.array(*map(F.lit, levels)), lambda level: level < F.col(measure))
    return F.size(below) if levels else F.lit(0)


def _grow(rows: DataFrame, levels: dict[str, list[float]]) -> Rule:
    """Add conditions, each the one that most improves the share of poor texts, until only these are left.

    One aggregate counts the poor and the good texts between all neighbouring
    thresholds of all measures; their running sums judge every condition.
    """
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        counts = (rows.where(rule_text(rule)).select("poor", F.posexplode("bins").alias("measure", "bin"))
                  .groupBy("measure", "bin").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"))
                  .collect())
        if not counts:
            break
        first = [row for row in counts if row["measure"] == 0]
        poor, good = sum(row["poor"] for row in first), sum(row["good"] for row in first)
        if not poor or not good:
            break
        best, chosen = 0.0, None
        for number, (name, values) in enumerate(levels.items()):
            mine = {row["bin"]: row for row in counts if row["measure"] == number}
            low_poor = low_good = 0
            for i, level in enumerate(values):
                low_poor += mine[i]["poor"] if i in mine else 0
                low_good += mine[i]["good"] if i in mine else 0
                for above, p, n in ((False, low_poor, low_good), (True, poor - low_poor, good - low_good)):
                    gain = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good))) if p else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(name, above, level)
        if chosen is None:
            break
        rule += (chosen,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` that does best on ``rows``, with the poor and good texts that it covers."""
    begins = [rule[:size] for size in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.count_if(F.expr(rule_text(part)) & (F.col("poor") == poor))
                        for part in begins for poor in (True, False))).first()
    judged = [(part, counts[2 * i], counts[2 * i + 1]) for i, part in enumerate(begins)]
    return max(judged, key=lambda found: (found[1] - found[2]) / max(found[1] + found[2], 1))


def learn_rules(statistics: DataFrame, ratings: DataFrame) -> list[Rule]:
    """Learn ordered rules for poor texts.

    ``statistics`` comes from :func:`text_statistics`; ``ratings`` has doc_id and poor
    (boolean).  All rated texts count but those that :func:`fails_outright` drops; rows with a NULL are ignored, and of several
    ratings of one text a poor one decides.  Two thirds of the texts grow a rule and
    the others prune it.  Learning ends when a rule does badly on the latter.
    Without ratings there are no rules.
    """
    ratings = (ratings.where("doc_id is not null and poor is not null")
               .groupBy("doc_id").agg(F.max("poor").alias("poor")))
    rated = saved(with_measures(statistics.where(~fails_outright()).join(ratings, "doc_id")).select(
        "poor", *MEASURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prunes")), "rated-statistics")
    levels = _levels(rated)
    bins = F.array(*(_thresholds_below(name, values) for name, values in levels.items()))
    left = saved(rated.withColumn("bins", bins), "rated-bins")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule = _grow(left.where("not prunes"), levels)
        if not rule:
            break
        rule, poor, good = _prune(left.where("prunes"), rule)
        if poor < LEAST_COVERED or poor < LEAST_PRECISION * (poor + good):
            break
        rules.append(rule)
        left = left.where(f"not ({rule_text(rule)})")
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first of ``rules`` that a text meets, as text; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(F.expr(rule_text(rule)), rule_text(rule)).otherwise(found)
    return found


def fails_outright() -> Column:
    """Whether a text is too short or repeats itself too much to need any other rule."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Say of every text whether it is kept.

    A text fails outright if it has fewer than :data:`LEAST_WORDS` words or if more than
    :data:`MOST_REPEATED_PERCENT` percent of them are repeated (base_failed).  Any
    other text is kept unless it meets one of ``rules``; ``rule`` names the first one.
    """
    judged = with_measures(statistics).withColumns({"base_failed": fails_outright(), "rule": first_rule(rules)})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.isnull("rule")).alias("kept"), "rule")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from the ``labels`` table."""
    statistics = saved(text_statistics(read_documents(spark, data_dir)), "text-statistics")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_rules(statistics, learn_rules(statistics, labels.select(
        "doc_id", (F.col("quality") == 0).alias("poor"))))
