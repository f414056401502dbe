"""Quality rules whose cutoffs come with a guarantee.

Rules compare a measure of a text with a cutoff.  Cutoffs are chosen on
labelled documents, apart for each stratum (the language), among those for which an exact
binomial test shows that at most a given share of good documents is rejected.
The tests' significance is divided by their number, and the share among the rules
that a stratum uses, so that all chosen cutoffs keep the promise together.  A stratum with too few labels to show it keeps all
its documents.

Everything runs in DataFrame expressions.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import read_text_table
from levelscope.session import checkpointed

#: ASCII white space, which separates words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Measures and the cutoffs tried for each; a text above the cutoff is rejected.
RULES = {
    "symbols_per_word": [0.1, 0.2, 0.3, 0.5, 0.8],
    "repeated_words": [0.1, 0.2, 0.3, 0.4],
    "duplicate_lines_per_word": [0.005, 0.01, 0.02, 0.05],
    "letters_per_word": [9.0, 10.0, 12.0, 15.0],
}
#: Strata that can have cutoffs, those with the most labels.
MAX_STRATA = 1_000
#: Share of a stratum's good documents that its rules together may reject at most.
MAX_FALSE_REJECTION = 0.01
#: Bad documents that must be caught for each good one lost.
GOOD_WORTH = 10
#: Probability that any cutoff breaks the promise.
RISK = 0.05


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(places: Column) -> Column:
    """Number of words in windows that begin at the sorted ``places``."""
    end = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("n"), at.alias("last")))
    return end["n"]


def _repeated_places(windows: Column) -> Column:
    """Sorted places of the windows that occur more than once."""
    pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        return F.filter(p, lambda x, k: F.get(p, k - 1)["w"].eqNullSafe(x["w"])
                        | F.get(p, k + 1)["w"].eqNullSafe(x["w"]))
    return _let(pairs, lambda p: F.sort_array(F.transform(repeated(p), lambda x: x["i"])))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in
    three-word windows that the text has twice or more).  A null text has none
    of any.  Other columns keep their values; those of these names are replaced.
    """
    keep = [c for c in docs.columns if c != text_column and c not in BASE_COLUMNS]
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def windows(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.concat_ws(
            " ", w, *[F.get(words, i + k) for k in range(1, WINDOW_WORDS)]))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")))
            .cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
            .alias("n_dup_lines"),
            _let(windows(words), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                 .otherwise(_covered(_repeated_places(w)))).cast("long").alias("n_repeat_words"))

    words = F.array_remove(F.split(text, SPACES), "")
    return docs.select(*keep, _let(words, counts).alias("_counts")).select(*keep, "_counts.*")


def measures() -> dict[str, Column]:
    """The rules' measures, from the columns of ``text_statistics``."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_words": F.col("n_repeat_words") / words,
            "duplicate_lines_per_word": F.col("n_dup_lines") / words,
            "letters_per_word": F.col("word_chars") / words}


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted to where it is exact to 12 digits."""
    x = n + 10.0
    series = ((x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3)
              + 1 / (1260 * x ** 5))
    return series - functools.reduce(operator.add, [F.log(n + float(k)) for k in range(1, 10)])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k < n p; 1 for larger k.

    Terms are added from k downwards; those left out lie over 40 standard
    deviations away.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(0.0).alias("sum"), first.alias("term")),
        lambda acc, i: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term")))
    return F.when(k < n * p, total["sum"]).otherwise(1.0)


def certified_cutoffs(labelled: DataFrame, stratum: str, rules: dict[str, list[float]] | None = None,
                      max_false_rejection: float = MAX_FALSE_REJECTION,
                      risk: float = RISK) -> DataFrame:
    """(stratum, a cutoff for each rule as max_<rule>), null where a rule is off.

    ``labelled`` has the measures and a boolean ``good``.  A stratum that uses n
    rules has cutoffs that are each certified to reject at most an n-th of
    ``max_false_rejection``.  The number of rules and their cutoffs are those
    that reject the most bad documents, a good one counting as ``GOOD_WORTH`` bad
    ones.  The number of tests is rules times cutoffs times strata: for one
    cutoff, the shares that are tried are levels of a single confidence bound.
    """
    rules = rules or RULES
    tried = [(rule, cutoff) for rule, cutoffs in rules.items() for cutoff in cutoffs]
    counts = checkpointed(labelled.groupBy(stratum).agg(F.count_if("good").alias("_n"), *[
        F.count_if((F.col(rule) > cutoff) & (F.col("good") == side)).alias(f"_{name}_{i}")
        for i, (rule, cutoff) in enumerate(tried) for name, side in (("good", True), ("bad", False))]))
    tests = max(1, counts.count()) * len(tried)

    most = counts.orderBy(F.desc("_n"), stratum).limit(MAX_STRATA)
    options = most.select(stratum, "_n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"_good_{i}").alias("good"),
                 (F.col(f"_bad_{i}") - GOOD_WORTH * F.col(f"_good_{i}")).alias("gain"))
        for i, (rule, cutoff) in enumerate(tried)])).alias("o")).select(stratum, "_n", "o.*").where("gain > 0")
    # For each number of rules, the best certified cutoff of a rule, then the best rules.
    certified = functools.reduce(DataFrame.union, [
        options.where(binomial_tail(F.col("good"), F.col("_n"), max_false_rejection / n) <= risk / tests)
        .select(stratum, F.lit(n).alias("n"), "rule", "gain", "cutoff") for n in range(1, len(rules) + 1)])
    best = certified.groupBy(stratum, "n", "rule").agg(F.max(F.struct("gain", "cutoff")).alias("b")).groupBy(
        stratum, "n").agg(F.sort_array(F.collect_list(F.struct("b.gain", "b.cutoff", "rule")), asc=False).alias("all"))
    chosen = best.select(stratum, F.slice("all", F.lit(1), F.col("n")).alias("rules")).select(
        stratum, F.struct(F.aggregate("rules", F.lit(0).cast("long"), lambda total, o: total + o["gain"])
                          .alias("gain"), "rules").alias("choice"))
    found = chosen.groupBy(F.col(stratum).alias("_stratum")).agg(F.max("choice")["rules"].alias("rules"))
    return most.select(stratum).join(found, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").select(
        stratum, *[F.get(F.filter("rules", lambda o: o["rule"] == rule), F.lit(0))["cutoff"]
                         .alias(f"max_{rule}") for rule in rules])


def learn_cutoffs(stats: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Certified cutoffs from ``text_statistics`` of labelled documents.

    ``labels`` has doc_id and quality, 1 for good documents; null labels are
    left out, and a document with several labels is good if all are.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"))
    passed = stats.where(~base_failed() & F.col(stratum).isNotNull()).withColumns(measures())
    return certified_cutoffs(passed.join(known, "doc_id"), stratum)


def with_verdict(stats: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``stats`` with base_failed and kept.

    A text fails the base rules with under 50 words or over half of them
    repeated.  Otherwise it is kept unless a cutoff rejects it.  Strata without
    cutoffs, and a null stratum, reject nothing beyond the base rules.
    """
    rejected = functools.reduce(operator.or_, [
        F.coalesce(measure > F.col(f"max_{rule}"), F.lit(False))
        for rule, measure in measures().items()])
    return stats.join(F.broadcast(cutoffs), stratum, "left").select(
        *stats.columns, base_failed().alias("base_failed"),
        (~base_failed() & ~rejected).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` (doc_id, text, stratum and others) that are kept.

    Texts are measured once; what is rejected is found again by its id, its
    stratum and a hash of its text, so that repeated and null ids are told apart.
    """
    key = docs.select("doc_id", stratum, "text", F.xxhash64("text").alias("text_hash"))
    stats = checkpointed(text_statistics(key))
    rejected = with_verdict(stats, learn_cutoffs(stats, labels, stratum), stratum).where(
        "not kept").select(F.col("doc_id").alias("_id"), F.col(stratum).alias("_stratum"),
                           F.col("text_hash").alias("_hash"))
    return docs.join(rejected, (F.xxhash64("text") == F.col("_hash"))
                     & F.col("doc_id").eqNullSafe(F.col("_id"))
                     & F.col(stratum).eqNullSafe(F.col("_stratum")), "left_anti")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts that decide it."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    stats = checkpointed(text_statistics(docs))
    cutoffs = learn_cutoffs(stats, read_text_table(spark, tables_dir, "labels"))
    return with_verdict(stats, cutoffs).drop("lang")
