"""Quality rules whose cutoffs come with a bound on false rejections.

Each rule scores a document: the share of symbols, of repeated words, of
repeated lines, of exclamation marks, and the greatest of these. Labelled good documents tell, for every
language, rule and cutoff, how many would be lost. A cutoff is certified when
so few losses would be unlikely, by the exact binomial distribution, if the
true share of lost good documents were ``LOSS`` or more. All tests together
err with probability ``RISK`` at most (Bonferroni). Each language gets one
rule, the certified one that best tells labelled junk from good documents, so
its losses are the language's; without a certified rule none is applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exchange import store

LOSS = 0.01
RISK = 0.05
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)
SHARES = ("symbols", "repeated_words", "repeated_lines", "exclamations")
RULES = (*SHARES, "greatest_share")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_word_count(own: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more.

    Sorting the windows' hashes, each with its position, brings equal windows
    together, so no pair of windows is compared twice.
    """
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)).alias("code"), i.alias("at"))

    def repeated(codes: Column) -> Column:
        same = lambda x, k: F.get(codes, k).code == x.code
        return F.filter(codes, lambda x, k: ((k > 0) & same(x, k - 1)) | same(x, k + 1))

    places = F.sort_array(F.transform(
        let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(own) - 3), window)), repeated), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(places, start, lambda s, p: F.struct(
        (p + 3).alias("end"), (s.n + p + 3 - F.greatest(s.end, p)).alias("n")), lambda s: s.n)
    return F.when(F.size(own) >= 4, covered).otherwise(F.lit(0).cast("long"))


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, counts of the text, and a score for each of ``RULES``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    figures = let(words(F.col("text")), lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"), F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
        repeated_word_count(own).alias("n_repeat_words")))
    line_figures = let(lines, lambda own: F.struct(
        F.size(own).alias("lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))
    without = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    shouts = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    flat = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), figures.alias("f"), line_figures.alias("l"),
                       without.cast("long").alias("n_symbols"), shouts.alias("shouts"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return (flat.select("doc_id", "lang", "f.*", "l.*", "n_symbols", "shouts")
            .select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    share("n_symbols", "word_chars").alias("symbols"),
                    share("n_repeat_words", "n_words").alias("repeated_words"),
                    share("n_dup_lines", "lines").alias("repeated_lines"),
                    share("shouts", "word_chars").alias("exclamations"))
            .withColumn("greatest_share", F.greatest(*SHARES)))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` draws of probability ``p``."""
    odds = p / (1 - p)
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        log = s.log + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (s.sum + F.exp(log)).alias("sum"))
    return F.when(k == 0, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda s: s.sum))


def certified_cutoffs(figures: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, rule, cutoff``: the rule that is applied to each language, if any may be."""
    scored = (figures.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
              .select("lang", "quality", F.explode(F.array(*[
                  F.struct(F.lit(r).alias("rule"), F.col(r).alias("score")) for r in RULES])).alias("s")))
    over = [F.count_if((F.col("s.score") > c) & (F.col("quality") == q)) for c in CUTOFFS for q in (0, 1)]
    counted = (scored.groupBy("lang", "s.rule").agg(F.count_if(F.col("quality") == 1).alias("good"), F.array(*over).alias("over"))
               .select("lang", "rule", "good", F.explode(F.array(*[F.struct(
                   F.lit(c).alias("cutoff"), F.col("over")[2 * i].alias("junk_out"), F.col("over")[2 * i + 1].alias("good_out"))
                   for i, c in enumerate(CUTOFFS)])).alias("c")).select("lang", "rule", "good", "c.*"))
    tests = counted.agg(F.count("*").alias("tests"))
    chance = F.when(F.col("good_out") < F.col("good") * LOSS, binomial_at_most(F.col("good_out"), F.col("good"), LOSS))
    return (counted.withColumn("chance", chance).join(F.broadcast(tests)).where(F.col("chance") <= RISK / F.col("tests"))
            .where("junk_out > good_out").groupBy("lang")
            .agg(F.max_by(F.struct("rule", "cutoff"), F.struct(F.col("junk_out") - F.col("good_out"), "rule", "cutoff")).alias("best"))
            .select("lang", "best.*"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated windows; they aren't kept. Others are kept unless
    the certified rule of their language fires. A null text has no words. Labels
    are ``doc_id`` and ``quality`` (1 good, 0 junk); without enough of them no
    rule is certified. Other columns aren't read.
    """
    figures = store(text_figures(docs), "text_figures")
    cutoffs = certified_cutoffs(figures, labels).groupBy("lang").agg(*[
        F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"most_{r}") for r in RULES])
    fires = F.greatest(*[F.coalesce(F.col(r) > F.col(f"most_{r}"), F.lit(False)) for r in RULES])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return figures.join(cutoffs, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~fires).alias("kept"))


def judge_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for the whole document table."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
