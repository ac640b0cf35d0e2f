"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents with too much of something.  How much is too much is set per
language: a third of the labelled documents proposes a cutoff for each rule, and the rest
certify them.  Rules are added one by one, those that lost the fewest good documents first,
as long as an exact binomial test shows that all rules so far together reject at most
MAX_FALSE_REJECTION of the good documents.  Stopping at the first failure keeps the error of
the whole sequence at that of one test; the languages share the allowed error equally
(Bonferroni).  Languages with too few labels to certify anything are tested together, as if
they were one, and so are judged by common cutoffs.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.keys import document_key, keep_keyed
from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize

MAX_FALSE_REJECTION = 0.01
ERROR = 0.05

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each rule's measure, as one count over another, and its cutoffs from mild to strict.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.1]),
    "duplicate_line_share": ("n_dup_lines", "n_lines", [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1]),
    "repeated_word_share": ("n_repeat_words", "n_words", [0.18, 0.15, 0.12, 0.1, 0.08, 0.05]),
    "word_length": ("word_chars", "n_words", [30.0, 20.0, 16.0, 14.0, 12.0, 10.0]),
}

_SPACE = r"[\x20\x09-\x0D]+"


def _repeat_words() -> list[tuple[str, Column]]:
    """Steps that count the words lying in five-word windows that occur twice or more, from the words' hashes.

    Windows are hashed by joining neighbouring hashes: two words, then four, then
    five.  The windows' hashes are sorted with their positions, so equal windows are
    neighbours; a text without equal windows needs no sorting.
    """
    size = F.size("hashes")

    def following(left: str, right: str, words: int) -> Column:
        return F.zip_with(left, F.slice(right, words + 1, size), lambda x, y: F.xxhash64(x, y))

    windows, ordered, starts = F.col("windows"), F.col("ordered"), F.col("starts")
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    twins = F.filter(
        F.arrays_zip(ordered.alias("a"), F.slice(ordered, 2, F.size(ordered)).alias("b")), lambda t: t["a"]["h"] == t["b"]["h"]
    )
    of_twins = F.concat(F.transform("twins", lambda t: t["a"]["i"]), F.transform("twins", lambda t: t["b"]["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct((s + 5).alias("end"), (a["n"] + s + 5 - F.greatest(a["end"], s)).alias("n")),
        lambda a: a["n"],
    )
    return [
        ("pairs", following("hashes", "hashes", 1)),
        ("fours", following("pairs", "pairs", 2)),
        ("windows", F.slice(following("fours", "hashes", 4), 1, F.greatest(size - 4, F.lit(0)))),
        ("ordered", F.when(repeats, placed)),
        ("twins", twins),
        ("starts", F.sort_array(F.array_distinct(of_twins))),
        ("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")),
    ]


def measure(documents: DataFrame) -> DataFrame:
    """Adds counts of words, symbols and repetitions of every text to ``documents``.

    Words end at ASCII white space.  ``word_chars`` are the code points in words,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a word,
    ``n_dup_lines`` those of them equal to an earlier line, and ``n_repeat_words`` the
    words in five-word windows found twice or more.  ``base_failed`` marks texts of
    fewer than ten words or with over a fifth of them repeated.  A NULL text has no
    words.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = documents.drop(*MEASURES).select(
        F.struct("*").alias("document"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
    )
    counts = counts.select(
        "document",
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    for name, step in _repeat_words():
        counts = counts.withColumn(name, step)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).select("document.*", *MEASURES)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]


def _at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most k successes in n trials, for k up to the mean; 1 beyond it."""
    odds = math.log(p / (1 - p))
    start = F.struct((n * math.log1p(-p)).alias("log"), F.exp(n * math.log1p(-p)).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        log = a["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))

    terms = F.filter(F.sequence(F.lit(0).cast("bigint"), k), lambda i: i > 0)
    return F.when(k > n * p, 1.0).otherwise(F.aggregate(terms, start, add, lambda a: a["sum"]))


def _own_languages(certifying: DataFrame, max_false_rejection: float, error: float) -> tuple[list[str | None], float]:
    """Languages with enough good documents to be tested alone, and the error allowed to each test.

    Only numbers of documents decide this, never what a rule would reject, so the tests stay valid.
    """

    def least(strata: int) -> float:
        return math.log(error / strata) / math.log1p(-max_false_rejection)

    # Each row stands for hundreds of labelled documents.
    sizes = certifying.filter("good").groupBy("lang").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least(2)).collect()
    sizes.sort(key=lambda r: (-r["n"], r["lang"] is None, r["lang"] or ""))
    own = max((k for k, r in enumerate(sizes, 1) if r["n"] >= least(k + 1)), default=0)
    return [r["lang"] for r in sizes[:own]], error / (own + 1)


def _proposed(labelled: DataFrame, max_false_rejection: float) -> DataFrame:
    """For each stratum its ``rules``: the number of a rule and its cutoff, in the order in which they are tested.

    A rule's cutoff is the one that best tells bad from good documents, the milder of equals;
    it must lose no more than the allowed share of good documents.
    """
    good, bad = F.count_if("good"), F.count_if(~F.col("good"))
    counts = [good.alias("n_good"), bad.alias("n_bad")]
    for name, (part, whole, cutoffs) in RULES.items():
        value = F.try_divide(part, whole)
        tests = [
            F.struct(
                F.lit(-i).alias("mildness"),
                F.lit(cut).alias("cutoff"),
                F.count_if(F.col("good") & (value > cut)).alias("lost"),
                F.count_if(~F.col("good") & (value > cut)).alias("caught"),
            )
            for i, cut in enumerate(cutoffs)
        ]
        counts.append(F.array(*tests).alias(name))

    def best(number: int, name: str) -> Column:
        lost = lambda t: F.coalesce(F.try_divide(t["lost"], "n_good"), F.lit(0.0))
        gains = F.transform(
            F.filter(name, lambda t: lost(t) <= max_false_rejection),
            lambda t: F.struct(
                (F.try_divide(t["caught"], F.col("n_bad")) - lost(t)).alias("gain"), t["mildness"], t["cutoff"], lost(t).alias("lost")
            ),
        )
        top = F.array_max(F.filter(gains, lambda t: t["gain"] > 0))
        return F.when(
            top.isNotNull(),
            F.struct(top["lost"].alias("lost"), (-top["gain"]).alias("loss"), F.lit(number).alias("rule"), top["cutoff"].alias("cutoff")),
        )

    strata = labelled.groupBy("of_lang", "pooled").agg(*counts)
    return strata.select(
        "of_lang", "pooled", F.sort_array(F.array_compact(F.array(*[best(i, name) for i, name in enumerate(RULES)]))).alias("rules")
    )


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR
) -> DataFrame:
    """The cutoffs of every rule, learned from labelled documents.

    ``measured`` has doc_id, ``lang`` and the measures, saved, as it is read more than once; ``labels`` has doc_id and
    ``quality`` (1: good).  With probability 1 - ``error``, all rules together reject at most
    ``max_false_rejection`` of each language's good documents that pass the base checks, or of
    those of all languages with few labels together.  Returns ``of_lang``, ``pooled`` and one
    column per rule, NULL where no cutoff is certified or useful.  The row with ``pooled`` is for
    all languages without a row of their own.  Documents labelled twice count once, as good if any
    label says so.
    """
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = measured.filter(~F.col("base_failed")).join(labels, "doc_id")
    proposing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    own, allowed = _own_languages(labelled.filter(~proposing), max_false_rejection, error)
    pooled = ~reduce(or_, [F.col("lang").eqNullSafe(F.lit(x)) for x in own], F.lit(False))
    labelled = labelled.withColumn("pooled", pooled).withColumn("of_lang", F.when(~pooled, F.col("lang")))

    # One row for each of the few strata.
    proposed = F.broadcast(_proposed(labelled.filter(proposing), max_false_rejection).alias("p"))
    same = F.col("l.of_lang").eqNullSafe(F.col("p.of_lang")) & (F.col("l.pooled") == F.col("p.pooled"))
    values = F.array(*[F.try_divide(part, whole) for part, whole, _ in RULES.values()])
    rejects = F.transform("rules", lambda r: F.coalesce(F.get(values, r["rule"]) > r["cutoff"], F.lit(False)))
    tested = labelled.filter(~proposing & F.col("good")).alias("l").join(proposed, same)
    tested = tested.select("p.of_lang", "p.pooled", "rules", F.array_position(rejects, True).alias("rejected_by"))
    # Good documents that the first rule, the first two and so on reject.
    lost = [F.count_if(F.col("rejected_by").between(1, k)) for k in range(1, len(RULES) + 1)]
    strata = tested.groupBy("of_lang", "pooled", "rules").agg(F.count(F.lit(1)).alias("good"), F.array(*lost).alias("lost"))
    passes = F.transform("lost", lambda k: _at_most(k, F.col("good"), max_false_rejection) <= allowed)
    certified = F.filter("rules", lambda r, i: F.forall(F.slice(passes, 1, i + 1), lambda p: p))
    strata = strata.select("of_lang", "pooled", certified.alias("certified"))

    def cutoff(number: int, name: str) -> Column:
        return F.get(F.filter("certified", lambda r: r["rule"] == number), F.lit(0))["cutoff"].alias(name)

    return strata.select("of_lang", "pooled", *[cutoff(i, name) for i, name in enumerate(RULES)])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``kept``: whether a measured document passes the base checks and the rules for its language."""
    own = cutoffs.filter(~F.col("pooled")).select("of_lang", F.struct(*RULES).alias("own"))
    common = cutoffs.agg(F.max(F.when(F.col("pooled"), F.struct(*RULES))).alias("common"))
    judged = measured.drop("kept").join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    judged = judged.crossJoin(F.broadcast(common))
    rejected = F.lit(False)
    for name, (part, whole, _) in RULES.items():
        cutoff = F.when(F.col("own").isNotNull(), F.col("own")[name]).otherwise(F.col("common")[name])
        rejected = rejected | F.coalesce(F.try_divide(part, whole) > cutoff, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("of_lang", "own", "common")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "lang", "text")
    measured = materialize(spark, measure(documents).drop("text"), "measured-documents")
    cutoffs = certified_cutoffs(measured, spark.read.parquet(table_path(tables_dir, "labels")))
    return judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


_DECIDING = ("doc_id", "lang", "text")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    marked = documents.select("doc_id", "lang", "text", document_key(*map(F.col, _DECIDING)).alias("key"))
    measured = materialize(documents.sparkSession, measure(marked).drop("text"), "measured-documents")
    kept = judge(measured, certified_cutoffs(measured, labels)).filter("kept")
    return keep_keyed(documents, kept, *_DECIDING)
