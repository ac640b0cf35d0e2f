"""Which web addresses to fetch or leave out, by rules and, where none fits, by boosted trees.

Rules name a host and the beginning of a path.  The trees know only an address's form: its
length, depth, share of digits, entropy and parameters, and how often addresses with the
same ending of the host were blocked.  They learn from labelled addresses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize

# Different labelled addresses that the trees learn from, give or take chance.
SAMPLE = 50_000
TREES = 20
DEPTH = 4
# A host's ending counts once so many sampled addresses have it, so there are at most SAMPLE / MIN_ADDRESSES of each length.
MIN_ADDRESSES = 20
# Labels of a host that make up its endings.
ENDINGS = (1, 2)

_HASHES = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """Verdict on a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


# The site policy of the crawl.
SITE_RULES = [
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``, or NULL.

    Of two equally long ones that with the longer host comes first.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Bits per character by the frequencies of the text's characters."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    characters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.aggregate(characters, F.lit(0.0), lambda bits, c: bits - share(c) * F.log2(share(c)))


def _ending(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe an address's form; all are 0 for a NULL or empty one."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_labels": _occurrences(host, "."),
        "host_hyphens": _occurrences(host, "-"),
        "path_depth": _occurrences(path, "/"),
        "digit_ratio": _occurrences(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": _entropy(host),
        "path_entropy": _entropy(path),
        "parameters": _occurrences(url, "="),
    }


class UrlModel(NamedTuple):
    """Trees and the endings' statistics; without trees all addresses get the same verdict."""

    trees: GBTClassificationModel | None
    endings: DataFrame | None
    blocked: bool = False


def _with_features(urls: DataFrame, endings: DataFrame) -> DataFrame:
    """Adds a vector ``features`` to rows with ``url``; the rate of an unknown ending is -1."""
    described = urls.select("*", *[c.cast("double").alias(n) for n, c in lexical_features(F.col("url")).items()])
    names = list(lexical_features(F.col("url")))
    for labels in ENDINGS:
        found = endings.filter(F.col("labels") == labels).select("ending", F.col("rate").alias(f"rate_{labels}"))
        described = described.withColumn("ending", _ending(url_host(F.col("url")), labels))
        # Bounded by the sample's size, see MIN_ADDRESSES.
        described = described.join(F.broadcast(found), "ending", "left").drop("ending")
        names.append(f"rate_{labels}")
    return VectorAssembler(inputCols=names, outputCol="features").transform(described.fillna(-1.0, names[-len(ENDINGS) :]))


def learn(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel:
    """Fits trees on labelled addresses: ``url`` and ``blocked`` (boolean; other rows are left out).

    Each different address counts once, and about ``sample`` of them, chosen by hash, are
    used: half for the statistics of host endings, the other half for the trees.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
    n = labelled.agg(F.approx_count_distinct("url")).first()[0]
    place = F.pmod(F.xxhash64("url"), F.lit(_HASHES))
    chosen = labelled.filter(place < min(_HASHES, _HASHES * sample // max(n, 1)))
    chosen = chosen.groupBy("url").agg(F.max("blocked").cast("double").alias("label"))
    chosen = materialize(spark, chosen, "labelled-urls")
    rate, kinds = chosen.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return UrlModel(None, None, bool(rate))
    half = F.xxhash64("url", F.lit("half")) % 2 == 0
    ends = F.explode(F.array(*[
        F.struct(F.lit(k).alias("labels"), _ending(url_host(F.col("url")), k).alias("ending")) for k in ENDINGS
    ]))
    endings = chosen.filter(half).select("label", ends.alias("end")).groupBy("end.labels", "end.ending")
    endings = endings.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).filter(F.col("n") >= MIN_ADDRESSES)
    endings = materialize(spark, endings, "url-endings")
    taught = _with_features(chosen.filter(~half), endings).select("features", "label")
    if taught.agg(F.count_distinct("label")).first()[0] < 2:
        return UrlModel(None, None, rate >= 0.5)
    return UrlModel(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(taught), endings)


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with ``url``.

    A fitting rule decides, else the model.  A NULL address, or one without ``://``, has an
    empty host and path, which no rule fits.  Columns of these names are replaced.
    """
    url = F.col("url")
    rows = pages.drop("host", "path", "rule", "verdict").select(F.struct("*").alias("page"), "url")
    if model.trees is None:
        judged = rows.withColumn("prediction", F.lit(float(model.blocked)))
    else:
        judged = model.trees.transform(_with_features(rows, model.endings))
    decided = judged.select("page", "prediction", url_host(url).alias("host"), url_path(url).alias("path"))
    decided = decided.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return decided.select(
        "page.*", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", learned).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page, by the site policy and by what it teaches about other addresses.

    The addresses that the policy decides are the labelled ones.
    """
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    url = F.col("url")
    verdict = fitting_rule(url_host(url), url_path(url), SITE_RULES)["verdict"]
    model = learn(pages.select("url", (verdict == "block").alias("blocked")))
    return judge_urls(pages, SITE_RULES, model).select("page_id", "host", "path", "rule", "verdict")
