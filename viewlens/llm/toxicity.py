"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents.  Both hold the usual words of
ordinary text; one also holds the words that set the toxic documents of each language apart,
in all their forms.  A short window of words that compresses better with that one resembles
toxic text, and the best windows of a document, through thresholds calibrated on other
labelled documents, give its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.samples import held_out, learning_sample
from viewlens.sources.log import table_path

WINDOW_WORDS = 6
# A text's gain is that of so many windows, each less the bytes that differ by chance.
BEST_WINDOWS = 4
CHANCE_BYTES = 2
# Sampled ordinary texts that a word of the common dictionary occurs in at least.
USUAL_TEXTS = 5
LEVEL = 3
# Labelled documents of either kind that the model is fitted on.
SAMPLE = 2000

# A stem sets a language's toxic documents apart if so many of them have it, if it has so many
# times as many different contexts per document as in ordinary ones, and if that is no chance.
MIN_TEXTS = 3
TIMES_AS_MANY = 5
ERROR = 0.05
# Shorter beginnings are no stems, but shorter words are.
STEM_BYTES = 4


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _stems(texts: list[list[bytes]], wanted: Counter | None = None) -> tuple[Counter, Counter]:
    """How many different neighbourhoods the words with each beginning have, and in how many texts.

    Copies of a text add nothing.
    """
    seen: set[tuple[bytes, bytes, bytes]] = set()
    contexts, holders = Counter(), Counter()
    for w in texts:
        new = {(a, b.strip(b".,;:!?\"'()"), c) for a, b, c in zip([b"", *w], w, [*w[1:], b""])} - seen
        seen |= new
        stems = (word[:n] for _, word, _ in new if len(word) > 2 for n in range(min(STEM_BYTES, len(word)), len(word) + 1))
        found = Counter(stem for stem in stems if wanted is None or stem in wanted)
        contexts.update(found)
        holders.update(found.keys())
    return contexts, holders


def _surprise(k: int, n: int, p: float) -> float:
    """Bound on how unlikely k or more of n are by chance p each: the probability is at most exp(-surprise)."""
    return k * log(k / (n * p)) + ((n - k) * log((n - k) / (n * (1 - p))) if k < n else 0.0)


def _marks(ordinary: list[list[bytes]], toxic: list[list[bytes]]) -> list[bytes]:
    """Stems that set toxic texts of one language apart."""
    if not ordinary or not toxic:
        return []
    contexts, holders = _stems(toxic)
    tried = len(contexts)
    contexts = Counter({stem: n for stem, n in contexts.items() if holders[stem] >= MIN_TEXTS})
    usual, _ = _stems(ordinary, contexts)
    share = len(toxic) / (len(toxic) + len(ordinary))
    telling = {
        stem: n
        for stem, n in contexts.items()
        if n / len(toxic) > TIMES_AS_MANY * usual[stem] / len(ordinary)
        and _surprise(n, n + usual[stem], share) > log(tried / ERROR)
    }
    longer: Counter = Counter()
    for stem, n in telling.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    marks: list[bytes] = []
    for stem in sorted(telling, key=lambda s: (len(s), s)):
        # A stem ends where words go on in different ways, and stands for all of them.
        ends = len(stem) < STEM_BYTES or 2 * longer[stem] <= telling[stem]
        if ends and not any(len(m) >= STEM_BYTES and stem.startswith(m) for m in marks):
            marks.append(stem)
    return marks


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the two dictionaries, and the score for each number of bytes gained."""

    toxic: bytes
    ordinary: bytes
    scores: tuple[float, ...] = (0.0,)

    def gains(self, texts: Iterator[str | None]) -> Iterator[int]:
        """Bytes that the toxic dictionary saves over the ordinary one in each text's best windows."""
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        sizes = []
        for content in (self.ordinary, self.toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=options)
            sizes.append(zstandard.ZstdCompressor(dict_data=held, compression_params=options).compress)
        ordinary, toxic = sizes
        for text in texts:
            words = _words(text)
            windows = (b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))
            saved = (len(ordinary(w)) - len(toxic(w)) - CHANCE_BYTES for w in windows)
            yield sum(sorted((n for n in saved if n > 0), reverse=True)[:BEST_WINDOWS])

    def score(self, gain: int) -> float:
        return self.scores[min(max(gain, 0), len(self.scores) - 1)]


def fit(texts: list[str], toxic: list[int], share: float, languages: list[str | None] | None = None) -> ToxicityModel:
    """Fits dictionaries on two thirds of the texts and the scores on the rest.

    ``languages`` are those of the texts, by default one; each has its toxic texts compared with
    its own ordinary ones, so that a large language does not hide the words of a small one.
    ``share`` is the share of toxic documents among all labelled ones.  Without documents of
    both kinds, or words that tell them apart, every score is ``share`` or below one half.
    """
    flat = (min(share, 0.49),)
    rest = [i for i in range(len(texts)) if i % 3]
    kinds = [[_words(texts[i]) for i in rest if toxic[i] == kind] for kind in (0, 1)]
    if not all(kinds):
        return ToxicityModel(b" ", b" ", flat)
    groups: dict[str | None, tuple[list, list]] = {}
    for i in rest:
        groups.setdefault(languages[i] if languages else None, ([], []))[toxic[i]].append(_words(texts[i]))
    marks = tuple(sorted({mark for group in groups.values() for mark in _marks(*group)}))
    # Frequent words come last, where references to them are shortest.
    forms = Counter(word for words in kinds[1] for word in words if word.startswith(marks)).most_common()
    told = b" " + b" ".join(word for word, _ in reversed(forms)) + b" "
    usual = Counter(word for words in kinds[0] for word in dict.fromkeys(words) if not word.startswith(marks)).most_common()
    common = b" ".join(word for word, n in reversed(usual) if n >= USUAL_TEXTS)
    # What precedes is as long in both dictionaries, so that they differ in the toxic words alone.
    model = ToxicityModel(common + told, common + b" " * len(told))
    tried = range(0, len(texts), 3)
    gains = np.maximum(0, np.fromiter(model.gains(texts[i] for i in tried), int, len(tried)))
    labels = np.array([toxic[i] for i in tried])
    if len(set(labels)) < 2:
        return ToxicityModel(b" ", b" ", flat)
    scores = []
    for gain in range(gains.max() + 1):
        near = [(np.sum((gains >= gain) & (labels == kind)) + 0.1) / (np.sum(labels == kind) + 0.2) for kind in (0, 1)]
        exact = [(np.sum((gains == gain) & (labels == kind)) + 0.1) / (np.sum(labels == kind) + 0.2) for kind in (0, 1)]
        odds = min(near[1] / near[0], exact[1] / exact[0]) * share / max(1 - share, 1e-9)
        scores.append(odds / (1 + odds))
    return ToxicityModel(model.toxic, model.ordinary, tuple(np.maximum.accumulate(scores).tolist()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from one half on) to ``documents``, judged by ``text`` alone.

    NULL and empty texts have the lowest score.  Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(g) for g in model.gains(texts)], dtype="float64")

    scored = documents.drop("score", "predicted").withColumn("score", scores("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the others."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).filter(F.col("toxic").isNotNull() & ~held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    sample = learning_sample(documents, "toxic", SAMPLE, "lang", labels=labels).collect()
    sample.sort(key=lambda r: (r["toxic"], r["doc_id"]))
    model = fit([r["text"] for r in sample], [r["toxic"] for r in sample], share, [r["lang"] for r in sample])
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
