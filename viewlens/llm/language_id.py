"""Language identification by nearest centroid.

A text is a TF-IDF vector of its letter trigrams.  Each language has several
centroids, clustered from sampled documents, and the one with the largest cosine
wins.  Texts farther from it than nearly all sampled ones of that language are
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.samples import held_out, learning_sample
from viewlens.sources.log import table_path

UNKNOWN = "und"
DIMENSIONS = 4096
CLUSTERS = 3
# Equal texts lie equally near to several centroids and might change between them for ever.
ROUNDS = 100
# Documents per language that the centroids are fitted on.
SAMPLE = 200
# Share of a language's sampled documents that may lie beyond its rejection distance.
REJECTED_SHARE = 0.01

_SPACE = 32
# Letters by code, others as a space; codes beyond the table hold letters of rare scripts.
_LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else _SPACE for c in range(1 << 16)], np.uint32)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of a text's letter trigrams in lower case, or None if it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(codes < 1 << 16, _LETTERS[codes & 0xFFFF], codes)
    if len(rare := codes[codes >= 1 << 16]):
        signs = np.array([c for c in np.unique(rare) if not chr(c).isalpha()], np.uint32)
        letters[np.isin(letters, signs)] = _SPACE
    spaced = np.concatenate([[_SPACE], letters, [_SPACE]]).astype(np.uint32)
    spaced = spaced[np.concatenate([[True], (spaced[1:] != _SPACE) | (spaced[:-1] != _SPACE)])]
    if len(spaced) < 3:
        return None
    mixed = (spaced[:-2] * np.uint32(0x9E3779B1) + spaced[1:-1]) * np.uint32(0x85EBCA77) + spaced[2:]
    return np.bincount((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(20), minlength=DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and each language's rejection cosine."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: dict[str, float]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too small to be trusted."""
        counts = trigram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ _unit(np.log1p(counts) * self.idf)
        best = int(np.argmax(cosines))
        language, cosine = self.languages[best], float(min(1.0, max(0.0, cosines[best])))
        return language, cosine, cosine < self.least[language]


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from far-apart starting points, until no vector changes its cluster or ROUNDS are over."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids, before = vectors[chosen], None
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        if before is not None and (nearest == before).all():
            break
        before = nearest
        centroids = _unit(np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)]))
    return centroids


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fits the model on labelled texts; those without a letter are skipped."""
    known = [(c, lang) for c, lang in ((trigram_counts(t), lang) for t, lang in zip(texts, languages)) if c is not None]
    if not known:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [], {})
    counts, labels = np.stack([c for c, _ in known]), np.array([lang for _, lang in known])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    vectors = _unit(np.log1p(counts) * idf)
    centroids, names, least = [], [], {}
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        found = _cluster(own, CLUSTERS)
        centroids.append(found)
        names += [str(lang)] * len(found)
        least[str(lang)] = float(np.quantile((own @ found.T).max(axis=1), REJECTED_SHARE))
    return LanguageModel(idf, np.concatenate(centroids), names, least)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to ``documents``, judged by ``text`` alone.

    A NULL text or one without a letter is ``und`` with score 0.  Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    kept = documents.drop("lang_pred", "score", "rejected")
    found = kept.select(F.struct("*").alias("document"), predict("text").alias("found"))
    return found.select("document.*", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the others' ``lang``."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    sample = learning_sample(documents, "lang", SAMPLE).collect()
    model = fit([r["text"] for r in sample], [r["lang"] for r in sample])
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
