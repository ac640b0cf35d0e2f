"""Removal of passages that already occur earlier in the corpus.

A window of ``WINDOW_WORDS`` words is a repeat if the same words also start
earlier, in a document with a smaller id or further up in the same one.  Every
word that a repeated window covers is removed.

Looking at every window of every document would move several times the corpus.
Instead short anchors are hashed, only at positions of a difference cover: of any
two equal windows, some pair of anchors at the same offset lies on cover positions
in both.  Windows without an anchor that occurs twice are thus unique, and only the
others are extended to full windows and compared.

Documents travel as compressed blocks, and a block sends each hash once, so a
passage found in very many documents costs one entry per block, not one per document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize

WINDOW_WORDS = 20
# Every difference modulo 13 is a difference of two of these positions.
PERIOD = 13
COVER = (0, 1, 3, 9)

# Bytes of documents in a block, and words of the corpus per range of hashes that one task compares.
BLOCK_BYTES = 2 << 20
WORDS_PER_RANGE = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_NO_ID = np.iinfo(np.int64).max


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses documents into blocks of about BLOCK_BYTES."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK_BYTES // max(batch.nbytes, BLOCK_BYTES))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            words = sum(len(t.encode().split()) for t in part.column("text").to_pylist() if t)
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "words": [words], "documents": [sink.getvalue().to_pybytes()]},
                pa.schema([("block", pa.int64()), ("words", pa.int64()), ("documents", pa.binary())]),
            )
            block += 1


class _Block:
    """Word hashes of a block's documents, laid end to end."""

    def __init__(self, payload: bytes):
        self.batch = pa.ipc.open_stream(payload).read_next_batch()
        hashes, sizes = [], []
        for text in self.batch.column("text").to_pylist():
            words = text.encode().split() if text else []
            hashes.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
            sizes.append(len(words))
        self.sizes = np.array(sizes, np.int64)
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        # A block has far fewer words than 32-bit numbers can count.
        self.document = np.repeat(np.arange(len(sizes), dtype=np.int32), self.sizes)
        self.position = np.arange(len(self.hashes), dtype=np.int32) - self.starts.astype(np.int32)[self.document]
        self.left = self.sizes.astype(np.int32)[self.document] - self.position
        ids = pc.fill_null(self.batch.column("doc_id").cast(pa.int64()), _NO_ID)
        self.ids = ids.to_numpy(zero_copy_only=False)

    def hash_at(self, at: np.ndarray, words: int) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k in range(words):
            out = out * _MULTIPLIER + self.hashes[at + k]
        return out ^ (out >> np.uint64(32))

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        size = window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.position % PERIOD, COVER) & (self.left >= size))
        return at, self.hash_at(at, size)

    def windows(self, window: int, repeated_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows with a repeated anchor, in order of document id and start."""
        near = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(repeated_anchors - PERIOD + 1, self.starts[self.document[repeated_anchors]]), 1)
        np.add.at(near, repeated_anchors + 1, -1)
        at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (self.left >= window))
        at = at[np.argsort(self.ids[self.document[at]], kind="stable")]
        return at, self.hash_at(at, window)


def _ranges(keys: np.ndarray, ranges: int) -> list[slice]:
    """Where the sorted keys fall into equal ranges of the hash values."""
    cuts = [0, *np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)), len(keys)]
    return [slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:])]


def _bytes_by_place(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second and so on: like bytes lie together and compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes_by_place(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _answers(answers: list | None, keys: np.ndarray, ranges: int, kind: int) -> np.ndarray:
    """One flag per sorted key, from the answers of the tasks that compared each range."""
    flags = np.zeros(len(keys), bool)
    places = _ranges(keys, ranges)
    for a in answers or ():
        if a["kind"] == kind:
            place = places[a["range"]]
            flags[place] = np.unpackbits(np.frombuffer(a["flags"], np.uint8))[: place.stop - place.start]
    return flags


ANCHOR, WINDOW = 0, 1
_SENT = "block bigint, range int, keys binary, ids binary"


def _send(block: int, keys: np.ndarray, ids: np.ndarray | None, ranges: int) -> pa.RecordBatch:
    places = [(r, p) for r, p in enumerate(_ranges(keys, ranges)) if p.stop > p.start]
    return pa.RecordBatch.from_pydict(
        {
            "block": [block] * len(places),
            "range": [r for r, _ in places],
            "keys": [_bytes_by_place(keys[p]) for _, p in places],
            "ids": [b"" if ids is None else _bytes_by_place(ids[p]) for _, p in places],
        },
        pa.schema([("block", pa.int64()), ("range", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary())]),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after the other; memory is given back after each, as workers live on for other tasks."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            pa.default_memory_pool().release_unused()


def _repeated_anchors(block: _Block, answers: list | None, window: int, ranges: int) -> np.ndarray:
    at, hashes = block.anchors(window)
    keys, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return at[((count > 1) | _answers(answers, keys, ranges, ANCHOR))[place]]


def _compare(kind: int):
    """Flags the keys of one range that other blocks have too, or for windows, have earlier."""

    def flags(sent: pd.DataFrame) -> pd.DataFrame:
        sent = sent.sort_values("block")
        keys = [_from_bytes_by_place(k, np.uint64) for k in sent["keys"]]
        sizes = [len(k) for k in keys]
        every = np.concatenate(keys)
        if kind == ANCHOR:
            order = np.argsort(every, kind="stable")
        else:
            order = np.lexsort((np.concatenate([_from_bytes_by_place(i, np.int64) for i in sent["ids"]]), every))
        same = every[order][1:] == every[order][:-1]
        flagged = np.zeros(len(every), bool)
        flagged[order[1:][same]] = True
        if kind == ANCHOR:
            flagged[order[:-1][same]] = True
        parts = np.split(flagged, np.cumsum(sizes)[:-1])
        return pd.DataFrame(
            {"block": sent["block"], "kind": kind, "range": sent["range"], "flags": [np.packbits(p).tobytes() for p in parts]}
        )

    return flags


_ANSWERED = "block bigint, kind int, range int, flags binary"


def _with_answers(blocks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Blocks with what was found out about their hashes; a block has at most a few bits per word of these."""
    every = answers[0]
    for more in answers[1:]:
        every = every.unionByName(more)
    found = every.groupBy("block").agg(F.collect_list(F.struct("kind", "range", "flags")).alias("answers"))
    return blocks.select("block", "documents").join(found, "block", "left")


def _without(text: str, keep: np.ndarray) -> str:
    """The text without the words that are not kept and the white space after them."""
    data = text.encode()
    first = _WORD.search(data)
    words = _WORD.findall(data)
    return (data[: first.start()] + b"".join(w for w, k in zip(words, keep) if k)).decode()


def remove_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Removes every word that lies in a window of words found earlier in the corpus.

    ``documents`` has ``doc_id`` and ``text``.  Returns its columns, with ``text``
    less the removed words and otherwise unchanged, white space included, and
    ``n_words`` and ``n_removed``; columns of those names are replaced.  Windows
    are judged on the input.  Documents without an id count as the last; of rows
    that repeat an id, any one may count as the first.  NULL texts stay NULL, and
    documents shorter than a window are left as they are.
    """
    if window_words < PERIOD:
        raise ValueError(f"windows need at least {PERIOD} words")
    spark = documents.sparkSession
    documents = documents.drop("n_words", "n_removed")
    blocks = documents.mapInArrow(_to_blocks, "block bigint, words bigint, documents binary")
    blocks = materialize(spark, blocks, "document-blocks")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    ranges = 1 + words // WORDS_PER_RANGE

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, hashes = _Block(row["documents"]).anchors(window_words)
            yield _send(row["block"], np.unique(hashes), None, ranges)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row["documents"])
            at, hashes = block.windows(window_words, _repeated_anchors(block, row["answers"], window_words, ranges))
            keys, first = np.unique(hashes, return_index=True)
            yield _send(row["block"], keys, block.ids[block.document[at[first]]], ranges)

    schema = pa.schema([*to_arrow_schema(documents.schema), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row["documents"])
            at, hashes = block.windows(window_words, _repeated_anchors(block, row["answers"], window_words, ranges))
            keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            repeated = np.ones(len(at), bool)
            repeated[first] = False
            repeated |= _answers(row["answers"], keys, ranges, WINDOW)[place]
            cover = np.zeros(len(block.hashes) + 1, np.int64)
            np.add.at(cover, at[repeated], 1)
            np.add.at(cover, at[repeated] + window_words, -1)
            keep = np.cumsum(cover[:-1]) == 0
            removed = np.bincount(block.document[~keep], minlength=len(block.sizes))
            texts = block.batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                texts[i] = _without(texts[i], keep[block.starts[i] : block.starts[i] + block.sizes[i]])
            columns = dict(zip(block.batch.schema.names, block.batch.columns))
            columns |= {"text": pa.array(texts, pa.string()), "n_words": block.sizes, "n_removed": removed}
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name]).cast(f.type) for f in schema], schema=schema)

    sent = blocks.select("block", "documents").mapInArrow(anchors, _SENT)
    shared = materialize(spark, sent.groupBy("range").applyInPandas(_compare(ANCHOR), _ANSWERED), "shared-anchors")
    sent = _with_answers(blocks, shared).mapInArrow(windows, _SENT)
    earlier = materialize(spark, sent.groupBy("range").applyInPandas(_compare(WINDOW), _ANSWERED), "earlier-windows")
    result = T.StructType([*documents.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return _with_answers(blocks, shared, earlier).mapInArrow(clean, result)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are gone.

    Returns doc_id, ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256 of the kept
    words joined by single spaces.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
