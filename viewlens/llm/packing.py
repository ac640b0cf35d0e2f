"""Packing of tokenized documents into training sequences of one length.

Documents are cut into full sequences first.  What is left of them is spread over
windows by multiway Karmarkar-Karp differencing: the two partial partitions with the
largest imbalance are merged, largest parts onto smallest, until one partition with
nearly equal windows remains.  While a window exceeds the capacity, their number rises.
The windows are then all a little short, and the spare ones are cut up to fill the others.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from itertools import count
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlens.sources.log import table_path

CAPACITY = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Windows that are balanced together.
WINDOWS = 32
# Words whose ids a worker remembers; it starts afresh when there are more.
REMEMBERED_WORDS = 1 << 19
# Documents whose words a task holds at once.
ENCODED_AT_ONCE = 256

# A stretch of a document's tokens: the document's number, its start there and its length.
Piece = tuple[int, int, int]


# Byte-level vocabularies write each byte as one sign: printable ones as they are, the others as those from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def _plain(word: bytes) -> bool:
    """Whether a word consists of lower-case letters in composed form."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, each distinct word being encoded once.

    For byte-level tokenizers that drop letter case and white space, never join words, and
    split letters from other characters.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._ids: dict[bytes, bytes] = {}

    def ids(self, texts: list[str | None]) -> list[bytes]:
        split = [self._words(t) if t else [] for t in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        known = self._ids
        self._learn({word for word in set().union(*split) if word not in known})
        return [b"".join(map(known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[bytes]:
        data = text.encode()
        # Special tokens count only as they are written.
        return (data if b"<|" in data else data.lower()).split()

    def _learn(self, words: set[bytes]) -> None:
        known, encode = self._ids, self._tokenizer.model.tokenize
        others, ended = [], []
        for word in words:
            if _plain(word):
                # Lower-case letters need none of the tokenizer's preparation.
                known[word] = array("I", [t.id for t in encode(word.decode("latin-1").translate(_BYTE_SIGNS))]).tobytes()
            elif word[-1:] in (b".", b",") and _plain(word[:-1]):
                ended.append(word)
            else:
                others.append(word)
        if ended:
            self._learn({word[:-1] for word in ended if word[:-1] not in known})
            others += [mark for mark in (b".", b",") if mark not in known]
        for word, e in zip(others, self._tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            known[word] = array("I", e.ids).tobytes()
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1:]]


def spread(pieces: list[Piece], windows: int) -> list[list[Piece]]:
    """Distributes pieces over windows of nearly equal length by multiway differencing."""
    order = count()
    # A partial partition: minus its imbalance, a tie-break, and its windows as (length, pieces), longest first.
    heap = [(-p[2], next(order), [(p[2], [p])] + [(0, [])] * (windows - 1)) for p in pieces]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(x[0] + y[0], x[1] + y[1] if x[1] and y[1] else x[1] or y[1]) for x, y in zip(a, reversed(b))]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    return [w for _, w in heap[0][2]] if heap else []


def balance(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Nearly equal windows within the capacity, longest first: as few as differencing can fit the pieces in."""
    total = sum(p[2] for p in pieces)
    windows = -(-total // capacity)
    while True:
        balanced = spread(pieces, windows)
        if sum(p[2] for p in balanced[0]) <= capacity:
            return balanced
        windows += 1


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of the pieces, and the pieces left over, together shorter than a window."""
    full = sum(p[2] for p in pieces) // capacity
    if not full:
        return [], pieces
    windows = balance(pieces, capacity)
    spare = [piece for window in windows[full:] for piece in window]
    for window in windows[:full]:
        room = capacity - sum(p[2] for p in window)
        while room:
            doc, start, length = spare.pop()
            taken = min(room, length)
            window.append((doc, start, taken))
            if taken < length:
                spare.append((doc, start + taken, length - taken))
            room -= taken
    return windows[:full], spare


PACKED = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Packs every document, with an end token after it, into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that splits at white space,
    read where the job is started.  Returns one row per piece of a document:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (its
    token ids as little-endian 32-bit integers), ``doc_tokens`` (of the whole document
    with its end), ``sequence_id`` and ``offset`` (tokens before it in the sequence).

    All sequences are full but the last one of each input partition.  A NULL or
    empty text is its end token alone; repeated rows are packed as often as they
    occur.  A partition is read as a stream: a task holds a few hundred
    documents and what is left of earlier ones.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        sequence = TaskContext.get().partitionId() << 33
        left: list[Piece] = []
        documents: dict[int, tuple[int | None, bytes]] = {}
        number = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, ids = documents[doc]
                    out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*out)) or [()] * 7
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in _NAMES]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)

        for batch in (part.slice(at, ENCODED_AT_ONCE) for part in batches for at in range(0, part.num_rows, ENCODED_AT_ONCE)):
            doc_ids = batch.column("doc_id").to_pylist()
            windows = []
            waiting = sum(p[2] for p in left)
            for doc_id, ids in zip(doc_ids, encoder.ids(batch.column("text").to_pylist())):
                ids += end
                documents[number] = doc_id, ids
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                windows += [[(number, start, capacity)] for start in range(0, whole, capacity)]
                if tokens > whole:
                    left.append((number, whole, tokens - whole))
                    waiting += tokens - whole
                number += 1
                if waiting >= WINDOWS * capacity:
                    packed, left = fill(left, capacity)
                    windows += packed
                    waiting = sum(p[2] for p in left)
                if len(windows) >= 8 * WINDOWS:
                    yield rows(windows)
                    windows = []
            yield rows(windows)
            documents = {doc: documents[doc] for doc, _, _ in left}
        packed, left = fill(left, capacity)
        yield rows(packed + [left] if left else packed)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sequences, PACKED)


_NAMES = [column.split()[0] for column in PACKED.split(", ")]
_encoders: dict[int, WordTokenizer] = {}


def _encoder(definition: str) -> WordTokenizer:
    """The tokenizer that this worker process keeps from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordTokenizer(definition)
    return _encoders[key]


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of every piece's ids.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
