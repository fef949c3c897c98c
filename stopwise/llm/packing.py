"""Pack documents into training windows next to their lexical neighbours.

Documents are tokenized once and sorted by the two terms that say most about
them, so that related documents meet in one partition; a common term's
documents are spread by the second term and the id. Blocks of such neighbours
are the shards of a BM25 inverted index. Within a shard the document that
opens a window is the seed: the index ranks the unused documents against it,
and they fill the window in that order. The last one is cut at the window's end
and opens the next window with its rest, so windows have no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopwise.llm.encoding import encoder, id_type
from stopwise.llm.storage import stored
from stopwise.llm.words import text_slices

#: Documents in one shard of the index.
SHARD = 1024
#: Bytes of ids whose terms are counted at once.
SLICE_BYTES = 1 << 21
#: BM25's saturation and length normalisation.
K1, B = 1.2, 0.75

_TOKENS = "doc_id long, ids binary"
_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``window`` is a power of two. Sequences are full windows. What is left at
    the end of a partition is cut into shorter sequences whose lengths are
    powers of two, so that they need no padding either.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's. ``ids`` are little-endian unsigned 32-bit integers. A null text
    is empty and gives the end id alone. Rows that repeat a ``doc_id`` are
    packed each by itself, other columns are ignored and an empty table gives
    no rows.
    """
    vocabulary = Tokenizer.from_file(tokenizer)
    dtype, size = id_type(vocabulary), vocabulary.get_vocab_size(with_added_tokens=True)
    tokens = stored(_tokenize(docs, tokenizer, end_id), "packing-tokens", "zstd")
    weights = _Weights(dtype, *_term_statistics(tokens, dtype, size))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            first, second = weights.main_terms(_Terms(part.column("ids"), dtype))
            yield pa.record_batch([*part.columns, pa.array(first), pa.array(second)],
                                  names=["doc_id", "ids", "first_term", "second_term"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                shard = batch.slice(at, SHARD)
                terms = _Terms(shard.column("ids"), dtype)
                order = _Index(terms, weights).order(windows.filled, window)
                yield from windows.add(shard.column("doc_id").to_numpy(), terms, order)
        yield from windows.close()

    # Sorting by range reads its input twice, so the terms are kept.
    routed = stored(tokens.mapInArrow(route, f"{_TOKENS}, first_term int, second_term int"), "packing-terms", "zstd")
    order = ["first_term", "second_term", "doc_id"]
    return (routed.repartitionByRange(*order).sortWithinPartitions(*order, "ids").mapInArrow(pack, _PIECES))


def _tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            ids = [encode.encode(text.as_py()) + end for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, _TOKENS)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE_BYTES`` of ids; their terms take many times as much memory."""
    return (part for batch in batches for part in text_slices(batch, "ids", SLICE_BYTES))


class _Terms:
    """The ids of a batch of documents, and how often each document has each term."""

    def __init__(self, column: pa.Array, dtype: np.dtype):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.ids = data.view(dtype)
        self.ends = (offsets[1:] - offsets[0]).astype(np.int64) // dtype.itemsize
        self.lengths = np.diff(self.ends, prepend=0)
        keys = np.repeat(np.arange(len(column), dtype=np.int64) << 32, self.lengths) | self.ids
        keys.sort()
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        self.frequency = np.diff(at, append=len(keys))
        self.doc, self.term = keys[at] >> 32, keys[at] & 0xFFFFFFFF


def _term_statistics(tokens: DataFrame, dtype: np.dtype, vocabulary: int) -> tuple[np.ndarray, int, float]:
    """Documents with each term, documents, and their mean length, over the whole table.

    Each task sends one row per term, and the result is as long as the
    vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, n_docs, n_ids = np.zeros(vocabulary, np.int64), 0, 0
        for part in _slices(batches):
            terms = _Terms(part.column("ids"), dtype)
            having += np.bincount(terms.term, minlength=vocabulary)
            n_docs, n_ids = n_docs + part.num_rows, n_ids + len(terms.ids)
        found = np.flatnonzero(having)
        yield pa.record_batch([pa.array([*found, -1, -2], pa.int64()), pa.array([*having[found], n_docs, n_ids], pa.int64())],
                              names=["term", "n"])

    rows = dict(tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toPandas().values)
    having = np.zeros(vocabulary, np.int64)
    n_docs, n_ids = int(rows.pop(-1, 0)), int(rows.pop(-2, 0))
    having[np.array(list(rows), np.int64)] = list(rows.values())
    return having, n_docs, n_ids / max(1, n_docs)


class _Weights:
    """BM25 weights of terms in documents, from statistics of the whole table."""

    def __init__(self, dtype: np.dtype, having: np.ndarray, n_docs: int, mean_length: float):
        self.dtype, self.mean_length = dtype, max(1.0, mean_length)
        self.rarity = np.log1p((n_docs - having + 0.5) / (having + 0.5)).astype(np.float32)
        self.shared = having > 1

    def of(self, terms: _Terms) -> np.ndarray:
        length = (K1 * (1 - B + B * terms.lengths / self.mean_length)).astype(np.float32)
        often = terms.frequency.astype(np.float32)
        return self.rarity[terms.term] * often * np.float32(K1 + 1) / (often + length[terms.doc])

    def main_terms(self, terms: _Terms) -> tuple[np.ndarray, np.ndarray]:
        """Each document's two terms of the highest weight, among those that another document has too."""
        weight = np.where(self.shared[terms.term], self.of(terms), 0)
        starts = np.searchsorted(terms.doc, np.arange(len(terms.lengths)))
        found = []
        for _ in range(2):
            best = np.maximum.reduceat(weight, starts) if len(starts) else weight
            at = np.flatnonzero(weight == best[terms.doc])
            at = at[np.searchsorted(terms.doc[at], np.arange(len(starts)))]
            found.append(terms.term[at].astype(np.int32))
            weight[at] = -1
        return found[0], found[1]


class _Index:
    """An inverted index over one shard: for each term, its documents and their weights."""

    def __init__(self, terms: _Terms, weights: _Weights):
        self.lengths, weight = terms.lengths, weights.of(terms)
        by_term = np.argsort(terms.term, kind="stable")
        self.docs, self.weights = terms.doc[by_term], weight[by_term]
        sorted_terms = terms.term[by_term]
        firsts = np.flatnonzero(np.diff(sorted_terms, prepend=-1))
        size = np.diff(firsts, append=len(sorted_terms))
        place = np.empty(len(by_term), np.int64)
        place[by_term] = np.repeat(np.arange(len(firsts)), size)
        self.firsts, self.size = firsts, size
        self.place, self.weight = place, np.where(size[place] > 1, weight, 0)
        self.doc_starts = np.searchsorted(terms.doc, np.arange(len(self.lengths) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 scores of the shard's documents against all terms of the seed."""
        own = slice(self.doc_starts[seed], self.doc_starts[seed + 1])
        places = self.place[own][self.weight[own] > 0]
        lists = [slice(a, a + n) for a, n in zip(self.firsts[places].tolist(), self.size[places].tolist())]
        if not lists:
            return np.zeros(len(self.lengths))
        return np.bincount(np.concatenate([self.docs[x] for x in lists]),
                           np.concatenate([self.weights[x] for x in lists]), minlength=len(self.lengths))

    def order(self, filled: int, window: int) -> np.ndarray:
        """All documents of the shard in the order in which they fill windows, the first of them partly filled."""
        unused, lengths = np.ones(len(self.lengths), bool), self.lengths.tolist()
        order: list[int] = []
        following = iter(range(len(lengths)))
        seed = next(following, None)
        while seed is not None:
            if unused[seed]:
                unused[seed] = False
                order.append(seed)
                filled = (filled + lengths[seed]) % window
            scores = np.where(unused, self.scores(seed), 0)
            found = np.flatnonzero(scores)
            seed = None
            for doc in found[np.argsort(-scores[found], kind="stable")].tolist():
                unused[doc] = False
                order.append(doc)
                filled += lengths[doc]
                if filled >= window:
                    filled %= window
                    seed = doc
                    break
            if seed is None:
                seed = next((doc for doc in following if unused[doc]), None)
        return np.array(order, np.int64)


class _Windows:
    """Lays documents end to end and cuts them into sequences."""

    def __init__(self, window: int, first_id: int):
        self.window, self.sequence_id, self.filled = window, first_id, 0
        self.open: list[tuple] = []

    def add(self, doc_ids: np.ndarray, terms: _Terms, order: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, done = terms.ids.astype("<u4"), []
        for doc_id, end, n in zip(doc_ids[order].tolist(), terms.ends[order].tolist(), terms.lengths[order].tolist()):
            start = 0
            while start < n:
                size = min(n - start, self.window - self.filled)
                at = end - n + start
                self.open.append((doc_id, start, size, n, self.sequence_id, self.filled, ids[at:at + size].tobytes()))
                start, self.filled = start + size, self.filled + size
                if self.filled == self.window:
                    done += self.open
                    self.open, self.filled, self.sequence_id = [], 0, self.sequence_id + 1
        if done:
            yield _pieces(done)

    def close(self) -> Iterator[pa.RecordBatch]:
        """Cut the last, unfilled window into sequences of the powers of two that it consists of."""
        cut, at, left = [], 0, 0
        for doc_id, start, size, n, _, _, ids in self.open:
            while size:
                if not left:
                    left = full = 1 << ((self.filled - at).bit_length() - 1)
                    self.sequence_id += 1
                part = min(size, left)
                cut.append((doc_id, start, part, n, self.sequence_id, full - left, ids[:4 * part]))
                start, size, left, at, ids = start + part, size - part, left - part, at + part, ids[4 * part:]
        if cut:
            yield _pieces(cut)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                           names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
