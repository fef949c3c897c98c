"""Find benchmark passages in training texts with suffix arrays.

Every task turns its documents into a sequence of word codes and sorts all of
its suffixes: that is one shard of the training suffix array. Every suffix of
every benchmark item is then looked up by binary search, which narrows the
range of equal suffixes word by word. The ranges hold all places of a passage,
and each place is followed to the end of its verbatim match.

Suffixes are sorted by their first 16 words, which is more than a search of 10
words needs. No text is shuffled. The benchmark is kept in the shared folder,
where each task reads it in blocks of a fixed number of items, so neither the
driver nor a task ever holds a large benchmark whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.storage import file_system, new_folder

#: Words are letters, digits and everything beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes of text in one shard of the suffix array; a longer document has its own.
SHARD_BYTES = 2 << 20
#: Benchmark items that a task looks up at once.
BLOCK_ITEMS = 20_000

_IN_WORD = np.array([WORD.match(bytes([b]).lower()) is not None for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts as 64-bit codes, with a code of 0 after each text."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        in_word = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts = edges[::2]
        codes = _word_codes(data[in_word], edges[1::2] - starts)
        upto = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
        self.counts = np.diff(upto, prepend=0)
        self.codes = np.insert(codes, upto, 0)
        self.firsts = upto - self.counts + np.arange(len(texts))


def _word_codes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's lower-cased bytes, mixed so that all its bits matter."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    codes = np.add.reduceat((_LOWER[letters] + np.uint64(1)) * powers[within], firsts)
    codes ^= codes >> np.uint64(29)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(32)
    return np.maximum(codes, np.uint64(1))


def suffix_array(codes: np.ndarray, depth: int = 16) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by prefix doubling up to ``depth`` words."""
    n = len(codes)
    order = np.argsort(codes)
    ranks, ties = _ranks(order, codes[order], None)
    step = 1
    while step < depth and len(ties):
        after = np.minimum(order[ties] + step, n)
        second = np.where(after < n, ranks[np.minimum(after, n - 1)], -1)
        first = ranks[order[ties]]
        key = (first.astype(np.int64) << 32) | (second + 1)
        by_key = np.argsort(key)
        order[ties] = order[ties][by_key]
        _, ties = _ranks(order, key[by_key], ties, ranks)
        step *= 2
    return order


def _ranks(order: np.ndarray, keys: np.ndarray, at: np.ndarray | None,
           ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Give equal keys the rank of their first place; return the places that are still tied."""
    if at is None:
        at, ranks = np.arange(len(order)), np.empty(len(order), np.int64)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    firsts = np.flatnonzero(new)
    sizes = np.diff(firsts, append=len(keys))
    ranks[order[at]] = np.repeat(at[firsts], sizes)
    return ranks, at[np.repeat(sizes > 1, sizes)]


class Benchmark:
    """Benchmark items as word codes, and the suffixes that are looked up."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        words = Words([(t or "").encode() for t in texts])
        self.ids, self.codes = ids, words.codes
        item = np.repeat(np.arange(len(ids)), words.counts)
        self.at = np.flatnonzero(words.codes)
        left = words.counts[item] - (self.at - words.firsts[item])
        self.needed = np.minimum(window, words.counts[item])
        long_enough = left >= self.needed
        self.item, self.at, self.needed = item[long_enough], self.at[long_enough], self.needed[long_enough]

    def places(self, codes: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (suffix of an item, place in ``codes``) whose first ``needed`` words agree."""
        low, high = np.zeros(len(self.at), np.int64), np.full(len(self.at), len(suffixes), np.int64)
        live, found = np.arange(len(self.at)), []
        depth = 0
        while len(live):
            wanted = self.codes[self.at[live] + depth]
            a = _search(codes, suffixes, low[live], high[live], depth, wanted, np.less)
            b = _search(codes, suffixes, a, high[live], depth, wanted, np.less_equal)
            low[live], high[live] = a, b
            depth += 1
            live = live[b > a]
            ready = self.needed[live] == depth
            found.append(live[ready])
            live = live[~ready]
        found = np.concatenate([np.zeros(0, np.int64), *found])
        sizes = high[found] - low[found]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(found, sizes), suffixes[np.repeat(low[found], sizes) + inside]

    def match_lengths(self, codes: np.ndarray, suffix: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Words over which each match goes on verbatim."""
        lengths = self.needed[suffix].copy()
        live = np.arange(len(suffix))
        while len(live):
            mine, theirs = self.at[suffix[live]] + lengths[live], place[live] + lengths[live]
            same = (self.codes[mine] != 0) & (self.codes[mine] == codes[theirs])
            live = live[same]
            lengths[live] += 1
        return lengths


def _search(codes, suffixes, low, high, depth, wanted, before) -> np.ndarray:
    """Binary search in many ranges at once for the first suffix whose word at ``depth`` isn't before the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at = np.minimum(suffixes[middle] + depth, len(codes) - 1)
        right = before(codes[at], wanted[open_])
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return low


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in every document.

    A passage is ``window`` consecutive words of an item; an item of fewer
    words is one passage. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage), ``items`` (sorted ``item_id`` texts), ``longest`` (words
    of the longest verbatim match) and ``longest_at`` (its first word, from 0;
    null without a match).

    Null texts have no words. Items that repeat an id or a text are all found
    and named once; items without an id are ignored. Rows that repeat a
    ``doc_id`` are searched each by itself, other columns are ignored, and
    without items nothing is hit.
    """
    folder = new_folder(docs.sparkSession, "benchmark")
    (benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
     .write.parquet(folder))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(folder, window)
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            at, size = 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= SHARD_BYTES or i == len(texts):
                    yield _search_shard(batch.column("doc_id").slice(at, i - at), Words(texts[at:i]), blocks)
                    at, size = i, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>, longest long, longest_at long")


class _Blocks:
    """The stored benchmark, block by block; a single block is read once."""

    def __init__(self, folder: str, window: int):
        self.folder, self.window, self.only = folder, window, None

    def __iter__(self) -> Iterator[Benchmark]:
        if self.only:
            yield self.only
            return
        files, path = file_system(self.folder)
        ids, texts, number = [], [], 0
        for batch in dataset.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=BLOCK_ITEMS):
            ids += batch.column("item_id").to_pylist()
            texts += batch.column("text").to_pylist()
            while len(ids) > BLOCK_ITEMS:
                yield Benchmark(ids[:BLOCK_ITEMS], texts[:BLOCK_ITEMS], self.window)
                ids, texts, number = ids[BLOCK_ITEMS:], texts[BLOCK_ITEMS:], number + 1
        last = Benchmark(ids, texts, self.window)
        if not number:
            self.only = last
        yield last


def _search_shard(doc_ids: pa.Array, words: Words, blocks: _Blocks) -> pa.RecordBatch:
    n = len(doc_ids)
    suffixes = suffix_array(words.codes)
    edges = np.zeros(len(words.codes) + 1, np.int64)
    items: list[set] = [set() for _ in range(n)]
    longest: list[tuple[int, int | None]] = [(0, None)] * n
    for block in blocks:
        suffix, place = block.places(words.codes, suffixes)
        if not len(place):
            continue
        lengths = block.match_lengths(words.codes, suffix, place)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + block.needed[suffix], -1)
        doc = np.searchsorted(words.firsts, place, "right") - 1
        for d, item in np.unique(np.stack([doc, block.item[suffix]], 1), axis=0).tolist():
            items[d].add(block.ids[item])
        best = np.lexsort((place, -lengths, doc))
        for k in best[np.diff(doc[best], prepend=-1) != 0].tolist():
            if lengths[k] > longest[doc[k]][0]:
                longest[doc[k]] = int(lengths[k]), int(place[k] - words.firsts[doc[k]])
    n_hit = np.add.reduceat(np.cumsum(edges[:-1]) > 0, words.firsts, dtype=np.int64)
    columns = {"doc_id": doc_ids, "n_words": pa.array(words.counts, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
               "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
               "longest": pa.array([x[0] for x in longest], pa.int64()),
               "longest_at": pa.array([x[1] for x in longest], pa.int64())}
    return pa.record_batch(list(columns.values()), names=list(columns))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with all their columns, in which no benchmark passage stands."""
    affected = find_contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(affected, "doc_id", "left_anti")
