"""Find the phrases whose words stand together more often than chance explains.

A corpus has far more different phrases than frequent ones. A first pass over the
texts finds all that can be frequent, and a second one counts just those.

In the first pass phrases are spread over parts by their hash. Each task counts
the phrases of its texts, and the counts of a part are merged one after the
other into a Misra-Gries summary: when it holds more phrases than its capacity,
all counts go down by that of the largest phrase beyond it, and phrases without a
count leave. Each such step takes as much from ``capacity + 1`` phrases. With a
capacity of over ``mass / least``, where ``mass`` is all that a part counts, no
phrase loses ``least`` in total, so every phrase that occurs as often is still there.

The second pass skips phrases that the summaries don't hold. It is told of them
in a fixed number of bits, whatever the size of the corpus; a phrase that passes
by chance is counted in vain and dropped by its exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored
from stopwise.llm.words import numbered_words, text_slices

#: Occurrences that make a phrase a candidate.
LEAST = 30
#: Words of the longest phrases.
LONGEST = 4
#: Percent of a phrase's occurrences that a longer one must cover to take its place.
COVERED = 80
#: Characters of text for each part of the phrases, and the most parts.
PART_CHARS = 1 << 24
MOST_PARTS = 1 << 15
#: Bits that tell the second pass which phrases to count. A corpus with tens of millions of frequent phrases needs more.
FILTER_BITS = 1 << 27

_SLICE_BYTES = 1 << 22
_WORDS_AT_ONCE = 1 << 20
_COUNTED_AT_ONCE = 1 << 21
_BLOCK = 1 << 15
#: Stands between the pieces of a text, and can't be in a word.
_BREAK = "."
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[ord("A"):ord("Z") + 1] += 32
_TABLE[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = ord(_BREAK)


def _pieces(texts: pa.Array) -> pa.Array:
    """The texts in lower case (A-Z), with a lone break at every mark and line end, and at the end."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    if data is not None:
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(_TABLE[np.frombuffer(data, np.uint8)])], offset=texts.offset)
    last, space = (pa.scalar(mark, texts.type) for mark in (_BREAK, " "))
    return pc.binary_join_element_wise(pc.replace_substring(texts, _BREAK, f" {_BREAK} "), last, space)


class _Words:
    """Up to ``_WORDS_AT_ONCE`` words of one language in a row, and the few after them where phrases end."""

    def __init__(self, lang: str, numbers: np.ndarray, distinct: pa.Array, hashes: np.ndarray):
        self.lang, self.distinct = lang, distinct
        self.number = np.concatenate([numbers, np.full(LONGEST, distinct.index(_BREAK).as_py(), numbers.dtype)]).astype(np.int64)
        self.hash = hashes[self.number]
        self.apart = self.hash == 0
        self.starts = np.flatnonzero(~self.apart[:min(len(numbers), _WORDS_AT_ONCE)])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE_BYTES):
            for lang in pc.unique(part.column("lang")).to_pylist():
                seed = xxhash.xxh32_intdigest(lang.encode())
                numbers, distinct, _ = numbered_words(_pieces(part.column("text").filter(pc.equal(part.column("lang"), lang))))
                hashes = np.array([0 if word == _BREAK else xxhash.xxh64_intdigest(word.encode(), seed) or 1 for word in distinct.to_pylist()], np.uint64)
                for at in range(0, len(numbers), _WORDS_AT_ONCE):
                    yield _Words(lang, numbers[at:at + _WORDS_AT_ONCE + LONGEST - 1], distinct, hashes)


def _longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _keyed(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A phrase's part in the upper half, and its key in that part in the lower one."""
    return (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or what its counts add up to."""
    if counts is None:
        keys.sort()
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    summed = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(keys) else counts
    return keys[first], summed


def merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of what two of them count, and by how much its counts went down."""
    keys, counts = _counted(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))
    if len(keys) <= capacity:
        return keys, counts, 0
    down = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    left = counts > down
    return keys[left], counts[left] - down, down


def _count_parts(parts: int):
    """Count the phrases of a task's texts; each part's rows are one with its mass alone and blocks of keys and counts."""
    def blocks(hashes: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = _counted(_keyed(np.concatenate(hashes), parts))
        rows = []
        edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        for part, (start, stop) in enumerate(zip(edges, edges[1:])):
            if stop > start:
                rows.append((part, int(counts[start:stop].sum()), None, None))
            for at in range(start, stop, _BLOCK):
                cut = slice(at, min(at + _BLOCK, stop))
                rows.append((part, 0, keys[cut].astype("<u4").tobytes(), counts[cut].astype("<u4").tobytes()))
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), pa.int64(), pa.binary(), pa.binary()])],
                               names=["part", "mass", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for words in _words(batches):
            starts, hashes = words.starts, words.hash[words.starts]
            for n in range(1, LONGEST + 1):
                if n > 1:
                    on = ~words.apart[starts + n - 1]
                    starts = starts[on]
                    hashes = _longer(hashes[on], words.hash[starts + n - 1])
                waiting.append(hashes)
                size += len(hashes)
            if size > _COUNTED_AT_ONCE:
                yield blocks(waiting)
                waiting, size = [], 0
        if size:
            yield blocks(waiting)
    return count


class _Summary:
    """What is left of the counts of one part."""

    def __init__(self, part: int, least: int):
        self.part, self.least, self.mass, self.lost = part, least, 0, 0
        self.kept = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge some counts, once there are enough of them to be worth it."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(len(self.kept[0]), _COUNTED_AT_ONCE // 4):
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*self.waiting))
        *self.kept, down = merge(self.kept, (keys, counts.astype(np.int64)), self.mass // self.least + 1)
        self.lost += down
        self.waiting, self.size = [], 0

    def frequent(self) -> pa.RecordBatch:
        """The keys that can have occurred often enough."""
        if self.waiting:
            self._merge()
        keys = self.kept[0][self.kept[1] + self.lost >= self.least]
        return pa.record_batch([pa.array([self.part], pa.int32()), pa.array([keys.astype("<u4").tobytes()], pa.binary())], names=["part", "keys"])


def _summarise(least: int):
    """Merge the counts of each part, whose rows come in a row and those with its mass first."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            for part, mass, keys, counts in zip(batch["part"].to_pylist(), batch["mass"].to_pylist(), batch["keys"], batch["counts"]):
                if summary is None or part != summary.part:
                    if summary:
                        yield summary.frequent()
                    summary = _Summary(part, least)
                summary.mass += mass
                if keys.is_valid:
                    summary.add(np.frombuffer(keys.as_buffer(), "<u4"), np.frombuffer(counts.as_buffer(), "<u4"))
        if summary:
            yield summary.frequent()
    return summarise


def _candidates(texts: DataFrame, least: int, parts: int) -> np.ndarray:
    """A bit for each key of a part, in rows by part: set for all phrases that can occur ``least`` times."""
    counted = texts.mapInArrow(_count_parts(parts), "part int, mass long, keys binary, counts binary")
    summaries = stored(counted.repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.col("keys").isNotNull())
                       .mapInArrow(_summarise(least), "part int, keys binary"), "phrase-summaries")
    size = max(8, FILTER_BITS // parts // 8 * 8)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(*(column.to_pylist() for column in batch.columns)):
                found = np.zeros(size, bool)
                found[np.frombuffer(keys, "<u4") % size] = True
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(found).tobytes()], pa.binary())], names=["part", "bits"])

    table = np.zeros((parts, size // 8), np.uint8)
    for row in summaries.mapInArrow(bits, "part int, bits binary").toLocalIterator():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table


def _count_candidates(candidates: np.ndarray):
    """Count the phrases with a set bit, and under a null phrase all words."""
    parts, size = candidates.shape[0], candidates.shape[1] * 8

    def listed(hashes: np.ndarray) -> np.ndarray:
        keys = _keyed(hashes, parts)
        at = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        return candidates[keys >> np.uint64(32), at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 != 0

    def rows(words: _Words, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        n = len(counts)
        return pa.record_batch([pa.array([words.lang] * n, pa.string()), pa.array(np.full(n, size, np.int32)), phrases.cast(pa.string()),
                                pa.array(counts.astype(np.int64))], names=["lang", "size", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            yield rows(words, 0, pa.nulls(1, pa.string()), np.array([len(words.starts)]))
            starts, hashes, prefix = words.starts, words.hash[words.starts], np.zeros(len(words.starts), np.int64)
            for n in range(1, LONGEST + 1):
                if n > 1:
                    on = ~words.apart[starts + n - 1]
                    starts, prefix = starts[on], prefix[on]
                    hashes = _longer(hashes[on], words.hash[starts + n - 1])
                on = listed(hashes)
                starts, hashes, prefix = starts[on], hashes[on], prefix[on]
                # Phrases are told apart by their words: the number of all but the last one, and that of the last.
                _, first, prefix, counts = np.unique(prefix * len(words.distinct) + words.number[starts + n - 1],
                                                     return_index=True, return_inverse=True, return_counts=True)
                if len(counts):
                    texts = [words.distinct.take(pa.array(words.number[starts[first] + i])) for i in range(n)]
                    yield rows(words, n, pc.binary_join_element_wise(*texts, pa.scalar(" ", texts[0].type)), counts)
    return count


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times in a language.

    A row of size 0 and a null phrase counts all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    candidates = _candidates(texts, least, min(1 + chars // PART_CHARS, MOST_PARTS))
    counted = texts.mapInArrow(_count_candidates(candidates), "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each ``lang``, with ``rank``, counts and ``score``.

    A-Z are lower-cased, phrases don't go past ``.,;:!?`` or a line end, and words
    are set apart by spaces and tabs. ``a`` counts the phrase, ``l`` and ``r`` its
    two parts where they hold together least, and ``n`` all words of the language.
    The score is a million times twice ``a`` over ``l + r``, rounded down. A phrase
    that stands inside one longer candidate for at least ``COVERED`` percent of its
    occurrences is left out. Ties go by ``a`` and then by the phrase's bytes.

    A null language counts as ``und`` and a null text as an empty one. Languages
    without a candidate have no rows. Rows count as often as they are repeated, and
    other columns are ignored.
    """
    counted = stored(frequent_phrases(docs, least), "phrases")
    totals = counted.where("size = 0").select("lang", F.col("n").alias("words"))
    known = counted.where("size > 0").select("lang", "phrase", "n")
    candidates = counted.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    part = lambda start, size: F.array_join(F.slice(F.split("phrase", " "), start, size), " ")
    cuts = (candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
            .join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    cuts = cuts.withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = (candidates.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("start"))
              .select("lang", part(F.col("start"), F.col("part")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = F.col("longer").isNull() | (100 * exact("longer") < COVERED * exact("a"))
    left = (scored.join(inside, ["lang", "phrase"], "left").where(alone)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return (ranked(ranked(left, "lang", "share"), "lang").join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
