"""Find stretches of words that repeat themselves over and over, and cut them to one period.

Texts are compared with themselves, ``period`` words further on. For short
periods this is done directly. For longer ones each scale looks for periods of
``shortest`` to ``1.5 * shortest`` words. Every place gets a fingerprint of the
words that follow, as many as the longest period has. Where a stretch has a
period, equal fingerprints in it lie exactly one period apart. Of all places only
window minima are kept; they repeat at that distance too. So neighbouring equal
minima of a scale name a place and a period, and from there the stretch is
extended to both sides, word by word.

All texts of a batch are searched at once, laid end to end with a number between
them that occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.words import numbered_words, text_slices

#: Words of the shortest run, and how often its period must fit into it.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The shortest period that is found by window minima; those below are compared directly.
FIRST_SCALE = 16

_SLICE_BYTES = 1 << 23


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The places whose value is the least of some ``width`` neighbouring ones."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, _sliding(np.minimum, values, width), edge]), width) == values)


class _Fingerprints:
    """One number for every place of a sequence, equal where the next words are."""

    def __init__(self, words: np.ndarray):
        draw = np.random.default_rng(0).integers(0, 2 ** 63, 2, np.uint64) | np.uint64(1)
        self.size, self.value, self.odd = 1, _mixed(words.astype(np.uint64) * draw[0] + draw[1]), draw

    def of(self, words: int) -> np.ndarray:
        """Fingerprints of so many words; from call to call, ``words`` may not get smaller."""
        while 2 * self.size <= words:
            self.value = self._joined(self.size)
            self.size *= 2
        return self._joined(words - self.size) if words > self.size else self.value

    def cut(self, words: int) -> None:
        """Leave out the places whose words go past the first so many."""
        self.value = self.value[:max(words - self.size + 1, 0)]

    def _joined(self, apart: int) -> np.ndarray:
        return _mixed(self.value[:-apart] * self.odd[0] + self.value[apart:])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _extended(words: np.ndarray, start: int, stop: int, period: int) -> tuple[int, int]:
    """The widest stretch around ``start`` to ``stop`` whose words are those one period later; ``stop`` is that of the later ones."""
    def same(at: int, step: int) -> int:
        # Words that agree from here on, read in parts that double in size.
        total, size = 0, 64
        while True:
            a = words[at:at + size] if step > 0 else words[max(at - size, 0):at][::-1]
            b = words[at + period:at + period + size] if step > 0 else words[max(at - size, 0) + period:at + period][::-1]
            n = min(len(a), len(b))
            different = np.flatnonzero(a[:n] != b[:n])
            if len(different):
                return total + int(different[0])
            total += n
            if n < size:
                return total
            at, size = at + step * n, 2 * size
    return start - same(start, -1), stop + same(stop - period, 1)


def _short_periods(words: np.ndarray, period: int) -> np.ndarray:
    """Rows ``start, stop, period`` of the runs with a period below ``FIRST_SCALE``."""
    least = max(LEAST_WORDS, LEAST_PERIODS * period) - period
    edges = np.concatenate([[-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]])
    long = np.flatnonzero(np.diff(edges) > least)
    return np.stack([edges[long] + 1, edges[long + 1] + period, np.full(len(long), period)], axis=1)


def _scale(words: np.ndarray, prints: _Fingerprints, shortest: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """The runs with a period of ``shortest`` to ``longest`` words."""
    values = prints.of(longest)
    # A stretch of three periods has room for two windows that are one period apart.
    places = window_minima(values, LEAST_PERIODS * shortest - shortest - longest + 1)
    places = places[np.argsort(values[places], kind="stable")]
    apart = np.diff(places)
    seeds = np.flatnonzero((values[places[1:]] == values[places[:-1]]) & (apart >= shortest) & (apart <= longest))
    stop, last = 0, 0
    for at, period in sorted(zip(places[seeds].tolist(), apart[seeds].tolist()), key=lambda seed: seed[::-1]):
        if period != last or at + period + longest > stop:
            start, stop = _extended(words, at, at + period, period)
            last = period
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                yield start, stop, period


def find_periodic(texts: list[np.ndarray]) -> np.ndarray:
    """Rows ``text, start, length, period`` of the runs in texts given as numbers, in order of start and period."""
    lengths = np.array([len(text) for text in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order] + 1)
    highest = max((int(text.max()) for text in texts if len(text)), default=0)
    words = np.concatenate([part for i, at in enumerate(order) for part in (texts[at], [highest + 1 + i])] or [np.zeros(0, np.int64)])
    found = [np.zeros((0, 3), np.int64)]

    def long_enough(period: int) -> int:
        """How far the texts reach that have room for a run of such a period; they are in order of length."""
        n = int(np.searchsorted(-lengths[order], -max(LEAST_WORDS, LEAST_PERIODS * period), "right"))
        return int(ends[n - 1]) if n else 0

    for period in range(1, FIRST_SCALE):
        if reach := long_enough(period):
            found.append(_short_periods(words[:reach], period))
    shortest, prints = FIRST_SCALE, _Fingerprints(words[:long_enough(FIRST_SCALE)])
    while reach := long_enough(shortest):
        longest = shortest + shortest // 2
        prints.cut(reach)
        found.append(np.array(list(_scale(words[:reach], prints, shortest, longest)), np.int64).reshape(-1, 3))
        shortest = longest + 1
    runs = np.concatenate(found)
    # A stretch also has the multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    text = np.searchsorted(ends, runs[:, 0], "right")
    runs = np.stack([order[text], runs[:, 0] - (ends[text] - lengths[order][text] - 1), runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _described(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    numbers, distinct, ends = numbered_words(texts)
    runs = find_periodic(np.split(numbers.astype(np.int64), ends[1:-1]))
    kept = np.ones(len(numbers), bool)
    for text, start, length, period in runs.tolist():
        kept[ends[text] + start + period:ends[text] + start + length] = False
    left = np.concatenate([[0], np.cumsum(kept)])[ends]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(left), distinct.take(pa.array(numbers[kept]))), pa.scalar(" ", distinct.type))
    of_text = pa.array(np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32))
    fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
    return pa.array(np.diff(ends)), pa.ListArray.from_arrays(of_text, fields), collapsed.cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Words are set apart by ASCII white space and numbered from 0. A run is a stretch
    of at least ``LEAST_WORDS`` words that holds its smallest period at least
    ``LEAST_PERIODS`` times, and that no neighbouring word extends. ``runs`` has
    ``start``, ``length`` and ``period`` of each, by start and period. ``collapsed``
    joins the words that are left by one space each.

    A null text has no words and becomes an empty one. There is one row for each
    input row, repeated ones too; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                yield pa.record_batch([part.column("doc_id"), *_described(part.column("text"))], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
