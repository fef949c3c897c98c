"""Token counts of a byte-level pair-merging vocabulary, without making token ids.

Each word starts as a doubly linked list of its bytes. A heap holds the
adjacent pairs that the vocabulary can merge; the pair of the lowest rank is
popped and merged, again and again, and the count is the initial symbols minus
the merges. Distinct words are counted once per Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stopwise.llm.encoding import REMEMBERED, pieces

#: How a byte-level vocabulary of this kind divides text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the merge list.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Counter:
    """Counts tokens by a tokenizer file's merge ranks and special strings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        merges = saved["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)}
        special = sorted((t["content"] for t in saved["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.letters = byte_letters()
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged_length(self, word: str) -> int:
        """Symbols left of one word when no adjacent pair can be merged any more."""
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        n, get = len(symbols), self.ranks.get
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(rank, i) for i in range(n - 1) if (rank := get((symbols[i], symbols[i + 1]))) is not None]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j < 0 or get((symbols[i], symbols[j])) != rank:
                continue  # one side was merged since this pair was pushed
            symbols[i] += symbols[j]
            symbols[j] = ""
            merges += 1
            after[i] = k = after[j]
            after[j] = -1
            if k >= 0:
                before[k] = i
                if (rank := get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h))
        return n - merges

    def _piece(self, piece: str) -> int:
        """Tokens of a piece of text; each special string counts as one."""
        total, at = 0, 0
        for found in self.special.finditer(piece):
            total += self._plain(piece[at:found.start()]) + 1
            at = found.end()
        return total + self._plain(piece[at:])

    def _plain(self, text: str) -> int:
        total = 0
        for word in WORDS.findall(text):
            if (n := self.words.get(word)) is None:
                if len(self.words) >= REMEMBERED // 4:
                    self.words.clear()
                n = self.words[word] = self.merged_length(word)
            total += n
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        cut = pieces(text)
        known = self.pieces
        try:
            return sum(map(known.__getitem__, cut))
        except KeyError:
            total = 0
            for piece in cut:
                if (n := known.get(piece)) is None:
                    if len(known) >= REMEMBERED // 2:
                        known.clear()
                    n = known[piece] = self._piece(piece)
                total += n
            return total


_COUNTERS: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    A null text has none of either. Rows that repeat a ``doc_id`` are counted
    each by itself, other columns are ignored and an empty table gives no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _COUNTERS:
            _COUNTERS[tokenizer] = Counter(tokenizer)
        counter = _COUNTERS[tokenizer]
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                                   pa.array([counter.count(t) for t in texts], pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
