"""Judge documents by their own repetition and by the lines they share with their host.

Navigation, footers and notices are lines of any length that stand in many
different documents of one host. Normalised lines are hashed, the distinct
documents with each line are counted per host, and lines that reach the limit
are taken out. A document of which too little is left is rejected.

Documents of equal text count once, so a text that was copied often is not
mistaken for boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"


@dataclass(frozen=True)
class Limits:
    """When a line is frequent and when a document is rejected."""

    #: A frequent line stands in at least so many distinct documents of its host, however large that is.
    documents: int = 20
    #: Share of its words that a document must keep.
    words_left: float = 0.2
    #: Fewer words than this, or more repeated words in a hundred, fail a document by itself.
    words: int = 50
    repeated_percent: int = 50


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.encode().split()
    characters = len(text) - sum(map(text.count, _SPACES))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), characters, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total, counted_to = 0, 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            total += at + 3 - max(at, counted_to)
            counted_to = at + 3
    return total


def _line_counts(text: str) -> tuple[list[int], list[int]]:
    """A signed 64-bit hash of every normalised line (lower-case words, single spaces), and its words."""
    hashes, words = [], []
    for line in text.encode().lower().split(b"\n"):
        found = line.split()
        hashes.append(int.from_bytes(xxhash.xxh64_digest(b" ".join(found)), "big", signed=True))
        words.append(len(found))
    return hashes, words


_COUNTED = ("row_id long, doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int64()), pa.list_(pa.int32())]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            rows.append((xxhash.xxh64_intdigest(text.encode()) >> 1, *text_counts(text), *_line_counts(text)))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.record_batch([*batch.columns[:3], *columns], names=[x.split()[0] for x in _COUNTED.split(", ")])


def judge_documents(docs: DataFrame, limits: Limits = Limits(), host: str = "source") -> DataFrame:
    """Counts and verdict for every row: ``kept`` is false if ``base_failed`` or if too little is left.

    ``removed_lines`` are the numbers (from 0) of the frequent lines, and
    ``removed_words`` their words. Null texts have no words, and rows without a
    host share one. Rows that repeat a ``doc_id`` are judged each by itself,
    other columns are ignored and an empty table gives no rows.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"),
                         F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    counted = stored(source.mapInArrow(_count, _COUNTED), "line-frequency")
    lines = (counted.select("row_id", "host", "text_hash", F.posexplode(F.arrays_zip("lines", "line_words")).alias("at", "line"))
             .select("row_id", "host", "text_hash", "at", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
             .where("words > 0"))
    frequent = (lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
                .where(F.col("documents") >= limits.documents).select("host", "line"))
    removed = (lines.join(frequent, ["host", "line"]).groupBy("row_id")
               .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("at")).alias("removed_lines")))
    failed = (F.col("n_words") < limits.words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words") >= limits.words_left * F.col("n_words")
    return (counted.drop("lines", "line_words", "text_hash", "host").join(removed, "row_id", "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & left).drop("row_id"))


def clean_documents(docs: DataFrame, limits: Limits = Limits(), host: str = "source") -> DataFrame:
    """The documents that are kept, with all their columns, without their frequent lines.

    ``doc_id`` must be unique here, because the lines are found by it.
    """
    verdicts = judge_documents(docs, limits, host).where("kept").select("doc_id", F.col("removed_lines").alias("_removed_lines"))
    lines = F.filter(F.split("text", "\n", -1), lambda _, at: ~F.array_contains("_removed_lines", at))
    return docs.join(verdicts, "doc_id").withColumn("text", F.array_join(lines, "\n")).select(docs.columns)
