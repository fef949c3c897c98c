"""Predict the language of texts in two steps: first the family, then the language in it.

Both steps are decided between pairs of classes by linear support vector
machines over the frequencies of letter sequences. Closely related languages are
thus only compared with each other, on what sets them apart. The machines learn
from all labelled documents: their frequencies are stored once, and each step of
the training is one pass over them that improves all machines together.

A machine always names a winner, also for a text in none of its languages.
Whether a text is in the language it is given to is therefore judged by how
probable its letter sequences are there, against labelled documents that the
machines did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

#: Families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
}
#: Buckets for the hashes of letter sequences.
BUCKETS = 1024
#: Passes over the labelled documents in which the machines are trained.
STEPS = 20
#: How much a machine's squared weights count against its errors.
PENALTY = 0.01
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
#: Bytes of letters, in lower case; all others are one gap between words.
_CODES = np.array([b if bytes([b]).isalpha() or b >= 0x80 else 0 for b in bytes(range(256)).lower()], np.uint32)


def frequencies(text: str) -> np.ndarray:
    """How often each bucket's sequences of three bytes occur in the text, per sequence."""
    codes = _CODES[np.frombuffer(f" {text} ".encode(), np.uint8)]
    hashes = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35))
    hashes ^= hashes >> np.uint32(15)
    return np.bincount((hashes * np.uint32(0x27D4EB2F)) >> np.uint32(22), minlength=BUCKETS) / len(hashes)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), language)


@dataclass(frozen=True)
class Duels:
    """Linear machines that each decide between two classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray

    def decide(self, found: np.ndarray) -> tuple[str, float]:
        """The class that wins most clearly against the others, and its mean certainty from 0 to 1."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-3 * (self.weights @ found + self.offsets)))
        total = np.zeros(len(self.classes))
        for (a, b), p in zip(self.pairs, sure):
            total[a] += p
            total[b] += 1 - p
        best = int(total.argmax())
        return self.classes[best], float(total[best] / (len(self.classes) - 1))


@dataclass(frozen=True)
class LanguageModel:
    families: Duels | None
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        if self.families is None or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        return self.decide(frequencies(text))

    def decide(self, found: np.ndarray) -> tuple[str, float]:
        name, sure = self.families.decide(found)
        language, more = self.languages[name].decide(found)
        return language, sure * more


@dataclass(frozen=True)
class Profile:
    """How probable letter sequences are in a language, as logarithms around their mean, and how much these vary."""

    weights: np.ndarray
    spread: float

    @classmethod
    def of(cls, mean: np.ndarray) -> Profile:
        """From a language's mean ``frequencies``. Bucket 0 has the sequences without a letter, which say nothing."""
        share = mean + 1e-5
        share[0] = 0
        share /= share.sum()
        weights = np.log(share, where=share > 0, out=np.zeros(BUCKETS))
        weights[1:] -= share @ weights
        return cls(weights, float(np.sqrt(share @ weights ** 2)))

    def likeness(self, found: np.ndarray, size: int) -> float:
        """About 0 or more for texts in the language, less for others; short texts may differ more by chance."""
        lettered = max(1 - found[0], 1 / size)
        return float(found @ self.weights / lettered + 3 * self.spread / np.sqrt(lettered * size))


@dataclass(frozen=True)
class Recogniser:
    """Tells texts in a learned language from all others."""

    model: LanguageModel
    profiles: dict[str, Profile]
    #: The least likeness and share of sequences with a letter, by language.
    least: dict[str, tuple[float, float]]

    def recognises(self, text: str | None) -> bool:
        if self.model.families is None or not text or not _LETTER.search(text):
            return False
        found = frequencies(text)
        language = self.model.decide(found)[0]
        likeness, lettered = self.least.get(language, (-np.inf, 0.0))
        return 1 - found[0] >= lettered and self.profiles[language].likeness(found, len(text.encode())) >= likeness


def train(labelled: DataFrame, sample: int | None = None) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without a language or a letter are ignored.

    All documents are learned from, and each language counts the same. ``sample`` bounds the
    documents taken of each language, if given; the choice follows a hash of ``doc_id``.
    Without any labelled row the model knows no language.
    """
    rows = _stored_frequencies(_usable(labelled) if sample is None else _sample(labelled, sample))
    return _learn(rows, _moments(rows))


def _usable(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))


def _sample(labelled: DataFrame, sample: int) -> DataFrame:
    usable = _usable(labelled)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample).select("doc_id").distinct()
    return usable.join(F.broadcast(chosen), "doc_id")


def _stored_frequencies(labelled: DataFrame) -> DataFrame:
    """``lang`` and the frequencies as half-precision numbers, which every pass of the training reads."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [frequencies(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.record_batch([batch.column("lang"), pa.array(found, pa.binary())], names=["lang", "found"])

    return stored(labelled.select("lang", "text").mapInArrow(features, "lang string, found binary"), "language-frequencies", "zstd")


def _totals(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The sums over all documents of what ``measure`` finds by name for the languages and frequencies of some."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in (batch.slice(start, 1024) for start in range(0, batch.num_rows, 1024)):
                found = np.frombuffer(b"".join(part.column("found").to_pylist()), np.float16).reshape(-1, BUCKETS)
                for name, value in measure(np.array(part.column("lang").to_pylist()), found.astype(np.float32)).items():
                    sums[name] = sums.get(name, 0.0) + value
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["name", "total"])

    totals = rows.mapInArrow(add_up, "name string, total array<double>").groupBy("name")
    return {row["name"]: row["total"].toArray() for row in totals.agg(Summarizer.sum(array_to_vector("total")).alias("total")).collect()}


@dataclass(frozen=True)
class Moments:
    """A language's number of documents, and the means of their frequencies and of the squares of these."""

    count: float
    mean: np.ndarray
    square: np.ndarray


def _moments(rows: DataFrame) -> dict[str, Moments]:
    def measure(langs: np.ndarray, found: np.ndarray) -> dict[str, np.ndarray]:
        own = {str(language): found[langs == language].astype(np.float64) for language in np.unique(langs)}
        return {language: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]) for language, x in own.items()}

    return {language: Moments(total[0], *np.split(total[1:] / total[0], 2)) for language, total in sorted(_totals(rows, measure).items())}


def _learn(rows: DataFrame, moments: dict[str, Moments]) -> LanguageModel:
    languages = list(moments)
    if not languages:
        return LanguageModel(None, {})
    members = {name: [x for x in languages if family(x) == name] for name in sorted(set(map(family, languages)))}
    contests = [list(members.values()), *[[[x] for x in own] for own in members.values()]]
    duels = [(a, b) for classes in contests for a, b in combinations(classes, 2)]
    sides = np.array([[(x in a) - (x in b) for a, b in duels] for x in languages], np.float32).reshape(len(languages), len(duels))
    weights, offsets = _fit(rows, moments, sides)
    made = []
    for names, classes in zip([list(members), *members.values()], contests):
        pairs, start = list(combinations(range(len(classes)), 2)), sum(len(x.pairs) for x in made)
        made.append(Duels(names, pairs, weights[start:start + len(pairs)], offsets[start:start + len(pairs)]))
    return LanguageModel(made[0], dict(zip(members, made[1:])))


def _fit(rows: DataFrame, moments: dict[str, Moments], sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of one support vector machine for each column of ``sides``.

    ``sides`` has a row for each language: 1 or -1 where a machine tells it from others, else 0.
    The machines minimise their squared hinge loss by gradient steps of Barzilai and Borwein's
    length, over frequencies that are scaled to the same spread.
    """
    place = {language: i for i, language in enumerate(moments)}
    share = np.abs(sides) / np.abs(sides).sum(0) / np.array([[x.count] for x in moments.values()])
    center = np.mean([x.mean for x in moments.values()], 0)
    spread = np.sqrt(np.maximum(np.mean([x.square for x in moments.values()], 0) - center ** 2, 0))
    scale = np.divide(1, spread, where=spread > 1e-7, out=np.zeros(BUCKETS))

    def unscaled(machines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = machines[:, 1:] * scale
        return weights, machines[:, 0] - weights @ center

    def loss_and_slope(machines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, offsets = unscaled(machines)
        columns = weights.T.astype(np.float32)

        def measure(langs: np.ndarray, found: np.ndarray) -> dict[str, np.ndarray]:
            rows_of = [place[language] for language in langs]
            side, missing = sides[rows_of], np.maximum(0, 1 - sides[rows_of] * (found @ columns + offsets))
            pull = share[rows_of] * side * missing
            totals = np.column_stack([(pull * side * missing).sum(0), pull.sum(0), pull.T.astype(np.float32) @ found])
            return {str(k): total for k, total in enumerate(totals)}

        totals = _totals(rows, measure)
        loss, pull, pulls = np.split(np.array([totals[str(k)] for k in range(len(machines))]), [1, 2], axis=1)
        slope = -2 * np.column_stack([pull, (pulls - pull * center) * scale])
        slope[:, 1:] += PENALTY * machines[:, 1:]
        return loss[:, 0] + PENALTY / 2 * (machines[:, 1:] ** 2).sum(1), slope

    machines = np.zeros((sides.shape[1], BUCKETS + 1))
    best, lowest = machines.copy(), np.full(len(machines), np.inf)
    length, before = np.full(len(machines), 0.5 / BUCKETS), None
    for _ in range(STEPS if len(machines) else 0):
        loss, slope = loss_and_slope(machines)
        best[loss < lowest], lowest = machines[loss < lowest], np.minimum(loss, lowest)
        if before is not None:
            moved, turned = machines - before[0], slope - before[1]
            along = (moved * turned).sum(1)
            length = np.divide((moved * moved).sum(1), along, where=along > 0, out=length.copy())
        before, machines = (machines, slope), machines - length[:, None] * slope
    return unscaled(best)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from the whole text alone.

    A null text or one without a letter is ``und`` with score 0. Rows that
    repeat a ``doc_id`` are predicted each by itself, and other columns are
    ignored.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_recogniser(labelled: DataFrame) -> Recogniser:
    """Learn the languages, and from all ``held_out`` documents how unlike its profile a text in each may be.

    The least likeness lies half way to the nearest other language, or lower if
    the language's own documents vary more, so that clean documents stay. Half
    the usual share of letters is enough. Documents that are taken for another
    language than their own don't count. A language without held-out documents
    has the lowest bounds of the others. Measures are rounded, so that few distinct
    ones have to be counted for their percentiles.
    """
    held = held_out(F.col("doc_id"))
    rows = _stored_frequencies(_usable(labelled.where(~held)))
    moments = _moments(rows)
    model, profiles = _learn(rows, moments), {language: Profile.of(x.mean) for language, x in moments.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = []
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = frequencies(text)
                if model.families is not None and model.decide(found)[0] == language:
                    measured += [(language, name, round(profile.likeness(found, len(text.encode())), 3), round(1 - found[0], 3)) for name, profile in profiles.items()]
            kinds = [pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = zip(*measured) if measured else [[]] * 4
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["lang", "profile", "likeness", "lettered"])

    measured = _usable(labelled.where(held)).select("lang", "text").mapInArrow(measure, "lang string, profile string, likeness double, lettered double")
    low_and_middle = [F.percentile(x, F.array(F.lit(0.01), F.lit(0.5))).alias(x) for x in ("likeness", "lettered")]
    found = {(row.lang, row.profile): row for row in measured.groupBy("lang", "profile").agg(*low_and_middle).collect()}
    least = {}
    for language in {own for own, _ in found}:
        low, middle = found[language, language].likeness
        others = [(middle + row.likeness[1]) / 2 for (own, profile), row in found.items() if profile == language != own]
        least[language] = (min(0.0, low - (middle - low) / 2, max(others, default=0.0)), found[language, language].lettered[0] / 2)
    if least:
        lowest = tuple(map(min, zip(*least.values())))
        least = {language: least.get(language, lowest) for language in profiles}
    return Recogniser(model, profiles, least)


def keep_recognised(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, in a language that the labelled ones among them teach."""
    known = train_recogniser(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known.recognises(text.as_py()) for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
