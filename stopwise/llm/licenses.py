"""Find licence notices and whole licence texts in documents by voting on diagonals.

All runs of neighbouring words of the documents are joined by their hashes to the
runs of known wordings: two words for phrases and notices, five for whole licence
texts. A run at word ``d`` of a document and word ``t`` of a wording votes for the
diagonal ``d - t``, the place where the wording would start. Words that were added
or left out shift the votes to a neighbouring diagonal; such diagonals are merged.
At last the words of the span are compared with those of the wording. Everything is a
DataFrame expression.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

#: The shortest sign of a licence: these words, one after the other.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Wording by which licences are announced or granted.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "it under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
#: Whole licence texts, in files named by label and version.
LICENSE_TEXTS = Path(__file__).with_name("license_texts")
#: Words in a run: in phrases and notices, and in whole texts.
SHORT_RUN, LONG_RUN = 2, 5
#: Share of the runs of a notice, and of a whole text, that a span must have. Half a licence is still one.
NOTICE_COVERAGE, TEXT_COVERAGE = 0.75, 0.35
#: Share of a wording's words that a span may change, add or leave out between its ends.
CHANGED = 0.2
#: A word is made of letters, digits and everything beyond ASCII, after lower-casing A-Z.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT = ["doc_id", "text_hash"]
_WORDING = ["wording", "label", "exact", "run", "n_runs"]


def words(text: Column) -> Column:
    """A text's words with A-Z in lower case.

    ``lower`` also changes letters beyond ASCII, which no wording has. Only the
    Kelvin sign would become an ASCII letter, so it is replaced before.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _runs(found: Column, length: int) -> Column:
    """The hash of the run of words that starts at each word, as far as whole runs go."""
    hashes = F.transform(found, lambda word, i: F.xxhash64(word, *(F.get(found, i + k) for k in range(1, length))))
    return F.slice(hashes, 1, F.greatest(F.size(found) - (length - 1), F.lit(0)))


def _letters(found: Column) -> Column:
    """One letter for each word, so that texts can be compared word by word; two words share one by a chance of 1 to 20,992."""
    codes = F.transform(found, lambda word: F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(word), F.lit(20992))))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _wordings(docs: DataFrame, license_texts: Path) -> DataFrame:
    """Every phrase, notice and licence text with its words."""
    whole = [(path.read_text(), path.stem.split("-")[0]) for path in sorted(license_texts.glob("*.txt"))]
    rows = [(text, label, True, SHORT_RUN) for text, label in PHRASES.items()]
    rows += [(text, label, False, SHORT_RUN) for text, label in NOTICES.items()]
    rows += [(text, label, False, LONG_RUN) for text, label in whole]
    table = docs.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                              "wording int, wording_text string, label string, exact boolean, run int")
    split = table.select("wording", "label", "exact", "run", words(F.col("wording_text")).alias("known"))
    return split.withColumn("n_runs", F.size("known") - F.col("run") + 1)


def find_licenses(docs: DataFrame, license_texts: Path = LICENSE_TEXTS) -> DataFrame:
    """The licence notices and texts of every document.

    Returns ``doc_id``, ``n_words``, ``spans`` (``first_word``, ``last_word``,
    ``label``, ``coverage`` and ``exact``, by place). ``exact`` marks the
    phrases, whose words all stand one after the other. ``license_texts`` is a
    folder with a file for each licence; its texts are sent to every executor, so
    it should hold some megabytes at most.

    A null text is empty. Rows repeated whole are one document; rows that share
    only a ``doc_id`` are searched each by itself. Other columns are ignored and
    an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    wordings = _wordings(docs, license_texts)
    known = wordings.select(*_WORDING, F.posexplode(
        F.when(F.col("run") == SHORT_RUN, _runs(F.col("known"), SHORT_RUN)).otherwise(_runs(F.col("known"), LONG_RUN))).alias("t", "hash"))
    # Runs of both lengths of a word have the same place in the document.
    places = texts.select(*_DOCUMENT, words(F.col("text")).alias("w")).select(*_DOCUMENT, F.posexplode(
        F.arrays_zip(_runs(F.col("w"), SHORT_RUN).alias("short"), _runs(F.col("w"), LONG_RUN).alias("long"))).alias("d", "at"))
    runs = places.select(*_DOCUMENT, "d", F.explode(F.array("at.short", "at.long")).alias("hash"))
    votes = (runs.join(F.broadcast(known), "hash").groupBy(*_DOCUMENT, *_WORDING, (F.col("d") - F.col("t")).alias("diagonal"))
             .agg(F.count_distinct("d").alias("votes"), F.min("d").alias("first"), F.max("d").alias("last"))
             # Common phrases of licences stand on diagonals of their own, all over a long text.
             .where(F.col("votes") >= F.when(F.col("exact"), F.col("n_runs")).otherwise(F.least(F.col("n_runs") / 64, F.lit(4)))))
    by_place = Window.partitionBy(*_DOCUMENT, "wording").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.when(F.col("exact"), 0).otherwise(F.floor(F.col("n_runs") / 4))
    end = lambda place: F.struct(F.col(place).alias("d"), (F.col(place) - F.col("diagonal")).alias("t"))
    merged = (votes.withColumn("group", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_place))
              .groupBy(*_DOCUMENT, *_WORDING, "group")
              .agg(F.sum("votes").alias("votes"), F.min(end("first")).alias("first"), F.max(end("last")).alias("last")))
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("n_runs"))
    likely = merged.where((coverage >= F.when(F.col("run") == SHORT_RUN, NOTICE_COVERAGE).otherwise(TEXT_COVERAGE)) & (F.col("last.t") >= F.col("first.t")))
    span = F.struct(F.col("first.d").alias("first_word"), (F.col("last.d") + F.col("run") - 1).alias("last_word"), "label",
                    coverage.alias("coverage"), "exact", "wording", F.col("first.t").alias("from"), (F.col("last.t") + F.col("run")).alias("to"))
    # Stored, the spans have a known size: while it is small they are sent to the texts, which then aren't shuffled.
    candidates = stored(likely.groupBy(*_DOCUMENT).agg(F.collect_list(span).alias("candidates")), "license-spans")
    letters = F.create_map(*(F.lit(x) for row in wordings.select("wording", _letters(F.col("known"))).collect() for x in row))

    def same_words(span: Column) -> Column:
        expected = F.substring(F.element_at(letters, span["wording"]), span["from"] + 1, span["to"] - span["from"])
        there = F.slice("w", span["first_word"] + 1, span["last_word"] - span["first_word"] + 1)
        allowed = F.floor((span["to"] - span["from"]) * CHANGED).cast("int")
        return span["exact"] | (F.call_function("levenshtein", _letters(there), expected, allowed) >= 0)

    read = texts.join(candidates, _DOCUMENT, "left").select(*_DOCUMENT, words(F.col("text")).alias("w"), "candidates")
    spans = F.transform(F.filter(F.coalesce("candidates", F.array()), same_words), lambda span: span.dropFields("wording", "from", "to"))
    return (read.select(*_DOCUMENT, F.size("w").cast("long").alias("n_words"), F.sort_array(spans).alias("spans"))
            .dropDuplicates(_DOCUMENT).drop("text_hash"))
