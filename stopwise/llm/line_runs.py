"""Delete later copies of runs of lines that repeat within or between documents.

Lines become identifiers, and a document a sequence of them. A suffix array over
all sequences is built by prefix doubling: suffixes are ranked by their first
line, then by two, four and more lines, each time from the ranks of the two
halves. Suffixes that nothing else begins like are dropped on the way.

Suffixes with a common prefix are neighbours in that order, and two ranks, of the
prefix's first and last power of two of lines, name their interval. For each
line the intervals of the shortest runs of ``RUN_WORDS`` words that begin and end
there are looked up. Together these runs cover every maximal repeated run of so
many words, no matter how long it is, and no suffix must be ranked by more than
``RUN_WORDS`` lines. The first place in an interval stays; the others go.

Everything is a DataFrame expression. Every round is kept in the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

#: Words of a run that counts as repeated; shorter common lines stay.
RUN_WORDS = 50

_DOC = ["doc_id", "text_hash"]
_SPACES = " \t\n\v\f\r"


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _lines(docs: DataFrame, run_words: int) -> DataFrame:
    """Every line with a word: its number ``at`` in the text, its place ``i`` in the sequence, and its shortest runs.

    ``ahead`` lines from here on, and ``back`` lines up to here, have at least
    ``run_words`` words; both are 0 where the document has too few. Words are set
    apart by ASCII white space, which doesn't count at a line's ends.
    """
    trimmed = lambda line: F.trim(line, F.lit(_SPACES))
    numbered = F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(trimmed(line)).alias("line"),
        F.size(F.array_remove(F.split(trimmed(line), r"[\x20\x09-\x0D]+"), "")).cast("long").alias("words")))
    lines = (docs.where("text is not null").select(F.col("doc_id").cast("long"), _text_hash(), F.posexplode(
        F.filter(numbered, lambda line: line["words"] > 0)).alias("i", "line"))
        .select(*_DOC, "i", "line.*").repartition(*_DOC).dropDuplicates([*_DOC, "i"]))
    by_line = Window.partitionBy(*_DOC).orderBy("i")
    summed = lines.withColumn("upto", F.sum("words").over(by_line)).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy(*_DOC).orderBy("before").rangeBetween(0, run_words - 1)
    back = Window.partitionBy(*_DOC).orderBy("upto").rangeBetween(1 - run_words, 0)
    enough = lambda w: F.when(F.sum("words").over(w) >= run_words, F.count("*").over(w)).otherwise(0).cast("int")
    return summed.select(*_DOC, "i", "at", "line", enough(ahead).alias("ahead"), F.last("at").over(ahead).alias("ahead_at"),
                         enough(back).alias("back"), F.first("at").over(back).alias("back_at"))


def _ranked(prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """Rank the suffixes by ``keys``; those that stand alone are left out.

    The distinct keys are sorted over all partitions, so ranks follow their order
    and equal keys have the same one.
    """
    order = (prefixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
             .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("rank", F.monotonically_increasing_id()))
    return stored(prefixes.join(stored(order, "line-ranks"), keys).select(*_DOC, "i", "rank"), "line-suffixes")


def _suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """``rank`` of the suffix at ``i`` among all suffixes by its first ``2 ** level`` lines, for each level needed."""
    levels = [_ranked(lines.select(*_DOC, "i", "line"), ["line"])]
    while 2 ** len(levels) <= longest and not levels[-1].isEmpty():
        half = 2 ** (len(levels) - 1)
        second = levels[-1].select(*_DOC, (F.col("i") - half).alias("i"), F.col("rank").alias("second"))
        levels.append(_ranked(levels[-1].withColumnRenamed("rank", "first").join(second, [*_DOC, "i"]), ["first", "second"]))
    return reduce(DataFrame.unionByName, [ranks.withColumn("level", F.lit(k)) for k, ranks in enumerate(levels)])


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``removed``, the ranges of line numbers (``first``, ``last``, from 0) to delete.

    Copies are ordered by ``doc_id`` and line, and the first one stays. Where a
    run overlaps its own first copy, only the lines beyond that are deleted.
    """
    lines = stored(_lines(docs, run_words), "lines")
    runs = lines.where("ahead > 0").select(*_DOC, "i", F.col("ahead").alias("size"), F.col("at").alias("first"), F.col("ahead_at").alias("last")).unionByName(
        lines.where("back > 0").select(*_DOC, (F.col("i") - F.col("back") + 1).alias("i"), F.col("back").alias("size"),
                                       F.col("back_at").alias("first"), F.col("at").alias("last"))).distinct()
    longest = lines.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    ranks = _suffix_ranks(lines, longest)
    level = F.floor(F.log2("size")).cast("int")
    runs = runs.withColumn("level", level).withColumn("tail", (F.col("i") + F.col("size") - F.pow(F.lit(2), level)).cast("int"))
    tails = ranks.select(*_DOC, F.col("i").alias("tail"), "level", F.col("rank").alias("tail_rank"))
    named = stored(runs.join(ranks, [*_DOC, "i", "level"]).join(tails, [*_DOC, "tail", "level"]), "line-runs")
    interval = ["size", "rank", "tail_rank"]
    place = F.struct(*_DOC, "first", "last")
    first = named.groupBy(*interval).agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = (F.col("kept.doc_id") == F.col("doc_id")) & (F.col("kept.text_hash") == F.col("text_hash"))
    later = (named.join(first, interval).withColumn("first", F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")))
             .where("first <= last").select(*_DOC, "first", "last"))
    return _merged(later)


def _merged(ranges: DataFrame) -> DataFrame:
    """Join the ranges of each document that overlap or touch."""
    before = Window.partitionBy(*_DOC).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*_DOC).orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (ranges.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(upto))
            .groupBy(*_DOC, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed")))


def delete_repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The documents without later copies of repeated runs, and the ranges of ``removed_lines``.

    All rows and columns stay; a text of which nothing is left becomes empty,
    and a null text stays null. Rows repeated whole are one document and change
    alike. Documents that share only a ``doc_id`` are ordered by a hash of their
    text. Lines without a word never begin or end a run. An input column
    ``removed_lines`` is replaced.
    """
    runs = repeated_runs(docs, run_words).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash", "removed": "_removed"})
    joined = docs.join(runs, (F.col("doc_id").cast("long") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left")
    removed = lambda at: F.exists("_removed", lambda part: at.between(part["first"], part["last"]))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, at: ~removed(at)), "\n")
    return (joined.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(left))
            .select(*[c for c in docs.columns if c != "removed_lines"], F.coalesce("_removed", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_lines")))
