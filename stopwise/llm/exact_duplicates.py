"""Find equal texts by looking at ever more of them.

Texts of different lengths can't be equal, nor can texts that begin differently.
One scan takes the length and a hash of the beginning of each text. Lengths that
occur once are left out first, then beginnings that occur once among the rest.
Only texts that are left are hashed in full, in a second scan.

Texts never leave the task that reads them. The scans learn what repeats from a
fixed number of bits, so their size doesn't grow with the corpus. When two
values share a bit, a text is hashed in vain, and the result is the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

#: Characters at the beginning of a text that the second comparison reads.
HEAD = 1000
#: Bits that tell which values repeat, 64 in each row of a table.
BITS = 1 << 26
#: Groups of at least this part of all copies are joined by broadcast, so there are at most so many.
LARGE_GROUPS = 1000


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _bit(*values: str) -> tuple[Column, Column]:
    """The row and the place in it of the bit that stands for some values."""
    slot = F.pmod(F.xxhash64(*values), F.lit(BITS))
    return F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("place")


def _repeated(rows: DataFrame, values: list[str]) -> DataFrame:
    """The bits of the values that occur in two rows or more, at most ``BITS / 64`` rows."""
    repeated = rows.groupBy(*values).agg(F.count("*").alias("n")).where("n > 1")
    return repeated.select(*_bit(*values)).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))


def _may_repeat(rows: DataFrame, repeated: DataFrame, values: list[str]) -> DataFrame:
    """``rows`` with ``again``, whether their values have a bit among the repeated ones."""
    word, place = _bit(*values)
    return (rows.withColumns({"word": word, "place": place}).join(F.broadcast(repeated), "word", "left")
            .withColumn("again", F.coalesce(F.getbit("bits", F.col("place")) == 1, F.lit(False))).drop("word", "place", "bits"))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """All columns but ``text``, with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are the same after A-Z are lower-cased; a null text
    is an empty one. Of each group of ``group_size`` rows with equal texts that
    with the largest ``doc_id`` is kept, and ``keep_id`` names it. Rows repeated
    whole count one by one and are kept or dropped alike. An empty table gives no
    rows. Input columns with the names of the three new ones are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "keep_id", "group_size", "kept")]
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(*others).alias("row"), text.alias("text"), F.octet_length(text).alias("size"),
                        F.xxhash64(ascii_lower(F.substring(text, 1, HEAD))).alias("head"))
    heads = stored(texts.select("size", "head"), "text-heads")
    same_size = _may_repeat(heads, _repeated(heads, ["size"]), ["size"]).where("again")
    same_head = stored(_repeated(same_size, ["size", "head"]), "repeated-heads")
    hashed = stored(_may_repeat(texts, same_head, ["size", "head"]).select(
        "row", F.when(F.col("again"), F.sha2(ascii_lower(F.col("text")), 256)).alias("hash")), "text-hashes")
    copies = hashed.where("hash is not null")
    groups = stored(copies.groupBy("hash").agg(F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")), "equal-texts")
    large = F.col("group_size") * LARGE_GROUPS >= (groups.agg(F.sum("group_size")).first()[0] or 0)
    # Most copies may belong to a few texts; their rows stay where they are.
    in_large = copies.join(F.broadcast(groups.where(large)), "hash", "left")
    in_small = in_large.where("group_size is null").select("hash", "row").join(groups.where(~large), "hash")
    alone = hashed.where("hash is null").select("hash", "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    found = alone.unionByName(in_large.where("group_size is not null")).unionByName(in_small).select("row.*", "keep_id", "group_size")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
