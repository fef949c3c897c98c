"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits agree in at least
``8 - max_bits`` of their eight bytes. An inverted index lists the fingerprints
under their positional bytes; for each pair that meets in a list the shared
positional bytes are counted, pairs below the guaranteed minimum are dropped,
and the rest are verified bit by bit.

A list for a single byte would hold 1/256 of the corpus. Lists are therefore
kept for sets of four byte positions, chosen so that any two documents within
the distance share at least one whole set. Equal fingerprints are one entry.
Entries of a crowded list are not paired with each other. They are grouped by
what is left of the fingerprint when ``max_bits`` bits are masked, which links
the same fingerprints with a number of rows that grows with the list and not
with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.storage import stored

SEED = 42
#: The sets of byte positions under which fingerprints are listed: two of four neighbouring pairs.
KEYS = [(*a, *b) for a, b in combinations([(0, 1), (2, 3), (4, 5), (6, 7)], 2)]
#: Fingerprints of a list that are compared with each other directly.
CROWDED = 500


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its SimHash ``fingerprint``, a long whose bits are the unsigned value's.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A bit is set if it
    is set in over half of the shingles' hashes. A text of fewer words than
    ``shingle`` is one shingle. A null text or one without words has fingerprint 0.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint long")


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([digest(join(x), SEED) for x in shingles], np.uint64)
    set_in = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 10_000)):
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def shared_bytes(a: Column, b: Column) -> Column:
    """In how many of the eight byte positions two fingerprints agree."""
    different = a.bitwiseXOR(b)
    return sum((F.shiftrightunsigned(different, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a`` > ``b``) of fingerprints within the distance, enough of them to connect each group."""
    posted = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(_mask(key))).alias("bytes"))
        for i, key in enumerate(KEYS)])).alias("k")).select("fingerprint", "k.*")
    sizes = posted.groupBy("key", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(posted.join(sizes, ["key", "bytes"]), "simhash-lists")
    few = (lists.where(F.col("n") <= CROWDED).groupBy("key", "bytes").agg(F.sort_array(F.collect_list("fingerprint")).alias("f"))
           .select(F.explode("f").alias("a"), "f").select("a", F.explode(F.filter("f", lambda x: x < F.col("a"))).alias("b"))
           .where((shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits)
                  & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
    masks = [[sum(1 << bit for bit in bits) for bits in combinations(_free_bits(key), max_bits)] for key in KEYS]
    crowd = (lists.where(F.col("n") > CROWDED)
             .select("fingerprint", "key", F.explode(F.element_at(F.array(*[_longs(m) for m in masks]), F.col("key") + 1)).alias("mask"))
             .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.bitwise_not("mask")).alias("rest")))
    least = crowd.groupBy("mask", "rest").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("a")).where("a > b")
    many = crowd.join(least.select("mask", "rest", "b"), ["mask", "rest"]).where("fingerprint > b").select(F.col("fingerprint").alias("a"), "b")
    return few.unionByName(many).distinct()


def _mask(key: tuple[int, ...]) -> int:
    return int(np.uint64(sum(0xFF << 8 * i for i in key)).astype(np.int64))


def _free_bits(key: tuple[int, ...]) -> list[int]:
    return [bit for bit in range(64) if bit // 8 not in key]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(int(np.uint64(v).astype(np.int64))) for v in values])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is connected to, for every node of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: each node's larger neighbours
    are joined to its smallest one, then its smaller neighbours are. Both steps
    are a grouped minimum and a join, so a node with very many neighbours is no
    heavier than the same rows of many nodes. Each round is written to the
    shared folder.
    """
    edges = stored(edges.select("a", "b").where("a <> b"), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        edges = stored(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Fingerprints of at most ``max_bits`` (up to 2) differing bits are linked,
    those of texts without words too. A document without links is its own
    component. Rows that repeat a ``doc_id`` are kept; each has the component
    of its own text. Other columns are ignored and an empty table gives no rows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the byte sets guarantee a shared list for up to 2 bits")
    sketched = stored(fingerprints(docs, shingle), "simhash")
    distinct = sketched.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = components(_links(distinct, max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    first = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (sketched.join(named.select("fingerprint", "root").join(first, "root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents, with all their columns, without those that have a near duplicate of a smaller ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle, max_bits)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti")
