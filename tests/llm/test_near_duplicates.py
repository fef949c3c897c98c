import random
import re

import pytest
import xxhash

from stopwise.llm import near_duplicates
from tests.llm.rows import ODD, documents


def fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition(spark):
    got = {r.doc_id: r.fingerprint % 2**64 for r in near_duplicates.fingerprints(documents(spark, ODD)).collect()}
    assert got == {i: fingerprint(t) for i, t in enumerate(ODD)}


def grouped(values):
    root = list(range(len(values)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("crowded", [2, 500])
def test_links_reach_everything_within_two_bits(spark, monkeypatch, crowded):
    # Chains and clouds of fingerprints around few centres, in small and in crowded lists.
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    draw = random.Random(5)
    values = []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(14):
            values.append(value)
            value ^= sum({1 << draw.randrange(64) for _ in range(draw.choice([0, 1, 2, 2, 3]))})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in {*values}]
    distinct = spark.createDataFrame(signed, "fingerprint long")
    roots = {r.node: r.root for r in near_duplicates.components(near_duplicates._links(distinct, 2)).collect()}
    mine = [roots.get(v, v) for v, in signed]
    want = grouped([v % 2**64 for v, in signed])
    assert len(set(zip(mine, want))) == len(set(mine)) == len(set(want))


def test_groups_are_named_by_their_smallest_document(spark):
    texts = [*ODD, "one two three four five", "One  two three\nfour five"]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    want = grouped([fingerprint(t) for t in texts])
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))
    docs = documents(spark, texts)
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want))
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(200, 100), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in near_duplicates.components(edges).collect()}
    assert all(roots.get(i, i) == 0 for i in range(71)) and roots[200] == 100
