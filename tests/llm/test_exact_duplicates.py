import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stopwise.llm import exact_duplicates
from tests.llm.rows import ODD, documents

UPPER_TO_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(UPPER_TO_LOWER)].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def found(docs):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.find_duplicates(docs).collect()}


@pytest.mark.parametrize("bits", [64, exact_duplicates.BITS])
def test_equals_grouping_whole_texts(spark, monkeypatch, bits):
    """Also when nearly all values share their bits."""
    monkeypatch.setattr(exact_duplicates, "BITS", bits)
    draw = random.Random(1)
    head = "x" * exact_duplicates.HEAD
    texts = [*ODD, "É", "é", "ABC", "abc", "aBc É", "abc É", head + "A", head + "a", head + "b", head.upper() + "B"]
    texts += [draw.choice(["", head]) + "".join(draw.choices("aAb", k=draw.randrange(4))) for _ in range(200)]
    assert found(documents(spark, texts)) == expected(texts)


def test_keeps_other_columns_and_repeated_rows(spark):
    docs = documents(spark, ["a", "A", None, "b"]).withColumns({c: F.lit("x") for c in ("row", "size", "head", "hash", "kept", "again", "word")})
    twice = exact_duplicates.find_duplicates(docs.unionByName(docs))
    assert set(twice.columns) == set(docs.columns) - {"text"} | {"keep_id", "group_size", "kept"}
    rows = sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.size) for r in twice.collect())
    assert rows == sorted([(0, 1, 4, False, "x"), (1, 1, 4, True, "x"), (2, 2, 2, True, "x"), (3, 3, 2, True, "x")] * 2)
    assert exact_duplicates.find_duplicates(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled(spark):
    docs = documents(spark, ["a", "b"])
    plan = exact_duplicates.find_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "text#" not in plan
