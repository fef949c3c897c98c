import random
import re

import pytest
from pyspark.sql import functions as F

from stopwise.llm import line_runs
from tests.llm.rows import ODD, documents


def expected(texts, run_words):
    """Compare every line's suffix with all earlier ones, and delete the copies of long enough runs."""
    lines = [(d, at, line.strip(" "), len(line.split())) for d, t in enumerate(texts) for at, line in enumerate((t or "").split("\n")) if line.split()]
    gone = set()
    for i in range(len(lines)):
        for j in range(i):
            n = 0
            while (i + n < len(lines) and lines[i + n][0] == lines[i][0] and lines[j + n][0] == lines[j][0]
                   and lines[i + n][2] == lines[j + n][2]):
                n += 1
            for size in range(n, 0, -1):
                if sum(x[3] for x in lines[i:i + size]) >= run_words:
                    first = max(i, j + size) if lines[i][0] == lines[j][0] else i
                    if first < i + size:
                        gone |= {(lines[i][0], at) for at in range(lines[first][1], lines[i + size - 1][1] + 1)}
                    break
    return [None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (d, at) not in gone) for d, t in enumerate(texts)]


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(spark, seed):
    # Passages from a stock of made-up lines, between lines that stand only once.
    draw = random.Random(seed)
    stock = [" ".join(f"s{i}w{k}" for k in range(draw.choice([1, 2, 3, 5, 9]))) for i in range(24)]
    texts = []
    for d in range(25):
        lines = []
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(stock))
            lines += stock[at:at + draw.randrange(1, 9)] + [f"unique {d} {len(lines)}"] * draw.randrange(2) + [""] * draw.randrange(2)
        texts.append("\n".join(lines))
    rows = line_runs.delete_repeated_runs(documents(spark, texts), run_words=8).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected(texts, 8)


def test_odd_rows_and_whole_copies(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    texts = [*ODD, long_line, "x\n" + long_line + "\ny", long_line, "All rights reserved.", "All rights reserved."]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in line_runs.delete_repeated_runs(docs).collect()}
    n = len(ODD)
    assert [rows[i].text for i in range(len(texts))] == [*ODD, long_line, "x\ny", "", *texts[-2:]]
    assert [tuple(x) for x in rows[n + 1].removed_lines] == [(1, 1)] and rows[0].removed_lines == []
    assert line_runs.delete_repeated_runs(docs.limit(0)).count() == 0
    twice = docs.unionByName(docs)
    assert sorted((r.doc_id, r.text) for r in line_runs.delete_repeated_runs(twice).where("text is not null").collect()) == sorted(
        (i, r.text) for i, r in rows.items() for _ in range(2) if r.text is not None)


def test_any_white_space_sets_words_apart_and_ends_lines(spark):
    table = "\t".join(f"w{i}" for i in range(60))
    rows = line_runs.delete_repeated_runs(documents(spark, [table, "x\r\n" + table + "\t\r\ny"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [table, "x\r\ny"]


def test_no_python_runs_on_the_executors(spark):
    plan = line_runs.delete_repeated_runs(documents(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def test_an_input_column_of_the_same_name_does_no_harm(spark):
    docs = documents(spark, ["one two three", "four"]).withColumn("removed_lines", F.lit("x"))
    assert set(line_runs.delete_repeated_runs(docs).select(docs.columns).columns) == set(docs.columns)
