import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopwise.llm import line_frequency
from tests.llm.rows import ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("ab #\n\t\x1c é漢"), max_size=80))
def test_counts_equal_the_definition(text):
    assert line_frequency.text_counts(text) == expected(text)


def test_odd_rows(spark):
    rows = line_frequency.judge_documents(documents(spark, ODD)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [expected(t or "") for t in ODD]
    assert all(r.base_failed and not r.kept for r in rows)
    assert line_frequency.judge_documents(documents(spark, ODD).limit(0)).count() == 0


def prose(i, n=60):
    return " ".join(f"w{i}x{k}" for k in range(n))


def test_frequent_lines_of_a_host_are_removed_and_depleted_documents_rejected(spark):
    menu = "\n".join(f"Menu entry {k} of this very site with more words" for k in range(8))
    texts = [menu + "\n" + prose(i) for i in range(24)] + [menu + "\nonly this"] + [menu.upper() + "\n" + prose(99)] * 2 + [menu + "\n" + prose(98, 100)]
    hosts = ["a"] * 27 + [None]
    docs = documents(spark, texts, source=hosts)
    rows = line_frequency.judge_documents(docs).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 24 + [False] + [True] * 3
    assert {tuple(r.removed_lines) for r in rows[:27]} == {tuple(range(8))} and rows[27].removed_lines == []
    clean = line_frequency.clean_documents(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {i: texts[i].split("\n")[-1] for i in range(24)} | {
        25: prose(99), 26: prose(99), 27: texts[27]}


def test_a_notice_on_one_long_line_is_frequent(spark):
    notice = prose("notice", 400)
    texts = [notice + "\n" + prose(i) for i in range(24)]
    rows = line_frequency.judge_documents(documents(spark, texts)).collect()
    assert all(r.removed_lines == [0] and r.removed_words == 400 and not r.kept for r in rows)


def test_a_footer_is_frequent_in_a_large_host_too(spark):
    texts = [prose(i) + "\nContact and imprint" * (i < 20) for i in range(4100)]
    rows = line_frequency.judge_documents(documents(spark, texts)).where("removed_words > 0").collect()
    assert {r.doc_id for r in rows} == set(range(20))


def test_copies_of_one_text_are_not_boilerplate(spark):
    text = "\n".join(prose(k, 12) for k in range(6))
    rows = line_frequency.judge_documents(documents(spark, [text] * 40)).collect()
    assert all(r.kept and not r.removed_words for r in rows)


def test_an_input_column_of_the_same_name_does_no_harm(spark):
    docs = documents(spark, ["one two three", "four"]).withColumn("removed_lines", F.lit("x"))
    assert set(line_frequency.clean_documents(docs).select(docs.columns).columns) == set(docs.columns)
