import random
import re

from pyspark.sql import functions as F

from stopwise.llm import licenses
from tests.llm.rows import ODD, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(found)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(1)
    vocabulary = ["MIT", "license", "License,", "apache", "general", "public", "LICENSE", "x", "é"]
    texts = [*ODD, "MIT Licenſe", "mit Kicense", *(" ".join(draw.choice(vocabulary) for _ in range(draw.randrange(80))) for _ in range(60))]
    docs = documents(spark, texts)
    rows = licenses.find_licenses(docs.unionByName(docs.where("doc_id > 50"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, sorted((s.first_word, s.label) for s in r.spans if s.exact)) == places(texts[r.doc_id])
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_with_small_changes(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    texts = [f"start here {grant} software and more", f"{grant} great software", "permission is granted to any person", "Licensed under CC BY-NC 4.0."]
    rows = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, texts)).select(
        "doc_id", F.transform("spans", lambda s: s["label"]).alias("labels")).collect()}
    assert rows == {0: ["mit"], 1: ["mit"], 2: [], 3: ["cc-by-nc"]}


def test_no_python_runs_on_the_executors(spark):
    plan = licenses.find_licenses(documents(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def _labels(spark, texts):
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    return {r.doc_id: [(s.label, s.first_word, s.last_word) for s in r.spans if not s.exact] for r in rows}


def test_whole_shortened_and_edited_texts_are_found(spark):
    draw = random.Random(2)
    whole = {path.stem: WORD.findall(path.read_text().lower()) for path in licenses.LICENSE_TEXTS.glob("*.txt")}
    prose = [draw.choice(["the", "terms", "of", "this", "license", "software", "and", "copy", "work", "rights"]) for _ in range(3000)]
    texts, expected = [" ".join(prose)], [None]
    for name, text in sorted(whole.items()):
        edited = [word for i, word in enumerate(text) for word in (["changed"] if i % 29 == 7 else [] if i % 41 == 3 else [word])]
        for version in (text, text[:len(text) * 3 // 5], edited):
            texts.append(" ".join(prose[:50] + version + prose[50:90]))
            expected.append((name.split("-")[0], 50, 50 + len(version) - 1, 40 if version is edited else 8))
    found = _labels(spark, texts)
    assert found[0] == []
    for i, (label, first, last, off) in enumerate(expected[1:], 1):
        assert any(l == label and abs(a - first) <= off and abs(b - last) <= off for l, a, b in found[i]), (i, label, first, last, found[i])


def test_words_in_another_order_are_no_licence(spark):
    text = WORD.findall((licenses.LICENSE_TEXTS / "mit.txt").read_text().lower())
    parts = [text[i:i + 12] for i in range(0, len(text), 12)]
    random.Random(3).shuffle(parts)
    assert not [s for s in _labels(spark, [" ".join(word for part in parts for word in part)])[0] if s[2] - s[1] > 30]
