import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stopwise.llm import phrases
from tests.llm.rows import ODD, documents

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(texts, langs, least, top):
    """Count every phrase of up to four words, and score each in plain arithmetic."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def found(docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


@pytest.mark.parametrize("parts,bits", [(1 << 24, 1 << 20), (200, 512)])
def test_equals_brute_force(spark, monkeypatch, parts, bits):
    """Also with many parts and hardly any bits."""
    monkeypatch.setattr(phrases, "PART_CHARS", parts)
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    draw = random.Random(2)
    stock = ["red", "Red", "É", "é", "x\x1cy", "new york city hall", "of the", "in spite of", "a"] + [f"w{i}" for i in range(12)]
    texts = [*ODD, *("".join(draw.choice(stock) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", "\r"]) for _ in range(draw.randrange(40))) for _ in range(250))]
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    rows = found(documents(spark, texts, lang=langs), least=3, top=25)
    assert rows == expected(texts, langs, 3, 25) and len(rows) == 75 and rows[0][3] > 3


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(random.Random(3).choices(["a", "b", "c.", "d\n"], k=500))
    batch = pa.record_batch([pa.array(["en", "en"]), pa.array([text, text[:90]])], names=["lang", "text"])
    every = np.full((3, 8), 255, np.uint8)

    def counts(step, **sizes):
        for name, value in sizes.items():
            monkeypatch.setattr(phrases, name, value)
        total = Counter()
        for rows in step(iter([batch])):
            for *key, n in zip(*(column.to_pylist() for column in rows.columns)):
                total[tuple(key)] += n
        return total

    whole = counts(phrases._count_candidates(every))
    assert sum(n for (_, size, _), n in whole.items() if size == 1) == len(re.findall("[a-d]", text + text[:90]))
    assert counts(phrases._count_candidates(every), _WORDS_AT_ONCE=7, _SLICE_BYTES=10) == whole
    masses = [rows for step in [phrases._count_parts(3)] for rows in step(iter([batch]))]
    monkeypatch.setattr(phrases, "_COUNTED_AT_ONCE", 20)
    parts = [rows for step in [phrases._count_parts(3)] for rows in step(iter([batch]))]
    assert len(parts) > 5 and sum(pc.sum(r["mass"]).as_py() for r in parts) == sum(pc.sum(r["mass"]).as_py() for r in masses) == sum(
        n for (_, size, _), n in whole.items() if size)


def test_no_texts_and_no_frequent_phrases(spark):
    docs = documents(spark, ["one two", None])
    assert found(docs) == [] and found(docs.limit(0)) == []


@pytest.mark.parametrize("seed", range(5))
def test_summaries_keep_every_frequent_key(seed):
    """In any order of merging, and never with more keys than the capacity."""
    draw = np.random.default_rng(seed)
    keys = draw.zipf(1.2, 20_000).clip(max=5_000).astype(np.uint32)
    least = 40
    capacity = len(keys) // least + 1
    summary, lost = (np.zeros(0, np.uint32), np.zeros(0, np.int64)), 0
    for part in np.array_split(keys, 50):
        *summary, down = phrases.merge(summary, np.unique(part, return_counts=True), capacity)
        lost += down
        assert len(summary[0]) <= capacity
    exact = dict(zip(*np.unique(keys, return_counts=True)))
    kept = dict(zip(*summary))
    assert lost < least and {k for k, n in exact.items() if n >= least} <= {k for k, n in kept.items() if n + lost >= least}
    assert all(exact[k] - lost <= n <= exact[k] for k, n in kept.items())
