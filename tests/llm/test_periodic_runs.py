import random

import numpy as np
import pytest

from stopwise.llm import periodic_runs
from tests.llm.rows import ODD, documents


def expected(words):
    """Try every period at every place."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(24, 3 * period):
                runs.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, stop - start, period) for (start, stop), period in runs.items())


def made_up(draw):
    """Words from a small or large stock, with stretches that repeat, some with a period inside the period."""
    words = []
    for _ in range(draw.randrange(1, 6)):
        stock = draw.choice([1, 2, 3, 50, 10_000])
        part = [draw.randrange(stock) for _ in range(draw.choice([1, 2, 5, 9, 15, 16, 17, 24, 25, 26, 60, 130]))]
        if draw.random() < 0.3:
            part = part * draw.randrange(2, 4) + [draw.randrange(stock)]
        words += (part * 12)[:int(len(part) * draw.choice([0.5, 1, 2.9, 3, 3.1, 4.5, 8]))]
    return words


@pytest.mark.parametrize("seed", range(6))
def test_equals_brute_force(seed):
    draw = random.Random(seed)
    texts = [made_up(draw) for _ in range(60)] + [[], [1] * 23, [1] * 24, [1, 2] * 300]
    found = periodic_runs.find_periodic([np.array(text, np.int64) for text in texts])
    assert [tuple(run) for run in found.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in expected(text)]


def test_window_minima():
    values = np.random.default_rng(1).integers(1, 9, 200).astype(np.uint64)
    for width in (1, 2, 3, 7, 8, 200, 201):
        places = {a + i for a in range(len(values) - width + 1) for i in range(width) if values[a + i] == values[a:a + width].min()}
        assert set(periodic_runs.window_minima(values, width).tolist()) == places


def test_texts_are_collapsed(spark):
    long = " ".join(f"w{i}" for i in range(40))
    texts = [*ODD, "x " + "no  no\tyes " * 9 + "no end", "\n".join([long] * 5)]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    plain = [b" ".join((text or "").encode().split()).decode() for text in texts]
    n = len(ODD)
    assert [rows[i].collapsed for i in range(n)] == plain[:n] and not any(rows[i].runs for i in range(n))
    assert [rows[i].n_words for i in range(len(texts))] == [len(text.encode().split()) for text in plain]
    assert (rows[n].collapsed, [tuple(r) for r in rows[n].runs]) == ("x no no yes end", [(1, 28, 3)])
    assert (rows[n + 1].collapsed, [tuple(r) for r in rows[n + 1].runs]) == (long, [(0, 200, 40)])
    assert periodic_runs.collapse_runs(documents(spark, texts).limit(0)).count() == 0
