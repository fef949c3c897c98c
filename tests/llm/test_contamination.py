import random
import re

from stopwise.llm import contamination
from tests.llm.rows import ODD, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(texts, items, window=10):
    found = []
    wanted = {}
    for item_id, text in items:
        words = WORD.findall(lowered(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words and item_id is not None else ():
            wanted.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    for text in texts:
        words, hit, ids = WORD.findall(lowered(text)), set(), set()
        for size in range(1, window + 1):
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i:i + size])) in wanted:
                    hit |= set(range(i, i + size))
                    ids |= wanted[w]
        found.append((len(words), len(hit), sorted(ids)))
    return found


def check(spark, texts, items, **settings):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = contamination.find_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.items) for r in rows] == expected(texts, items)
    return rows


def test_equals_brute_force_on_few_words(spark):
    # A tiny vocabulary makes chance matches, overlaps and repeats frequent.
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(["A", "b", "é", "d,"]) for _ in range(n))
    texts = [*ODD, *(some(draw.randrange(200)) for _ in range(60))]
    items = [(str(i), some(draw.choice([5, 9, 10, 12, 14]))) for i in range(30)]
    items += [("10", items[3][1]), ("x", items[3][1]), (None, "word"), ("n", None), ("e", " . "), ("s", texts[20][5:60])]
    check(spark, texts, items)


def test_longest_match_and_its_place(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    texts = ["zero one " + passage + " end", passage.upper(), " ".join(f"w{i}" for i in range(9)), "x " + " ".join(f"w{i}" for i in range(5, 25))]
    rows = check(spark, texts, [("p", passage)])
    assert [(r.longest, r.longest_at) for r in rows] == [(40, 2), (40, 0), (0, None), (20, 1)]


def test_many_blocks_and_shards_give_the_same(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = documents(spark, [passage, "nothing", None] * 5)
    benchmark = spark.createDataFrame([(str(i), passage + f" {i}") for i in range(9)], "item_id string, text string")
    usual = contamination.find_contamination(docs, benchmark).orderBy("doc_id").collect()
    words = contamination.Words([b"a b"] * 3)
    assert words.counts.tolist() == [2, 2, 2]
    monkeypatch.setattr(contamination, "BLOCK_ITEMS", 2)
    blocks = contamination._Blocks(_stored(benchmark), 10)
    assert len(list(blocks)) == 5
    row = contamination._search_shard(contamination.pa.array([0]), contamination.Words([passage.encode()]), blocks).to_pylist()[0]
    assert (row["n_hit"], row["items"]) == (usual[0].n_hit, usual[0]["items"]) == (30, [str(i) for i in range(9)])


def _stored(df):
    folder = contamination.new_folder(df.sparkSession, "test-benchmark")
    df.write.parquet(folder)
    return folder


def test_suffix_array_sorts_suffixes():
    import numpy as np

    codes = np.array([random.Random(i // 3).randrange(1, 3) for i in range(300)], np.uint64)
    order = contamination.suffix_array(codes, depth=512)
    suffixes = [codes[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)


def test_affected_documents_go_and_the_others_keep_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = documents(spark, ["clean", "x " + passage, None])
    benchmark = spark.createDataFrame([("p", passage)], "item_id string, text string")
    left = contamination.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]
    assert contamination.remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert contamination.remove_contaminated(docs.limit(0), benchmark).count() == 0
