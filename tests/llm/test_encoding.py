import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopwise.llm import arrow_sequences, packing, token_counts
from stopwise.llm.encoding import encoder, pieces
from tests.llm.rows import ODD, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXT = st.lists(st.sampled_from([*"abTHE'stll019.,!?éß́ΣİK \xa0\x1c\x85\n\t\r", *" " * 12, "\n", "\n", "***", ".\n", "\u0958", "<|endoftext|>", " the"]), max_size=60).map("".join)


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(text=TEXT)
def test_pieces_encode_like_the_whole_text(path, text):
    assert "".join(pieces(text)) == text
    whole = _whole(path).encode(text, add_special_tokens=False).ids
    e = encoder(path)
    assert np.frombuffer(e.encode(text), e.dtype).tolist() == whole


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_a_long_list_of_words_encodes_like_the_whole_text(path):
    text = "words: a" + "".join(f"\nw{i}" for i in range(5000))
    e = encoder(path)
    assert np.frombuffer(e.encode(text), e.dtype).tolist() == _whole(path).encode(text, add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(text=TEXT)
def test_counts_equal_the_tokenizer(text):
    assert _counter().count(text) == len(_whole(BYTES).encode(text, add_special_tokens=False).ids)


_KEPT = {}


def _whole(path):
    if path not in _KEPT:
        _KEPT[path] = Tokenizer.from_file(path)
    return _KEPT[path]


def _counter():
    if "counter" not in _KEPT:
        _KEPT["counter"] = token_counts.Counter(BYTES)
    return _KEPT["counter"]


def test_token_counts_of_odd_rows(spark):
    docs = documents(spark, ODD)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, BYTES).collect()}
    assert got == {i: (len((t or "").encode()), len(_whole(BYTES).encode(t or "").ids)) for i, t in enumerate(ODD)}
    assert token_counts.count_tokens(docs.limit(0), BYTES).count() == 0


def _ids(path, text, end):
    return np.array([*_whole(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_arrow_sequences_round_trip(spark, scratch):
    texts = [*ODD, "many words here " * 4000]
    docs = documents(spark, texts).repartition(5)
    arrow_sequences.write_sequences(docs, f"file://{scratch}/a", BYTES, 2, length=16)
    rows = arrow_sequences.read_documents(spark, f"file://{scratch}/a").orderBy("doc_id").collect()
    at = 0
    for row, text in zip(rows, texts, strict=True):
        ids = _ids(BYTES, text, 2)
        assert (row.start, bytes(row.ids)) == (at, ids.tobytes())
        at += len(ids)
    shards = spark.read.parquet(f"file://{scratch}/a/shards").collect()
    for shard in shards:
        table = arrow_sequences.open_sequences(shard.sequences)
        assert table.schema.field("ids").type.list_size == table.schema.field("mask").type.list_size == 16
        assert sum(x.values.true_count for x in table["mask"].chunks) == shard.n_tokens
        assert len(table) == -(-shard.n_tokens // 16)


def test_arrow_sequences_of_an_empty_table(spark, scratch):
    arrow_sequences.write_sequences(documents(spark, ["x"]).limit(0), f"{scratch}/b", BYTES, 2)
    assert arrow_sequences.read_documents(spark, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("window", [8, 64, 2048])
def test_packing_places_every_id_once_without_padding(spark, window):
    texts = [*ODD, *(f"the {a} cat sat on mat {b} and {a} {b}" * (1 + b) for a in ("red", "blue", "green") for b in range(9))]
    rows = packing.pack_documents(documents(spark, texts), WORDS, 1, window).collect()
    pieces_of, sequences = {}, {}
    for r in rows:
        pieces_of.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces_of[i], key=lambda r: r.start)
        ids = _ids(WORDS, text, 1)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert [r.offset for r in own] == [0, *ends[:-1]]
        assert ends[-1] <= window and ends[-1] & (ends[-1] - 1) == 0


def test_packing_puts_related_documents_together(spark):
    topics = ["volcano lava ash magma crater", "violin sonata tempo opera choir", "goal striker penalty referee league"]
    texts = [" ".join(topics[i % 3].split() * 5) + f" {i}" for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts).coalesce(1), WORDS, 1, 128).collect()
    mixed = sum(len({r.doc_id % 3 for r in rows if r.sequence_id == s}) > 1 for s in {r.sequence_id for r in rows})
    assert mixed <= 4


def test_neighbours_are_ranked_by_every_term_of_a_long_document():
    # Document 0 has 40 heavier terms in common with document 1, and only its last one with document 2.
    texts = [[*range(40), *range(40), 99], [*range(40)], [99, 50]]
    terms = packing._Terms(packing.pa.array([np.array(t, "<u2").tobytes() for t in texts], packing.pa.binary()), np.dtype("<u2"))
    having = np.bincount(terms.term, minlength=100)
    scores = packing._Index(terms, packing._Weights(np.dtype("<u2"), having, 3, terms.lengths.mean())).scores(0)
    assert scores[1] > scores[2] > 0


def test_packing_of_an_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), WORDS, 1).count() == 0
