import random

import numpy as np
from pyspark.sql import functions as F

from stopwise.llm import language
from tests.llm.rows import ODD, documents

WORDS = {
    "de": "der die und ist nicht ein mit auf werden schön zwischen haben",
    "nl": "de het een van niet met op worden mooi tussen hebben zijn",
    "es": "el los que una con para muy entre hacer niño está pero",
    "it": "il che gli una con per molto tra fare bambino della sono",
    "el": "και το να είναι με για από στην που δεν",
}


def test_held_out_documents_are_recognised(spark):
    draw = random.Random(2)
    labels = [draw.choice(sorted(WORDS)) for _ in range(400)]
    texts = [" ".join(draw.choice(WORDS[x].split()) for _ in range(25)) for x in labels]
    docs = documents(spark, texts, lang=labels)
    test = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~test), sample=60)
    rows = language.predict(docs.where(test).drop("lang", "source"), model).collect()
    assert len(rows) > 60 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == labels[r.doc_id] for r in rows) >= 0.95 * len(rows)
    assert set(model.languages) == {"germanic", "romance", "el"}
    odd = {r.doc_id: r.lang_pred for r in language.predict(documents(spark, [*ODD, "123 #!"]), model).collect()}
    assert [odd[i] for i in (0, 1, 2, 3, len(ODD))] == ["und"] * 5 and odd[4] != "und"
    mixed = documents(spark, [*texts, None, "123"], lang=[*labels, "de", None])
    left = language.keep_recognised(mixed)
    assert left.columns == mixed.columns and {r.doc_id for r in left.collect()} == set(range(400))


def test_documents_in_a_language_that_was_not_learned_are_dropped(spark):
    # Made-up texts; those without a label are Dutch, which no labelled document teaches, or hardly have a letter.
    draw = random.Random(3)
    labels = [draw.choice(["de", "es", "it", "el"]) for _ in range(400)]
    write = lambda language: " ".join(draw.choice(WORDS[language].split()) for _ in range(25))
    others = [write("nl") for _ in range(40)] + ["12 ### a 99 --- 42"]
    docs = documents(spark, [*map(write, labels), *others], lang=[*labels, *[None] * len(others)])
    assert {r.doc_id for r in language.keep_recognised(docs).collect()} == set(range(400))


def test_every_labelled_document_is_learned_from(spark):
    # Made-up texts of random words.
    draw = random.Random(4)
    texts = [" ".join(draw.choice(WORDS["de"].split()) for _ in range(5)) for _ in range(1500)]
    docs = documents(spark, texts, lang=["de"] * len(texts))
    learned = [r.text for r in docs.where(~language.held_out(F.col("doc_id"))).collect()]
    expected = language.Profile.of(np.mean([language.frequencies(text) for text in learned], 0))
    assert len(learned) > 1000
    assert np.allclose(language.train_recogniser(docs).profiles["de"].weights, expected.weights, atol=2e-3)


def test_without_labels_no_language_is_known(spark):
    docs = documents(spark, ["some text", None])
    assert {r.lang_pred for r in language.predict(docs, language.train(docs)).collect()} == {"und"}
    one = language.train(documents(spark, ["some text", "more"], lang=["en", "en"]))
    assert [(r.lang_pred, r.score) for r in language.predict(docs, one).orderBy("doc_id").collect()] == [("en", 1.0), ("und", 0.0)]
