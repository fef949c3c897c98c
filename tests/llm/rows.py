"""Small made-up documents with the odd rows that every corpus operator must take."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """One row per text, numbered from 0, with columns whose names the operators use themselves."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({
        name: F.lit(name) for name in ("ids", "fingerprint", "rank", "host", "items", "start", "row_id", "text_hash", "w", "page")})


ODD = [None, "", " ", "\n\n", "word", "Word  word\t", "same same same same same same", "ünï © 漢字 x y", "K\x1cb",
       "a" * 5000, "<|endoftext|> in <|endoftext|>", "don't  stop\n \nnow...   ", "word"]
