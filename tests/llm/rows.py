"""Small tables of made-up documents with the odd cases that every operator must stand."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, `row` int, text_sha256 string"


def documents(spark, rows, schema=DOCS):
    """(doc_id, text) rows as a documents table with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "made-up", len(t or ""), "x", 7, "y") for i, t in rows], schema)


def odd_documents():
    """Nulls, empty and blank texts, ties, repeated rows and ids, one very long text and one very long word."""
    return [
        (5, "The same words here."), (3, "the SAME words here."), (9, "The same words here."), (9, "The same words here."),
        (None, "the same words here."), (4, None), (6, ""), (7, " \n\t"), (8, "É à la carte"), (10, "é à la carte"),
        (11, "word " * 40_000 + "end."), (12, "x" * 50_000), (13, "a <|endoftext|> b"), (None, None), (14, "One.\nTwo.\nThree."),
    ]
