"""Small helpers of the tests in this folder."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="web"):
    """A documents table from a list of texts, or of (doc_id, text)."""
    rows = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in rows], DOCUMENTS)
