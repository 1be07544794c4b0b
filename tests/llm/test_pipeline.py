"""The corpus pipeline, stage by stage, on small made-up documents."""

import random

import pytest

import corpus_pipeline
from velostream.llm.tables import written

# Further columns that have the names of columns which the operators make.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, of string, copies int, spans string, rule int, kept string"


def _documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", source, len(text or ""), f"of {k}", 7, "s", 1, "k") for k, text, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, scratch):
    pick = random.Random(9)
    texts = [" ".join(f"w{pick.randrange(5000)}" for _ in range(120)) for _ in range(40)]
    rows = [(k, text, pick.choice(["web", "books", None])) for k, text in enumerate(texts)]
    rows += [(100, texts[0], "web"), (101, texts[1] + " more", "web"), (102, "too short", "web"), (103, None, "web"), (104, "a b c " * 50, "web"),
             (None, " ".join(reversed(texts[2].split())), "web"), (105, texts[3][::-1] + " mail a.b@example.org now", "web")]
    folder = f"{scratch}/pipeline"
    _documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_do_their_part_and_keep_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "pipeline-test")
        assert docs.columns == names
        kept[name] = docs.collect()
        assert all(r.of == f"of {r.doc_id}" and (r.copies, r.spans, r.rule, r.kept) == (7, "s", 1, "k") for r in kept[name])
    good = {r.doc_id for r in kept["quality rules"]}
    assert good == {*range(40), 100, 101, 105, None}
    assert {r.doc_id for r in kept["near duplicates"]} == good - {100, 101}
    assert [r.text[-16:] for r in kept["personal data"] if r.doc_id == 105] == ["mail [email] now"]
    assert all(r.n_chars == len(r.text) for r in kept["personal data"])
    assert {r.doc_id for r in kept["source mix"]} <= good
    pieces = corpus_pipeline.run(spark, tables)
    assert pieces.count() > 0


def test_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
