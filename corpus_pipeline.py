"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the stage before it kept, and
returns the columns of ``documents``, further ones included whatever their names; the last returns
the pieces of the training sequences. In every stage a null text counts as empty, repeated rows are
rows of their own, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm import jaccard, mixing, packing, personal_data, quality
from velostream.llm.tables import read_table, written
from velostream.llm.tokens import default_tokenizer

ROW = "whole row"  # a document with all its columns, out of the way of those that the operators add


def _rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The documents as structs in the column ROW, beside copies of a few columns."""
    return docs.select(*columns, F.struct(*docs.columns).alias(ROW))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or a learned quality rule.

    The documents are written with their statistics, so that the rules can be learned from some of them
    and then applied to all in one scan. A document without doc_id is judged like any other.
    """
    measured = written(quality.text_statistics(_rows(docs, "doc_id", "text"), f"`{ROW}`"), "measured-documents")
    rules = quality.rules_from_labels(measured.drop(ROW), read_table(spark, tables_dir, "labels"))
    return quality.apply_rules(measured, rules).filter("kept").select(f"`{ROW}`.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Documents without doc_id or without words are in no group and stay.
    """
    groups = jaccard.similar_documents(docs)
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    # Documents are shuffled by their id at every size of the table.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; a null text stays null."""
    text = personal_data.redacted(F.col("text"), F.col("spans"))
    found = personal_data.find_personal_data(_rows(docs, "text")).withColumn("text", text)
    row = F.col(f"`{ROW}`").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return found.select(row.alias(ROW)).select(f"`{ROW}`.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Documents without a source are a source of their own. Rows that repeat a doc_id are taken equally often.
    """
    copies = mixing.mix_sources(mixing.document_sizes(docs)).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.withColumnRenamed("doc_id", "of").filter("copies > 0")
    taken = _rows(docs, "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("of")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(f"`{ROW}`.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the token ids of all documents into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
