"""Prepare a training corpus from raw documents: five stages from language check to token ids.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept,
and returns the documents that stay, with the columns of `documents`; the last one writes the
token file and returns its index. `run` writes every stage's result as Parquet under the shared
checkpoint folder and reads it back, so a lost executor costs one stage's tasks at most.

Documents without a doc_id are documents like others, and so are different texts under one
doc_id: each stays or goes by its own text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import decontaminate, language, mixing, neardup, tokenfiles
from clinicflow.llm.texts import read_table
from clinicflow.session import scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a doc_id that only equal rows share; it is never null and sorts by doc_id, missing ones last."""
    return docs.withColumn("doc_id", F.struct(
        F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text", "source", "lang").alias("content")))


def unkeyed(docs: DataFrame) -> DataFrame:
    """The documents as they were before `keyed`."""
    return docs.withColumn("doc_id", F.when(~F.col("doc_id.missing"), F.col("doc_id.id"))).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    The rest get the predicted language as their lang, whatever it was before. If no document
    carries a lang to learn from, every text is rejected as `und`.
    """
    found = language.identify_languages(docs, language.train(docs), keep=COLUMNS)
    return found.where("lang_pred != 'und'").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, once.

    One without a doc_id stays only if its group has none with one.
    """
    docs = keyed(docs)
    kept = neardup.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return unkeyed(docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark table."""
    docs = keyed(docs)
    found = decontaminate.contaminated(docs, read_table(spark, folder, "benchmark"))
    return unkeyed(docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources: a document stays as often as the mix takes its words, rounded.

    Sources above their target lose documents and sources below it have some of them twice.
    """
    docs = keyed(docs)
    copies = mixing.mix_sources(docs).where("size > 0").groupBy("doc_id").agg(
        F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0")
    return unkeyed(docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token file with $TOKENIZER_DIR's word BPE and return its index."""
    return tokenfiles.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the token file's index."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
