"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is saved and read again as the
next stage's documents. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.mixing import mix_sources
from cuvee.llm.packing import pack_documents
from cuvee.llm.personal_data import mask_personal_data
from cuvee.llm.quality import THRESHOLD, text_features, train_quality_model
from cuvee.llm.simhash import near_duplicates
from cuvee.llm.texts import broadcast_if_small, keep_texts
from cuvee.session import new_workspace
from cuvee.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels none are."""
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return keep_texts(docs, lambda raw: model.score(text_features(raw)) >= THRESHOLD) if model else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; documents without an id stay.

    Rows are told apart by id and text: an exact repeat of a row goes, and a text that only shares its id with a
    duplicate stays.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    found = near_duplicates(docs.select("doc_id", "text", text_hash.alias("text_hash")), also=["text_hash"]).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "component_id").checkpoint()
    same = (F.col("doc_id") == F.col("found_id")) & (text_hash == F.col("found_hash"))
    extra = found.where("found_id <> component_id").drop("component_id")
    kept = docs.join(broadcast_if_small(extra), same, "left_anti")
    repeated = (found.where("found_id = component_id").groupBy("found_id", "found_hash").count().where("count > 1")
                .drop("count").checkpoint())
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and bring their lengths up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*(length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources by their target weights."""
    return mix_sources(docs).select(*(F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence.

    Sequences follow the order in which the documents were saved, so the mix of sources holds for them too.
    """
    return pack_documents(docs, saved_order=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is saved in the shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
