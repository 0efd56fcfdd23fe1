"""From raw documents to packed training sequences.

Five stages follow each other.  Each reads the table that the one before it
wrote, so a lost executor never costs more than the stage at hand, and each
stage can be looked into on its own.  Every run starts from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import jobs, language, mixing, near_duplicates, packing, surrogates
from lapsewatch.sources.locations import new_job_dir
from lapsewatch.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a language can be told, however many languages they mix.

    Texts without a letter go.  If no document is labelled, nothing can be told
    and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.label_languages(docs.select(*[F.col(c).alias(f"_{c}") for c in docs.columns], "text"), model, [f"_{c}" for c in docs.columns])
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*[F.col(f"_{c}").alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows without ``doc_id`` stay."""
    kept = near_duplicates.near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.filter("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data, under the key in ``SURROGATE_KEY`` or one made for this run."""
    return surrogates.replace_personal_data(docs, jobs.surrogate_key()).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target; a repeated one keeps its ``doc_id``."""
    copies = (mixing.mix_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")))
    joined = docs.join(copies, docs.doc_id.eqNullSafe(copies["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; their tables go to a new shared folder."""
    folder = new_job_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
