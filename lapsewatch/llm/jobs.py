"""Corpus jobs: each takes a Spark session and the folder with the input tables.

A job applies one corpus step to a whole table and returns what a data team
would check or store: identifiers, counts, checksums and decisions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import archives, collocations, language, licences, mixing, near_duplicates, near_vectors, packing, pseudo_likelihood, surrogates, top_products, toxicity
from lapsewatch.sources.locations import new_job_dir
from lapsewatch.sources.tables import table_path


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base, table))


def _fold(of: int) -> Column:
    """A document's part of the corpus, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(_read(spark, base, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mix = mixing.mix_sources(_read(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document and its spans; a fifth of the documents is held out from learning."""
    docs = _read(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(_fold(5) != 0))
    found = language.label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "spans")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, and whether the document stays."""
    return near_duplicates.near_duplicates(_read(spark, base, "documents"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out from learning."""
    docs = _read(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _read(spark, base, "labels").filter(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "clauses")


def embedding_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each embedding."""
    return near_vectors.near_vectors(_read(spark, base, "embeddings"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The vectors with the largest inner products for every twentieth vector."""
    vectors = _read(spark, base, "embeddings")
    return top_products.top_products(vectors, vectors.filter("vec_id % 20 = 0"))


def surrogate_key() -> str:
    """The key in ``SURROGATE_KEY``, or a new secret one that nobody can use to undo the exchange.

    With a key of its own, every run gives the same value another surrogate.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates for personal data, and where these stand."""
    return surrogates.replace_personal_data(_read(spark, base, "documents"), key or surrogate_key())


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How well the words of each document fit their places, by a network that the corpus trains."""
    return pseudo_likelihood.score_documents(_read(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive all pages under ``out``, or a new shared folder, and tell what the archives hold."""
    index = archives.write_archives(_read(spark, base, "pages"), out or new_job_dir(spark, "archives"))
    return archives.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document names a licence, and which.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of plain
    phrases alone, ``labels`` of all notices; ``score`` is the best match.
    """
    found = licences.scan_licences(_read(spark, base, "documents").select("doc_id", "text")).drop("text")
    plain = [notice.label for notice in licences.PHRASES]
    found = found.withColumn("_plain", F.filter("notices", lambda x: x["label"].isin(plain)))

    def labels(of: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(of)["label"])), ",")

    return found.select("doc_id", "n_words", F.size("_plain").cast("bigint").alias("n_base"),
                        F.array_min(F.col("_plain")["start"]).alias("first_word"), F.array_max(F.col("_plain")["start"]).alias("last_word"),
                        labels("_plain").alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)).alias("score"), "notices")


def language_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.find_collocations(_read(spark, base, "documents"))
