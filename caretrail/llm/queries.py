"""The operators applied to a folder of tables: one function of (spark, data_dir) each.

They read ``documents.parquet`` (doc_id, text, lang, source, n_chars) and,
where they need them, ``labels``, ``benchmark`` and other tables beside it.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm import (
    bytepair, contamination, credentials, fertility, filteraudit, languages, licenses, sharding, simhash, tokenfiles,
    toxicity)
from caretrail.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    found = licenses.with_licences(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "licences.n_words", F.col("licences.n_plain").alias("n_base"), "licences.first_word",
        "licences.last_word", F.array_join("licences.plain_labels", ",").alias("base_labels"),
        F.array_join("licences.labels", ",").alias("labels"), "licences.score")


def tokenizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer fertility and the quality verdict of every document."""
    return fertility.judged_quality(_table(spark, data_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.with_shards(_table(spark, data_dir, "documents"), 8, ["lang", "source", "n_chars"],
                                  carry=(F.crc32(text).alias("text_crc32"),))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return contamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to memory-mapped files and list what they hold."""
    folder = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    tokenfiles.write_token_files(_table(spark, data_dir, "documents"), folder, _vocabulary("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(spark, folder)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document."""
    found = credentials.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = [part.kind for part in credentials.SURE]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*names):
        return F.filter("secrets", lambda s: s["kind"].isin(*names))

    sure = of_kinds(*kinds)
    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    coded = bytepair.with_token_ids(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    _vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents of three quarters of the ids."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out))
    return languages.with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.spans")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order, per language."""
    return filteraudit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
