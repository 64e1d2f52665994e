"""The corpus operators applied to the tables of a data folder, one function for each job.

Every function takes a session and a folder with ``documents``, ``benchmark``, ``labels`` and
``pages`` as Parquet. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import (alignment, bpe, decontamination, filter_audit, fingerprints, jaccard_join, language_id, licenses,
                           packing, quality, substring_dedup, token_counts, token_files)
from velotrace.llm.storage import stored
from velotrace.session import fresh_dir
from velotrace.tables import load


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, too."""
    return substring_dedup.remove_repeated_passages(load(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold text of benchmark items, with the items and places."""
    found = decontamination.find_overlaps(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("_key", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json")).drop("ids")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(load(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and read place, length and checksum of each from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(load(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page; letter statistics come from the documents' declared languages."""
    model = language_id.train_text_model(load(spark, tables_dir, "documents"))
    return language_id.identify_languages(load(spark, tables_dir, "pages"), model)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.link_documents(load(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, and how alike they are."""
    return fingerprints.edit_sensitivity(load(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out to measure them."""
    features = stored(quality.add_features(load(spark, tables_dir, "documents")), "features")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    ranking = quality.train_ranking(features, load(spark, tables_dir, "labels").where(~held_out))
    return features.select("doc_id", held_out.alias("held_out"), ranking.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order of the filters."""
    return filter_audit.audit_corpus(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document."""
    aligned = alignment.align_documents(load(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                        tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return checksums of both."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(load(spark, tables_dir, "documents"), path), path)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
