"""The operators applied to the landed ``documents`` and ``pages`` tables.

Every function takes the session and the folder that holds the tables, works
on the whole table and returns one row per document, piece or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import byte_bpe, divergence, fingerprints, jaccard_join, language, line_quality
from postlens.llm import neighbour_graph, packing, personal_data, secrets, vector_codes, warc
from postlens.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_column: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of three folds in four."""
    docs = _documents(spark, tables_dir)
    held_out = _fold("doc_id", 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and their decoded bytes, as counts and digests."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: where each piece of every document lies."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), _tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document and of its edited form, compared with each other and the next document."""
    found = fingerprints.fingerprints_with_next(_documents(spark, tables_dir))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint_text("fingerprint").alias("fingerprint"),
        fingerprints.fingerprint_text("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate families: documents that share four fifths of their five-word shingles, directly or through others."""
    return jaccard_join.near_duplicates(_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them lie."""
    found = secrets.scan_secrets(_documents(spark, tables_dir).select("doc_id", "text"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in ("assign", "access", "hex")],
        F.sha2(secrets.span_text(known).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and list what the archives hold."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    id_of = lambda c: F.col(c).cast("bigint").alias(c)
    return warc.read_archives(spark, path).select(id_of("page_id"), "payload_bytes", "payload_digest", "record_type", id_of("refers_to"))




def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is worth keeping."""
    return line_quality.judge_documents(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words"
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how many of each known form, and where all of it lies."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("spans", "learned"))
    return found.select(
        "doc_id",
        *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(personal_data.span_text("spans").cast("binary"), 256).alias("base_sha256"),
        personal_data.span_text(every).alias("spans"),
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with what they lose for each vector and each label."""
    codes, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", digest)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of a language lie apart in their vocabulary, and the terms that each overuses most."""
    return divergence.source_divergence(_documents(spark, tables_dir))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
