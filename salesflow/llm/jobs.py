"""The corpus jobs over a folder of tables: each takes (spark, root) and returns a digest of its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    content, fingerprints, graphs, huffman, lines, near_documents, near_prints, packing, pieces, private_data, quality, whitening,
)
from salesflow.llm.storage import work_folder, written
from salesflow.llm.tokens import encoder, token_ids

END_ID = 1


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def coded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids as Huffman codes, read them back and sum them up."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, root).select(
        "doc_id", F.xxhash64(text).alias("tie"), token_ids(text, END_ID, dtype="<u2").alias("ids")
    )
    path = f"{work_folder(spark)}/coded-{uuid.uuid4().hex[:12]}"
    huffman.write_ids(written(docs, "ids"), path)
    return huffman.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into pieces, decode them and sum both up."""
    coded = pieces.piece_round_trip(documents(spark, root))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids."""
    return packing.pack_documents(documents(spark, root), encoder(END_ID)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents, whole and with their second half replaced."""
    pairs = fingerprints.compare_with_edits(documents(spark, root))
    return pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents; counts and a digest of the four basic kinds, and all spans."""
    basic = ("email", "ip", "card", "phone")
    found = documents(spark, root).select("doc_id", private_data.private_spans("text").alias("found"))
    return found.select(
        "doc_id",
        *[private_data.count_of("found", k).alias(f"n_{k}") for k in basic],
        F.sha2(private_data.listed(F.filter("found", lambda s: s["kind"].isin(*basic))).cast("binary"), 256).alias("base_sha256"),
        private_data.listed(F.col("found")).alias("spans"),
    )


#: Texts that score less are rejected.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model that has seen four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    model = quality.fit_quality(docs, labels.where(~held_out))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return content.with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return graphs.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes and links of all documents that share most of their shingles."""
    return near_documents.near_documents(documents(spark, root))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that another one, or an earlier place, already has."""
    kept = lines.without_repeated_lines(documents(spark, root))
    return kept.select("doc_id", "lines_removed", "text")


def near_print_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and the smallest id among those linked by close fingerprints."""
    found = near_prints.near_prints(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on the 32 axes along which they vary most, each with variance 1."""
    white = whitening.whitened(spark.read.parquet(f"{root}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
