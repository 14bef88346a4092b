"""Ready-made jobs over the corpus tables: each takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import decontaminate, jaccard, languages, licenses, linechunks, mixing, phrases, quality, sharding, spelling, tokenfile, warc
from logwarden.llm.tables import store, word_count
from logwarden.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of all sources by weight, repeats counted."""
    docs = table(spark, folder, "documents")
    rows = store(docs.select("doc_id", "source", word_count("text").alias("size"),
                             mixing.document_hash("doc_id", "text").alias("hash")), "mix-rows")
    plan = mixing.plan_mix(rows, mixing.source_weights(rows))
    return mixing.apply_mix(rows, plan, F.col("hash")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the adaptive quality rules keep it."""
    measured = store(quality.measure(table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
                     .drop("text"), "quality-measures")
    return quality.judge(measured, quality.limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality.MEASURES)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 contiguous shards of near-equal bytes."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return sharding.shard_by_bytes(table(spark, folder, "documents"), size).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest of the items found."""
    marked = decontaminate.mark_passages(table(spark, folder, "documents").select("doc_id", "text"),
                                         table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the compressed token files.

    ``tokenizer`` is a tokenizer's JSON file; the default is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    with open(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    path = new_run_dir(spark, "tokens")
    tokenfile.write_tokens(table(spark, folder, "documents"), path, definition)
    return tokenfile.read_token_index(spark.read.parquet(path))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document or line has already."""
    return linechunks.drop_repeated_lines(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses under which each document says it may be used."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, licenses.notices(spark)).select("doc_id", "licenses")


def derive_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and text of every crawled response, also written as WARC files."""
    derived = store(warc.derive_records(table(spark, folder, "crawl_responses")), "page-records")
    warc.write_records(derived, new_run_dir(spark, "warc"))
    return derived.select("refers_to", "warc_type", "target_uri", "captured_at", "http_status", "http_headers", "links", "text")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent near spelling of every longer word, and the spelling these lead to."""
    return spelling.spelling_variants(table(spark, folder, "documents").select("doc_id", "text"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words stand together most unusually often."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, told by a model that never saw a fixed quarter of the documents."""
    docs = table(spark, folder, "documents")
    model = languages.fit_languages(docs.where(~languages.held_out("doc_id")).select("doc_id", "text", "lang"))
    found = languages.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", languages.held_out("doc_id").alias("held_out"), "lang_pred", "score")
