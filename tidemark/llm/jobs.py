"""Corpus jobs over a dataset folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat_tree, decontaminate, language, license_scan, mixing, quality, secret_scan
from tidemark.llm.common import stored
from tidemark.llm.embedding_copies import embedding_copies as find_embedding_copies
from tidemark.llm.exact_copies import exact_copies as find_exact_copies
from tidemark.llm.near_copies import near_copies as find_near_copies
from tidemark.llm.phrases import collocations
from tidemark.llm.token_counts import token_counts as count_tokens
from tidemark.llm.token_links import token_links
from tidemark.sources.tables import read_table

#: Shards of the mix.
SHARDS = 8


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and benchmark items that they share in runs of ten words."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-identical text: three-word shingles, similarity 0.85 and more."""
    return find_near_copies(read_table(spark, folder, "documents"), width=3, percent=85)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of conversations as read back from their prefix trees."""
    back = chat_tree.read_back(*chat_tree.chat_tree(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled documents."""
    documents = read_table(spark, folder, "documents")
    tables = language.learn(documents.where(language.fold(3) != 1))
    return language.predict(documents, tables).select(
        "doc_id", (language.fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document, with their positions."""
    found = secret_scan.secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secret_spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.joined(known), 256).alias("base_sha256"),
                        secret_scan.joined(F.col("secret_spans")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.93 and more within their label."""
    return find_embedding_copies(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from three quarters of the labelled documents."""
    measured = stored(quality.measure(read_table(spark, folder, "documents")), "statistics")
    labels = read_table(spark, folder, "labels").where(language.fold(4) != 2)
    model = quality.fit(measured, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.score(measured, model).select(
        "doc_id", (language.fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weights 1, 2, 3 takes from each document, in all and for each of its shards."""
    return mixing.mixed(read_table(spark, folder, "documents"), shards=SHARDS).select(
        "doc_id", "size", "source_size", "target", "taken", "by_shard")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document, with their coverage and place."""
    return license_scan.licenses(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by equal text, white space aside, with the one of each group that stays."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary meet in every document."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.json"),
                       os.path.join(path, "piece_bpe_32k.model"))
