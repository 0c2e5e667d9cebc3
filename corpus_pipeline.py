"""The corpus pipeline: documents by language, without near copies, benchmark text and secrets, mixed by source.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, secret_scan
from tidemark.llm.common import stored
from tidemark.llm.decontaminate import contamination
from tidemark.llm.mixing import mixed
from tidemark.llm.near_copies import near_copies
from tidemark.sources.tables import read_table

#: Least probability of the predicted language.
LEAST_SCORE = 0.5
#: Words that the mix takes at most from a document, as a multiple of its size.
MOST_REPEATS = 3


def whole(docs: DataFrame) -> DataFrame:
    """Each document as one value in the place of its doc_id, beside its text; no other column can then clash."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; their ``lang`` becomes the predicted one.

    The languages are learnt from the documents that state theirs.  Documents
    without a letter, and those that no language fits better than all others
    together, go.  Rows without a doc_id are judged like others.
    """
    found = language.predict(whole(docs), language.learn(docs))
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return known.select(F.col("doc_id").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, once if its row is repeated."""
    found = stored(near_copies(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("found_id"))
                   .agg(F.min("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"), "copies")
    rest = docs.join(found.hint("merge"), docs["doc_id"] == found["found_id"], "left_anti")
    again = found.where("kept")
    if again.isEmpty():
        return rest
    return rest.union(docs.join(again, docs["doc_id"] == again["found_id"], "left_semi").dropDuplicates(["doc_id", "text"]))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item, nor hold a shorter item whole."""
    found = contamination(whole(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select("doc_id.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    found = secret_scan.secrets(whole(docs))
    text = F.when(F.col("text").isNotNull(), secret_scan.redacted(F.col("text"), F.col("secret_spans")))
    return (found.select("doc_id", text.alias("text"))
            .select(F.col("doc_id").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")).alias("row"))
            .select("row.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``: how many of their words it takes, repeats counted."""
    plan = stored(mixed(docs, most=MOST_REPEATS).where("taken > 0")
                  .groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("taken").alias("taken")), "mix")
    rows = docs.select(F.col("doc_id").alias("row_id"), F.struct(*[F.col(c) for c in docs.columns if c != "taken"]).alias("row"))
    return rows.join(plan.hint("merge"), F.col("row_id").eqNullSafe(F.col("mixed_id"))).select("row.*", "taken")


STAGES = [
    ("language", identified),
    ("near_copies", distinct_texts),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a dataset folder after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
