"""The corpus pipeline's stages on small rows with odd values and further columns."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, taken string"


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    clean = [f"plain words number {k} with some further text to read {k * 7} times in order {k}" for k in range(20)]
    copied = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(k, t, "en", "ab"[k % 2], len(t), "x", None) for k, t in enumerate(clean)]
    rows += [(30, clean[3], "en", "a", 1, None, None), (31, copied + " end", "en", "a", 1, None, None), (32, None, None, None, None, None, None),
             (33, "token = abcdef123 stays here", "en", None, 1, None, None), (5, clean[5], "en", "b", len(clean[5]), "x", None), (34, "12 34", "en", "a", 5, None, None)]
    spark.createDataFrame([(1, copied)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        kept.append([r.doc_id for r in docs.select("doc_id").orderBy("doc_id").collect()])
    plain = list(range(20))
    assert kept[0] == sorted([*plain, 5, 30, 31, 33]) and kept[1] == [*plain, 31, 33] and kept[2] == kept[3] == [*plain, 33]
    assert docs.columns[-1] == "taken" and set(kept[4]) <= set(kept[3])
    redacted = docs.where("doc_id = 33").first()
    assert redacted is None or redacted.text == "[secret] stays here"


def test_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
