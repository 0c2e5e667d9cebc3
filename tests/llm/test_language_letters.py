"""Texts without a letter have no language, whatever other signs they hold."""

import pytest

from tidemark.llm import language


@pytest.mark.parametrize("text, known", [("½ ² ① 12", False), ("", False), (None, False), ("_-", False), ("½ a", True), ("é", True)])
def test_only_letters_make_a_language(spark, text, known):
    learnt = spark.createDataFrame([(k, f"the cat {k}", "en") for k in range(9)] + [(k, f"der Hund {k}", "de") for k in range(9, 18)],
                                   "doc_id long, text string, lang string")
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (got,) = language.predict(rows, language.learn(learnt)).collect()
    assert (got.lang_pred != language.UNDETERMINED) == known
