"""Folding, exception phrases and held-out accuracy. All insults are made up."""

import pytest
from pyspark.sql import functions as F

from meshrank.llm.toxicity import Lexicon, folded, learn_lexicon, score_toxicity
from rows import documents, odd_texts, prose


@pytest.mark.parametrize("text", ["Grumblefoot", "gruмblefoot".replace("м", "m"), "GRUMBL3F00T", "grum​blefoot", "ｇｒｕｍｂｌｅｆｏｏｔ", "grumblefооt"])
def test_disguises_fold_to_the_same_word(text):
    assert folded(text) == " grumblefoot "


def test_longest_entry_and_exceptions_win():
    lexicon = Lexicon({" grumb": 3.0, " grumble cake ": 0.0, " old grumble ": 0.0})
    found = lambda t: sum(lexicon.weights[e] for _, e in lexicon.matches(folded(t)))
    assert found("you grumble, grumbler") == 6.0
    assert found("a grumble cake") == found("an old grumble") == found("agrumble") == found("") == 0.0


def test_neighbouring_words_all_count():
    lexicon = Lexicon({" grumb ": 3.0, " snarl ": 2.0, " snarl cake ": 0.0})
    found = lambda t: [e for _, e in lexicon.matches(folded(t))]
    assert found("you grumb snarl grumb here") == [" grumb ", " snarl ", " grumb "]
    assert found("grumb snarl cake") == [" grumb ", " snarl cake "]


def test_learned_scores_on_held_out_documents(spark):
    def text(i):
        if i % 5 == 0:
            return prose(i, 60) + [" Grumblefoot!", " you grumb1efeet"][i % 2].replace("1", "l") + " " + prose(-i, 30)
        return prose(i, 90) + (" grumblecake is nice" if i % 5 == 1 else "")

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    odd = spark.createDataFrame([(None, 1), (3, None), (7, 0), (7, 0), (99999, 1)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels.where("doc_id % 4 != 2").unionByName(odd))
    scored = score_toxicity(docs.where("doc_id % 4 = 2"), lexicon).withColumn("toxic", F.col("doc_id") % 5 == 0)
    assert scored.where((F.col("toxicity") >= 0.3) != F.col("toxic")).count() == 0


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(9)], [(None, 1), (2, None)]])
def test_nothing_is_toxic_without_toxic_examples(spark, labels):
    docs = documents(spark, odd_texts(), extra=True)
    lexicon = learn_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = score_toxicity(docs, lexicon)
    assert sorted(scored.columns) == sorted(docs.columns)
    assert scored.where("toxicity between 0 and 0.2").count() == docs.count()
    assert score_toxicity(docs.limit(0), lexicon).count() == 0
