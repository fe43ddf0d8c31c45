"""Stages of the corpus pipeline.  All texts are made up for the tests."""

import random

import corpus_pipeline


def test_repeated_passages_leave_other_characters_alone(spark):
    chosen = random.Random(9)
    passage = "é" + "".join(chosen.choices("abcdefgh ", k=150)) + "é"
    texts = {
        1: f"first {passage} end",
        2: "own mark � stays",
        3: "�",
        # The two letters after the passage share their first byte, so the cut leaves half of one.
        4: f"� before è{passage[1:-1]}ê after",
        5: f"first {passage} end",
        6: None,
    }
    documents = spark.createDataFrame([(k, text, "x") for k, text in texts.items()], "doc_id long, text string, kept string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, documents.drop("kept"), "").collect()}
    assert found == {1: texts[1], 2: texts[2], 3: texts[3], 4: "� before è after"}


def test_repeated_passages_update_the_length(spark):
    text = "".join(random.Random(10).choices("abcdefgh ", k=120))
    documents = spark.createDataFrame([(1, text, 120), (2, f"{text}!!", 122)], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()
    assert sorted(map(tuple, found)) == [(1, text, 120), (2, "!!", 2)]
