"""Stages of the corpus pipeline on small tables. All texts here are made up for the tests."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_no_language_is_labelled(spark):
    texts = ["one text", "ein Text", "текст", "12 34", "", None]
    docs = spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_missing_languages_are_filled_in(spark):
    said = {"en": "the cat and the dog were there with them", "de": "der Hund und die Katze sind nicht hier"}
    rows = [(k, said[lang], lang, "s", 40) for k in range(60) for lang in [("en", "de")[k % 2]]]
    rows += [(100, said["en"], None, "s", 40), (101, said["de"], None, "s", 40), (102, "12", None, "s", 2)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {r[0]: r[2] for r in rows[:60]} | {100: "en", 101: "de"}
