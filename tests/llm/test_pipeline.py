"""The pipeline on made-up documents."""

import random

import corpus_pipeline
from agentfold.llm import language_id
from tests.llm.helpers import DOCS, ODD, docs, prose


def test_steps_keep_columns_and_take_effect(spark, scratch):
    repeated = "this line stands in every document and is long enough to count"
    texts = [f"{prose(i, 100)}\n{repeated}" for i in range(30)] + [prose(3, 100), "12 34", *ODD]
    table = docs(spark, texts, [["a", "b"][i % 2] for i in range(len(texts))], ["en", "de"] * (len(texts) // 2))
    table.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch)
    assert set(rows.columns) == {n.split()[0] for n in DOCS.split(", ")} - {"text"} | {"ids", "n_ids", "decodes"}
    kept = {r.doc_id for r in rows.collect()}
    assert not kept & {30, 31, 32, 33} and rows.filter("not decodes").isEmpty()
    assert len(kept & set(range(30))) >= 10


def test_texts_in_no_known_language_go(spark):
    # Made-up texts of common words.
    known = {"en": "the and of with that thing this from have which", "de": "der und die nicht schon auch eine wird sich mit"}
    r = random.Random(1)
    langs = [["en", "de"][i % 2] for i in range(1400)]
    texts = [" ".join(r.choices(known[lang].split(), k=40)) for lang in langs]
    other = ["kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan " * 3,
             "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw " * 3]
    rows = corpus_pipeline.known_language(spark, docs(spark, texts + other, langs=langs + [None] * 2), "")
    kept = {r.doc_id for r in rows.select("doc_id").collect()}
    assert not kept & {1400, 1401} and len(kept) >= 0.97 * 1400


def test_limits_come_from_all_labelled_documents(spark):
    # Made-up scores: 400 documents are learnt from, and of the 2,000 others one in a hundred scores below 0.5 + 20 / 4,000.
    table = docs(spark, ["text"] * 2400, langs=["en"] * 2400)
    others = table.join(language_id.learnt(table), "doc_id", "left_anti")
    place = {r.doc_id: n for n, r in enumerate(others.select("doc_id").orderBy("doc_id").collect(), 1)}
    scored = spark.createDataFrame([(i, "text", "en", "en", 0.5 + place.get(i, -1000) / 4000) for i in range(2400)],
                                   "doc_id long, text string, lang string, lang_pred string, score double")
    assert language_id.least_scores(scored) == {"en": 0.505}
