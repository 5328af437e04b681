"""The corpus pipeline, stage by stage, on rows with odd columns and repeated ids. All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, at string, bucket long, use string, `row` int, document string"


def say(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ren"], k=3)) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, "at", 7, "use", 1, "document") for i, t, lang, s in rows], SCHEMA).repartition(3)


def ids_and_texts(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "at", "bucket", "use", "row", "document"]
    return Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.mark.parametrize("lang", ["xx", None])
def test_only_texts_without_language_go(spark, lang):
    rows = [(1, say(1), lang, "a"), (1, say(2), None, "a"), (2, None, lang, "a"), (3, "12 — !", lang, "a"), (4, "", None, "a"), (None, say(3), None, None)]
    kept = ids_and_texts(pipeline.known_language(spark, frame(spark, rows), ""))
    assert kept == Counter({(1, say(1)): 1, (1, say(2)): 1, (None, say(3)): 1})


@pytest.mark.parametrize("stage", [pipeline.distinct_texts, pipeline.distinct_contents])
def test_one_row_of_each_text_stays(spark, stage):
    # Text 1 comes three times as the same row and once under the id of another text.
    rows = [(1, say(1), None, "a")] * 3 + [(2, say(1), None, "b"), (2, say(2), None, "b"), (None, say(3), None, None), (None, say(3), None, None)]
    kept = ids_and_texts(stage(spark, frame(spark, rows), ""))
    assert Counter(text for _, text in kept.elements()) == Counter([say(1), say(2), say(3)])


def test_repeated_rows_are_mixed_each_for_itself(spark):
    rows = [(1, say(1), None, "a")] * 3 + [(k, say(k), None, "a") for k in range(10, 40)]
    assert ids_and_texts(pipeline.weighted_sources(spark, frame(spark, rows), "")) == Counter((i, t) for i, t, *_ in rows)
    small = [(k, say(k), None, "b") for k in range(100, 103)] + [(100, say(100), None, "b")]
    mixed = ids_and_texts(pipeline.weighted_sources(spark, frame(spark, rows + small), ""))
    assert sum(n for (i, _), n in mixed.items() if i < 100) == len(rows)
    assert len(small) < sum(n for (i, _), n in mixed.items() if i >= 100) <= 2 * len(small)


def test_all_stages_in_a_row(spark, tmp_path):
    rows = [(k, say(k), "xx", "a") for k in range(20)] + [(k, say(k), "xx", "a") for k in range(5)] + [(50, None, None, None)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(20))
    assert all(r.n_tokens >= 60 for r in found)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents(spark, stage):
    assert stage(spark, frame(spark, [(1, "", None, None)]).limit(0), "").collect() == []
