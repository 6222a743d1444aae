"""The corpus pipeline on a small folder of made-up documents."""

import pytest

from dwelltide.session import run_folder

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_decides(spark):
    root = run_folder(spark, "test-corpus")
    long = [" ".join(f"{c}word{i}" for i in range(60)) for c in "abcde"]
    texts = [long[0], long[0], long[1] + " " + long[2], long[2] + " " + long[3], "12345", long[4], None]
    spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, long[4])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[0, 1, 2, 3, 5], [0, 2, 3, 5], [0, 2, 3, 5], [0, 2, 3]]
    assert kept[2][2].split() == long[1].split() and kept[2][3].split() == long[3].split()
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {0, 2, 3}


def test_unlabelled_documents_and_columns_of_any_name_go_on(spark):
    long = [" ".join(f"{c}word{i}" for i in range(60)) for c in "abc"]
    rows = [(i, t, None, 0.5, [i], "x", 7) for i, t in enumerate([long[0] + " " + long[1], long[1] + " " + long[2], "12", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, spans array<int>, "
                                       "rejected string, n_words int")
    for limit in (10, 0):
        kept = docs.limit(limit)
        for name, stage in corpus_pipeline.STAGES[:3]:
            kept = stage(spark, kept, "")
            assert kept.columns == docs.columns, name
        found = {r.doc_id: r for r in kept.collect()}
        assert sorted(found) == ([0, 1] if limit else [])
        if limit:
            assert found[0].text.split() == long[0].split() and found[1].spans == [1] and found[0].rejected == "x"


def test_documents_with_listed_ids(spark):
    from dwelltide.llm.labelled import documents_with

    docs = spark.range(5000).selectExpr("if(id = 0, null, id) as doc_id", "'t' as text")
    listed = spark.range(7000).where("id % 3 = 0").selectExpr("id as doc_id")
    assert sorted(r.doc_id for r in documents_with(docs, listed).collect()) == list(range(3, 5000, 3))
    assert documents_with(docs, listed.limit(0)).count() == 0


def test_language_stage_sends_each_text_to_python_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", "aa")], "doc_id long, text string, lang string")
    identify, sent = corpus_pipeline.identify_languages, []
    monkeypatch.setattr(corpus_pipeline, "identify_languages",
                        lambda rows, *a, **b: sent.append(rows.schema.simpleString()) or identify(rows, *a, **b))
    assert corpus_pipeline.known_language(spark, docs, "").collect() == docs.collect()
    assert [s.count("text:") for s in sent] == [1]


def test_counting_ngrams_takes_little_memory_beside_the_counts():
    import tracemalloc

    from dwelltide.llm.language_id import ngram_counts

    texts = [f"text {i} " + "some words of it " * 240 for i in range(256)]
    tracemalloc.start()
    counts = ngram_counts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak - counts.nbytes < 32_000_000
    assert (counts[[0, 40, 255]] == [ngram_counts([texts[i]])[0] for i in (0, 40, 255)]).all()
