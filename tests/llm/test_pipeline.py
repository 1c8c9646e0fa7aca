"""What each stage of the corpus pipeline keeps, on documents that the test makes up."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from ordermart.llm.queries import piece_model

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, texts, lang="en"):
    return spark.createDataFrame([(k, text, lang, "made-up", len(text or "")) for k, text in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    return lambda count: " ".join(rng.choices(words, k=count))


@pytest.fixture
def tables(spark, tmp_path, prose):
    items = spark.createDataFrame([(1, prose(25))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), items.first().text


def test_documents_without_letters_go(spark, prose):
    docs = rows(spark, {k: prose(40) for k in range(30)} | {90: None, 91: "", 92: " 12 + 3 !"})
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(30))


def test_repeated_lines_go_and_emptied_documents_with_them(spark, prose):
    shared, own = prose(12), [prose(12) for _ in range(3)]
    docs = rows(spark, {0: f"{own[0]}\n{shared}", 1: f"{own[1]}\n{shared}", 2: shared, 3: own[2], 4: f"{own[0]}\n{shared}"})
    kept = corpus_pipeline.own_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{own[0]}\n{shared}", 1: own[1], 3: own[2]}
    assert kept.where("n_chars != length(text)").count() == 0


def test_one_document_of_each_family_stays(spark, prose):
    base = prose(100)
    docs = rows(spark, {5: base, 6: base + " end", 7: base, 8: prose(100)})
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [5, 8]


def test_run_takes_documents_through_all_stages(spark, tables, prose):
    folder, item = tables
    texts = {k: prose(60) for k in range(25)}
    texts |= {50: texts[3], 51: f"{prose(30)} {item} {prose(30)}", 52: "123", 53: None}
    rows(spark, texts).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    assert {r.doc_id: list(r.ids) for r in found.collect()} == {k: library.encode(texts[k]) for k in range(25)}
