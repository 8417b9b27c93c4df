"""The whole way from documents to training sequences, and single stages of it."""

import random

import pytest

import corpus_pipeline
from chargeflow.llm.vocabulary import model_file
from chargeflow.session import run_folder

WORDS = ["the", "sea", "was", "calm", "and", "boats", "lay", "near", "port", "while", "wind", "fell", "over", "sand"]


def prose(draw, n):
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark):
    draw = random.Random(12)
    passage = prose(draw, 80)
    texts = [prose(draw, 60) for _ in range(60)]
    texts += [" ".join(draw.choice(WORDS).upper() + "!!" for _ in range(60)) for _ in range(60)]  # junk
    texts += [texts[3], texts[3]]  # copies
    texts += [prose(draw, 40) + " " + passage + " " + prose(draw, 40) for _ in range(3)]
    texts += [prose(draw, 50) + " Write to jane.roe@example.org."]  # an invented address
    # Columns named as the operators name their own.
    rows = [(i, t, len(t), "s", i, "c", "d") for i, t in enumerate(texts)]
    folder = run_folder(spark, "pipeline-tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string, cut int, strict string, document string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    said, found = {r.doc_id: r.text for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = run_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        new = spark.read.parquet(path)
        assert new.dtypes == docs.dtypes, name
        docs, found[name] = new, {r.doc_id: r for r in new.collect()}
        assert all((r.spans, r.cut, r.strict, r.document) == ("s", i, "c", "d") for i, r in found[name].items())
    good, single, cut, clean = found.values()
    assert good.keys() == {*range(60), *range(120, 126)}
    assert single.keys() == good.keys() - {120, 121}
    assert cut[122].text == said[122]  # the first copy of the passage
    assert all(len(cut[i].text) < len(said[i]) / 1.5 and cut[i].n_chars == len(cut[i].text) for i in (123, 124))
    assert clean[125].text == said[125].replace("jane.roe@example.org.", "[EMAIL].")
    assert all(clean[i].text == said[i] for i in range(60))


def test_documents_become_sequences(spark, folder):
    from tokenizers import Tokenizer

    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {i for r in rows for i in r.doc_ids}
    assert ids == {*range(60), *range(122, 126)}
    tokenizer = Tokenizer.from_str(model_file("word_bpe_49k.json").decode())
    text = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 0").first().text
    row = next(r for r in rows if 0 in r.doc_ids)
    own = [t for t, s in zip(row.ids, row.segments) if s == row.doc_ids.index(0) + 1]
    assert own == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_no_documents(spark, folder):
    empty = run_folder(spark, "no-documents")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
