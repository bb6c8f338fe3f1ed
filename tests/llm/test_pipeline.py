"""All stages in a row over odd rows and empty tables."""

import random

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.test_texts import PIECES


def _run(spark, folder, docs, benchmark):
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, words, tmp_path):
    rng = random.Random(6)
    prose = [[w for _ in range(12) for w in (*rng.choices(words, k=9), "the", "and.")] for _ in range(40)]
    item = rng.choices(words, k=30)
    texts = {i: " ".join(w) for i, w in enumerate(prose)}
    texts |= {100: texts[0], 101: texts[1] + " more", 102: f"{texts[2][:400]} {' '.join(item)} {texts[3][-400:]}",
              103: "too short", 104: "", 105: None, 106: "again " * 300}
    mail = "someone.made.up@example.org"
    texts[7] += f" {mail}"
    docs = [(k, t, None, "web" if k % 2 else None, None) for k, t in texts.items()]
    got = {r.doc_id: r for r in _run(spark, tmp_path, [*docs, docs[5], (None, texts[9][::-1], None, None, 1)], [(1, " ".join(item)), (2, None)]).collect()}
    assert set(range(40)) <= got.keys() and not got.keys() & set(range(100, 107))
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert all(got[i].ids == ",".join(map(str, library.encode(texts[i]))) for i in range(40) if i != 7)
    assert mail not in library.decode([int(i) for i in got[7].ids.split(",")])


@pytest.mark.parametrize("docs", [[], [(None, None, None, None, None)]])
def test_nothing_to_keep(spark, tmp_path, docs):
    assert _run(spark, tmp_path, docs, []).count() == 0
