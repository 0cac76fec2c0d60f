"""Effects of the stages on a small corpus that is made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    draw = random.Random(8)
    prose = lambda n: " ".join("".join(draw.choices("abdeilnorstu", k=draw.randint(2, 9))) for _ in range(n))
    passage = prose(30)
    texts = {n: prose(80) for n in range(200)}
    for n in range(0, 200, 8):
        texts[n] += " grumpfo" * 6 + " " + prose(10)
    texts[301] = texts[1]
    texts[302] = passage + " " + prose(40)
    texts[303] = prose(60) + " password=hunter2hunter2 " + prose(5)
    texts[304] = None
    texts[305] = ""
    rows = [(k, t, "en", None, len(t or "")) for k, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame([(n, int(n % 8 == 0)) for n in range(200)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r.doc_id for r in docs.collect()})
    clean = {n for n in range(200) if n % 8}
    assert seen[0] == clean | {301, 302, 303, 304, 305}
    assert seen[1] == clean | {302, 303, 304}
    assert seen[2] == seen[3] == clean | {303, 304}
    text = docs.where("doc_id = 303").first()
    assert "hunter2" not in text.text and text.n_chars == len(text.text)
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in tokens} == seen[3] and all(r.round_trip and r.n_tokens == len(r.ids) for r in tokens)


def test_one_document_of_each_group_stays(spark):
    """Rows that repeat an id or have none are made up for the test."""
    draw = random.Random(9)
    a, b, c, d = (" ".join("".join(draw.choices("abdeilnorstu", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (5, a), (None, a), (None, b), (None, b), (2, c), (2, d), (3, d)]
    docs = spark.createDataFrame([(k, t, "en", None, len(t)) for k, t in rows], COLUMNS).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, a), (None, b), (2, c), (2, d)], key=str)
