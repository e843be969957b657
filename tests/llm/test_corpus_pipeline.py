"""The corpus pipeline on texts made up for the tests."""

import random

import corpus_pipeline


def test_repeated_and_null_ids(spark, tmp_path):
    r = random.Random(7)

    def text():
        return " ".join("".join(r.choices("aeinrst", k=r.randint(2, 7))) for _ in range(60))

    def spoilt():
        return " ".join(w.upper() + "!!" for w in text().split())

    leak, same, near, other, unnamed = (text() for _ in range(5))
    rows = [(i, text() if i % 2 else spoilt()) for i in range(100, 300)]
    labels = [(i, i % 2) for i in range(100, 300)]
    rows += [(1, same), (1, same), (2, same), (3, near), (3, near.capitalize()), (3, other)]
    rows += [(None, same), (None, unnamed), (None, spoilt()), (None, leak), (4, leak), (4, text())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
    kept = [(d.doc_id, d.text.lower()) for d in docs.collect() if d.doc_id is None or d.doc_id < 100]
    assert sorted(kept, key=str) == sorted([(1, same), (3, near), (3, other), (None, unnamed), (4, rows[-1][1])], key=str)


def test_clashing_columns_long_texts_and_empty_tables(spark, tmp_path):
    r = random.Random(8)
    texts = [" ".join("".join(r.choices("aeinrst", k=r.randint(2, 7))) for _ in range(n)) for n in [60] * 80 + [60_000]]
    rows = [(i, i, 0.5, text if i % 2 == 0 else text.upper(), 7, None, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "row long, doc_id long, score double, text string, predicted int, held_out boolean, `Row_` string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", "one two three")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given, expected in ((docs, [row for row in rows if row[0] % 2 == 0]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = corpus_pipeline.stored(stage(spark, given, str(tmp_path)))
            assert given.columns[:-1] == docs.columns
        assert sorted(tuple(row)[:-1] for row in given.collect()) == expected
        encoded = corpus_pipeline.encode(spark, given, str(tmp_path))
        assert sorted(row.doc_id for row in encoded.where("n_tokens > 0").collect()) == [row[1] for row in expected]
