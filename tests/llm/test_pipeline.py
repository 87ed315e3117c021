"""The chain from documents to packed sequences, on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, source string, lang string, text string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvwxyz") for _ in range(n))


def rows_of(texts):
    return [(i, "s", "en", t, None if t is None else len(t)) for i, t in texts]


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(1)
    a, b, c, d = (sentence(rng, 40) for _ in range(4))
    texts = [(1, a), (2, a + " end"), (3, b), (3, b), (3, c), (None, a), (None, d), (None, d), (None, d + " end"), (4, None)]
    docs = spark.createDataFrame(rows_of(texts), DOCS).withColumns({"key": F.lit(1), "id": F.lit(2), "row": F.lit(3)})
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in left.collect())
    assert found == sorted([(1, a), (3, b), (3, c), (0, d), (4, "")])


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(2)
    good = [sentence(rng, 60) for _ in range(120)]
    texts = [(i, t if i % 2 else t.replace(" ", "$$ ")) for i, t in enumerate(good)]
    # Made-up mail address.
    texts += [(500, good[1] + " more"), (501, good[3]), (502, "too short"), (503, None), (504, ""),
              (505, sentence(rng, 60) + " a.b@example.org"), (505, "x y " * 40)]
    spark.createDataFrame(rows_of(texts), DOCS).withColumn("quality", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed.doc_id) == [*range(1, 120, 2), 505]
    assert packed.groupby("sequence_id").length.sum().max() <= 4096


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
