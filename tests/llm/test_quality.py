"""The quality classifier on small made-up texts."""

import random

from pyspark.sql import functions as F

from dimforge.llm import quality_classifier as Q


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    # Junk: a mark behind each word, or one word over and over.
    junk = [lambda w: " ".join(x + "%%%" for x in w), lambda w: " ".join([w[0]] * len(w))]
    docs = [(i, " ".join(draw(60)) if i % 3 else junk[i % 2](draw(60)), "clash") for i in range(600)]
    odd = [(600, None, None), (601, "", None), (602, " \n ", None), (None, "some words", None), (603, "x" * 3_000_000, None), docs[0]]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(600, 1), (None, 1), (5, None)], "doc_id long, quality int")
    scored = Q.score_quality(table, labels).withColumn("held", Q.held_out(F.col("doc_id"))).collect()
    assert len(scored) == 606 and all(0 <= r.quality_score <= 1 for r in scored)
    held = [(r.quality_score >= Q.KEEP_SCORE) == (r.doc_id % 3 > 0) for r in scored if r.held and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 100 and sum(held) >= 0.97 * len(held)
    assert len({r.quality_score for r in scored if r.doc_id in (600, 601, 602)}) == 1
    assert {r.quality_score for r in Q.score_quality(table, labels.where("quality is null")).collect()} == {0.5}
    assert Q.score_quality(table.limit(0), labels).count() == 0


def test_long_texts_are_read_in_pieces_alike(monkeypatch):
    text = " ".join(f"word{i % 97} and  more" for i in range(400))
    whole = sorted(sum((b.tolist() for b in Q.text_buckets(text)), []))
    monkeypatch.setattr(Q, "PIECE_CHARS", 1000)
    parts = sorted(sum((b.tolist() for b in Q.text_buckets(text)), []))
    # Only n-grams of white space alone depend on the cuts.
    assert abs(len(whole) - len(parts)) <= 2 * len(text) // 1000
