"""The whole pipeline over a small corpus made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(2)
    stock = [a + b for a in ("ri", "sto", "hou", "mea", "lan", "wi") for b in ("ver", "ne", "se", "dow", "tern", "nd", "ck")]
    words = lambda n: " ".join(rnd.choice([*stock, *["the", "of", "and"] * 5]) + ("" if rnd.random() < 0.9 else str(rnd.randrange(99))) for _ in range(n))
    question = "which copper heron eats the old telegraph wire at dawn, and who repairs it before noon?"
    texts = [words(rnd.randrange(60, 200)) for _ in range(30)]
    texts += [texts[0], f"{words(80)} {question} {words(40)}", "# $ % | # $ % |" * 20, None, ""]
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{*range(32)}, {*range(30), 31}, {*range(30)}]
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert index and {r.doc_id for r in index} <= {*range(30)} and all(r.n_tokens > 1 for r in index)
