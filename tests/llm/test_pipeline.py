"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    item = sentence(rng, 30)
    clean = [sentence(rng, 80) for _ in range(60)]
    near = clean[0].split()
    near[40] = "changed"
    texts = [*clean, clean[3], " ".join(near), f"{clean[4][:90]} {item} {clean[5][:90]}", None]
    texts += [f"{sentence(rng, 30)} you zorgface {sentence(rng, 30)} zorgface" for _ in range(30)]
    near[42] = "too"  # 69 of 83 different shingles are shared with the first text
    texts.append(" ".join(near))
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(64 <= i < 94)) for i in range(len(texts))], "doc_id long, quality long, toxic long"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == {*range(60), 63}
    assert all(r.restored for r in result)
