"""All stages of the corpus pipeline on small tables made for the test."""

from __future__ import annotations

import random
import tempfile

import numpy as np

import corpus_pipeline
from panelspark.llm import bpe


def test_stages_in_a_row(spark):
    # Made up for the test: toxic texts hold words that start with "grob".
    draw, word = random.Random(9), lambda: "".join(draw.choices("aeioulnrstdm", k=draw.randint(3, 9)))
    passage = " ".join(word() for _ in range(60))
    texts, toxic = {}, {}
    for i in range(400):
        words = [word() for _ in range(draw.randint(40, 120))]
        toxic[i] = int(i % 4 == 0)
        if toxic[i]:
            words[::9] = ["grob" + w for w in words[::9]]
        elif i % 4 == 1:
            words.insert(20, passage)
        texts[i] = " ".join(words)
    texts |= {401: texts[2], 402: texts[2].upper(), 403: None, 404: "  ", 405: None}
    folder = tempfile.mkdtemp(prefix="panelspark-corpus-")
    rows = [(i, text, "en", f"s{i % 3}", "own") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxicity string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "toxicity"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    wrong = [i for i in toxic if (i in left["toxicity"]) == bool(toxic[i])]
    assert len(wrong) < 8 and {401, 402, 403, 404, 405} <= left["toxicity"].keys()
    kept = left["near duplicates"]
    assert {2, 401, 402} & kept.keys() == {2} and len({403, 404, 405} & kept.keys()) == 1
    holders = [i for i, text in left["repeated passages"].items() if passage in (text or "")]
    assert len(holders) == 1 and left["repeated passages"].keys() == kept.keys()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(r.restored for r in tokens)
    encoder = bpe.encoder(bpe.read_ranks())
    assert all(encoder.decode(r.ids).decode() in (left["source mix"][r.doc_id] or "",) for r in tokens)
    assert {r.n_tokens for r in tokens} == {np.frombuffer(r.ids, "<u4").size for r in tokens}
    assert {tuple(r) for r in corpus_pipeline.run(spark, folder).collect()} == {tuple(r) for r in tokens}
