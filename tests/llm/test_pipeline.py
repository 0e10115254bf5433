"""All stages of the corpus pipeline in a row, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from aidledger.llm import byte_pairs

MAKE = random.Random(8)
WORDS = ["".join(MAKE.choice("abcdefghijklmnop") for _ in range(MAKE.randint(3, 8))) for _ in range(2000)]


def prose(n: int) -> str:
    return " ".join(MAKE.choices(WORDS, k=n))


def test_each_stage_takes_effect_and_keeps_other_columns(spark, scratch):
    texts = {i: prose(80) for i in range(200)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] += " awful trash" * 5
    item, repeated = prose(12), prose(20)
    texts |= {301: texts[1], 303: texts[3] + " more", 305: prose(40) + " " + item + " " + prose(40)}
    texts |= {307: prose(80) + "\n" + repeated, 309: prose(80) + "\n" + repeated, 311: None, 313: ""}
    # The columns after lang carry names that the stages use themselves.
    own = ["spans", "items", "evidence", "_host", "n_hit", "line", "tag 1"]
    rows = [(i, t, "s", "xx", *[f"{n} {i}" for n in own]) for i, t in texts.items()]
    columns = ["doc_id long", "text string", "source string", "lang string", *[f"`{n}` string" for n in own]]
    spark.createDataFrame(rows, ", ".join(columns)).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    clean = {i for i in range(200) if i % 4} - {1, 3}
    assert clean | {307, 309} <= set(found)
    assert not set(found) & (toxic | {305})
    assert len({1, 301} & set(found)) == len({3, 303} & set(found)) == 1
    assert sum(repeated in found[i].text for i in (307, 309)) == 1
    assert all(found[i][n] == f"{n} {i}" for i in found for n in own)
    pairs = byte_pairs.BytePairs(byte_pairs.vocabulary_file())
    assert all(pairs.decode(r.tokens).decode() == r.text for r in found.values() if r.text)
