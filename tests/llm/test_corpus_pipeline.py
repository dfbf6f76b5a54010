"""The stages in order over made-up documents: each decision takes effect and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, secret = prose(14), "token = abcdEFGH1234ijkl5678"  # a made-up credential
    rows = [(i, prose(draw.randint(40, 90)), "en", draw.choice(["a", "b"]), 0) for i in range(400)]
    rows += [(400 + i, rows[i][1], "en", "a", 0) for i in range(10)]
    rows += [(500, "too short", "en", "a", 0), (501, None, None, None, None), (None, prose(50), "en", None, 3)]
    rows += [(502, f"{prose(60)} {passage} {prose(60)}", "en", "b", 0), (503, f"{prose(60)} {secret} {prose(9)}", "en", "b", 0)]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, 1, 0) for i in range(410)] + [(500, 0, 0)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, scratch_dir)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        after.write.parquet(f"{scratch_dir}/stage-{number}")
        docs = spark.read.parquet(f"{scratch_dir}/stage-{number}")
        kept.append({r.doc_id: r for r in docs.collect()})
    assert kept[0].keys() >= {*range(410), None, 502, 503} and not kept[0].keys() & {500, 501}
    assert kept[1].keys() == kept[0].keys() - set(range(400, 410))
    assert kept[2].keys() == kept[1].keys() == kept[3].keys()
    assert passage in kept[1][502].text and passage not in kept[2][502].text
    assert secret not in kept[3][503].text and kept[3][503].n_chars == len(kept[3][503].text)
    assert kept[3][7].text == rows[7][1]
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert mixed.columns == [*docs.columns, "copy"] and 1.4 < mixed.count() / len(kept[3]) < 1.6
