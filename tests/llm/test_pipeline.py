"""The stages in turn over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_chain(spark, odd_dir):
    docs = before = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd_dir).cache()
        assert after.columns == docs.columns
        if name == "source mix":
            assert after.count() > 0
        else:
            assert 0.5 * before.count() < after.count() < before.count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, odd_dir)
    assert packed.filter("piece = 0").count() == before.count()


def ids(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_each_stage_drops_the_documents_it_should(spark, documents, tmp_path):
    # "glorbin" is made up; the labels call its texts toxic
    clean = [(i, " ".join(f"w{i * 1000 + k}" for k in range(120)), "s") for i in range(60)]
    toxic = [(100 + i, f"glorbin {clean[i][1]}", "s") for i in range(40)]
    exact, near = (200, clean[0][1], "s"), (201, clean[1][1] + " end", "s")
    docs = documents([*clean, *toxic, exact, near, (0, "an id used twice, for another text", "s")])
    labels = [(r[0], int(r in toxic)) for r in clean + toxic if r[0] != 0]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    rest = stages["toxicity"](spark, docs, str(tmp_path))
    assert ids(rest) == sorted([0, *range(60), 200, 201])
    rest = stages["exact dedup"](spark, rest, str(tmp_path))
    assert ids(rest) == [*range(60), 200, 201]
    assert ids(stages["near dedup"](spark, rest, str(tmp_path))) == [*range(60), 200]
