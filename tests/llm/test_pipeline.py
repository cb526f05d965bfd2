"""The corpus pipeline, stage by stage, over made-up documents."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    words = "the river ran past old mills and quiet farms while people slept near warm stoves in winter".split()
    text = lambda n: " ".join(words[(n * i + i * i) % len(words)] + str(n) * (i % 3 == 0) for i in range(120))
    rows = [(i, text(i), "en", "s", 1) for i in range(20)] + [(20, text(3), "en", "s", 1), (21, "123 !!", "en", "s", 6), (22, None, None, None, None),
            (23, text(30) + ' token = "0123456789abcdef0123456789abcdef"', "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(range(20)) | {23}
    assert left[23].text.endswith(' [secret]"') and left[23].n_chars == len(left[23].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left)
