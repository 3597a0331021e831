"""Tests for per-wave parallelism on a large corpus."""

from forkcast.operators import blocks


def test_blocks_per_wave_increase_once_max_waves_is_reached(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_WAVES", 2)
    monkeypatch.setattr(blocks, "MIN_WAVE_TERMS", 1000)
    documents = spark.range(480).selectExpr(
        "'all' AS group", "id", "array_repeat(string(id), 10000) AS terms"
    )
    corpus = blocks.Blocks(documents, in_waves=True)
    assert sorted(map(tuple, corpus.frame.groupBy("wave").count().collect())) == [
        (0, 12),
        (1, 12),
    ]
    assert corpus.frame.selectExpr("sum(size(ids))").first()[0] == 480
