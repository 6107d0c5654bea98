"""The corpus pipeline over the smallest tables."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm.packing import windows
from strata.llm.staging import corpus_table, finished_steps


def test_run_resumes_and_gives_tokens(spark, small_dir, tmp_root, monkeypatch):
    stages = corpus_pipeline.STAGES

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:-1], (stages[-1][0], stopped)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_dir, tmp_root)
    done = finished_steps(spark, tmp_root)
    assert set(done) == {name for name, _ in stages[:-1]}
    docs = corpus_table(spark, small_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for name, _ in stages[:-1]:
        docs = spark.read.parquet(done[name])
        assert docs.columns == columns, name
        assert 0.5 * rows < docs.count() <= rows, name
        rows = docs.count()

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, stopped) for name, _ in stages[:-1]), stages[-1]])
    pieces = corpus_pipeline.run(spark, small_dir, tmp_root)
    packed = {r.sequence_id: r.tokens for r in windows(pieces).collect()}
    texts = {}
    for p in pieces.orderBy("doc_id", "start").collect():
        ids = packed[p.sequence_id][p.offset:p.offset + p.length]
        assert len(ids) == p.length
        texts.setdefault(p.doc_id, []).extend(ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    prepared = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) == set(prepared)
    for doc, ids in texts.items():
        assert ids == [*tokenizer.encode(prepared[doc] or "", add_special_tokens=False).ids, 2]
