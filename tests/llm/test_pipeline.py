"""The pipeline from documents to tokens."""

import corpus_pipeline
from reelhouse.llm.queries import table


def test_every_stage_works_on_what_the_last_one_kept(spark, medium_dir):
    docs = table(spark, medium_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, medium_dir), name)
        assert docs.columns == columns
        assert 0.7 * before < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.to_tokens(spark, docs, medium_dir)
    assert tokens.count() == before
