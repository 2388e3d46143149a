"""Text dominates corpus size, so joining derived results back to the documents must shuffle it only once."""

import re

import pytest

import corpus_pipeline
from tallyshelf.sources.scratch import materialize
from tests.llm.corpora import table

# During deduplication, the text column is shuffled as a `first` aggregate per key.
TEXT_SHUFFLE_PATTERN = re.compile(r"\) Exchange\nInput .*\b(?:text|first)#")


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_to_weights]
)
def test_stage_output_shuffles_text_once(spark_at_scale, capsys, stage):
    rows = [(1, "one page", "a"), (2, "another page", "b")]
    docs = materialize(
        table(spark_at_scale, "doc_id bigint, text string, source string", rows)
    )
    stage(spark_at_scale, docs, "").explain("formatted")
    assert len(TEXT_SHUFFLE_PATTERN.findall(capsys.readouterr().out)) == 1
