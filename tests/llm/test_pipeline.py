"""Test that each corpus pipeline stage takes effect on synthetic documents and leaves clean ones unchanged."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyshelf.sources.scratch import materialize
from tests.llm.corpora import (
    random_words,
    count_result_rows,
    table,
    with_colliding_columns,
    split_on_whitespace,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
FOOTER = "Every one of these pages ends in this line."
REPEATED = 7
TOXIC = 100
COPY = 101
NEAR_COPY = 102
QUOTING = 103


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(19)
    texts = {
        doc_id: " ".join(random_words(rng, 120, vocabulary=500)) for doc_id in range(60)
    }
    benchmark_text = " ".join(random_words(rng, 30))
    texts |= {
        doc_id: f"{texts[doc_id]} grubnik grubnik grubnik" for doc_id in range(50, 60)
    }
    texts |= {
        TOXIC: "grubnik " * 3 + texts[9][::-1],
        COPY: texts[3],
        NEAR_COPY: f"{texts[4]} more",
    }
    texts |= {
        QUOTING: f"So: {benchmark_text}",
        1: f"{texts[1]}\n{FOOTER}",
        2: f"{texts[2]}\n{FOOTER}",
    }
    texts |= {200: None, 201: "", 202: " ".join(random_words(rng, 50_000))}
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]))
        for doc_id, text in [*texts.items(), (None, "no id")]
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, [*rows, rows[REPEATED]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": with_colliding_columns(
            documents_df, "toxic", "n_removed", "component_id", "contaminated"
        ),
        "labels": table(
            spark,
            "doc_id bigint, quality int, toxic int",
            [(n, 1, int(n >= 50)) for n in range(20, 60)],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, benchmark_text)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        rows.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_its_target_documents(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, expected_ids = documents_df.dtypes, count_result_rows(
        documents_df, "doc_id"
    )
    removed_ids_by_stage = [
        [*range(50, 60), TOXIC],
        [COPY],
        [NEAR_COPY, REPEATED],
        [QUOTING],
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        documents_df = materialize(stage(spark, documents_df, folder))
        expected_ids -= Counter((doc_id,) for doc_id in removed_ids)
        assert (
            documents_df.dtypes == expected_dtypes
            and count_result_rows(documents_df, "doc_id") == expected_ids
        ), name

    rows = documents_df.collect()
    assert [row.doc_id for row in rows if FOOTER in (row.text or "")] == [1]
    assert all(
        row.toxic == "mine"
        and row.n_chars == (None if row.text is None else len(row.text))
        for row in rows
    )
    blocks = corpus_pipeline.STAGES[-1][1](spark, documents_df, folder).collect()
    assert all(
        len(split_on_whitespace(block.text)) == block.n_words for block in blocks
    )
    assert all(
        (doc_id,) in expected_ids for block in blocks for doc_id in block.doc_ids
    )
    word_budget = 1.5 * sum(len(split_on_whitespace(row.text)) for row in rows)
    assert sum(block.n_words for block in blocks) == pytest.approx(word_budget, abs=2)


def test_deduplicates_rows_with_same_id_and_text(spark_at_scale):
    unique_rows = [
        (1, "one page", "en", "a"),
        (1, "another page", "en", "a"),
        (3, None, None, None),
    ]
    null_id_rows = [(None, "one page", "en", "a")] * 2
    duplicate_rows = [
        *[(1, "one page", "en", "b")] * 300,
        *unique_rows,
        (2, "One page", "en", "a"),
        (2, "One page", "en", "a"),
    ]
    documents_df = table(
        spark_at_scale, DOCUMENTS_SCHEMA, [*duplicate_rows, *unique_rows, *null_id_rows]
    )
    tagged_df = with_colliding_columns(documents_df, "row", "count").withColumn(
        "tags", F.create_map(F.lit("from"), "source")
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark_at_scale, tagged_df, "")
    assert deduped_df.dtypes == tagged_df.dtypes
    assert count_result_rows(deduped_df, *documents_df.columns) == Counter(
        [*unique_rows, *null_id_rows]
    )


def test_empty_tables_yield_empty_mix(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
