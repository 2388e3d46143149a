"""Test on the sample corpus that each query matches its reference SQL or accurately predicts held-out labels."""

from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshelf.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.test_line_dedup import brute_force_line_dedup as plain_line_search

DEFINITIONS = {
    "url_verdicts": queries.url_verdicts,
    "benchmark_overlap": queries.benchmark_overlap,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "text_measures": queries.quality_verdicts,
    "repeated_passages": queries.repeated_passages,
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(queries.load_reference_sql(name)).to_arrow_table()
    assert_same_rows(
        DEFINITIONS[name](spark, sample_dir).select(expected.column_names), expected
    )


def test_every_reference_sql_file_is_covered():
    sql_files = resources.files("tallyshelf.llm").joinpath("sql").iterdir()
    assert {file.name.removesuffix(".sql") for file in sql_files} == set(DEFINITIONS)


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.score_standard_toxicity(
        documents_df, labels_df.filter("doc_id % 4 > 0")
    )
    joined_df = labels_df.filter("doc_id % 4 = 0").join(
        scored_df.selectExpr("doc_id", "int(toxic) AS found"), "doc_id"
    )
    positive_rates = dict(joined_df.groupBy("toxic").avg("found").collect())
    assert positive_rates[1] > 0.75 and positive_rates[0] < 0.02


def test_quality_predictions_match_labels(spark, sample_dir):
    scored_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    joined_df = scored_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        joined_df.groupBy("quality").agg(F.avg(F.expr("int(kept)"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_repeated_lines_match_brute_force(spark, sample_dir):
    rows = [
        tuple(row)
        for row in queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    actual = queries.repeated_lines(spark, sample_dir).collect()
    assert Counter(
        (*row[:3], tuple(row.removed_runs), row.text) for row in actual
    ) == plain_line_search(rows, 20, 1)


def test_standard_mix_meets_all_source_targets(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    sources = usage.groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first"}
    )
    assert (usage.taken <= 2 * usage["size"]).all() and (
        (sources.taken - sources.target).abs() <= 0.5
    ).all()
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
    target_per_weight = sources.target / np.resize([5, 2, 1], len(sources))
    assert np.allclose(
        target_per_weight[sources.target < 2 * sources.source_size],
        target_per_weight.max(),
    )
