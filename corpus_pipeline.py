"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
Documents are not dropped for having null or empty text, but they contribute no words to the mix.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.llm.decontamination import find_contamination
from tallyshelf.llm.frames import WORD_PATTERN
from tallyshelf.llm.jaccard_join import JaccardJoin
from tallyshelf.llm.line_dedup import dedup_lines
from tallyshelf.llm.queries import (
    read_table,
    build_standard_mix,
    score_standard_toxicity,
)
from tallyshelf.session import build_session
from tallyshelf.sources.scratch import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`."""
    return _unpack_rows(
        score_standard_toxicity(
            _pack_rows(docs), read_table(spark, sf_dir, "labels")
        ).filter("NOT toxic")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that lose all their words."""
    is_modified = F.col("n_removed") > 0
    deduplicated = dedup_lines(_pack_rows(docs)).withColumn("text", F.col("kept_text"))
    filtered = deduplicated.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        filtered = filtered.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_rows(filtered)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Among rows with the same ID and text, the one whose JSON sorts first is kept. Rows with a null ID are all kept.
    """
    return _unpack_rows(
        JaccardJoin()
        .components(_deduplicate_documents(_pack_rows(docs)))
        .filter("component_id <=> doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in `sf_dir`."""
    flagged = find_contamination(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the blocks of the standard mix, keyed by shard and slot, with their `doc_ids` and `text`."""
    blocks = build_standard_mix(docs).text_blocks(docs)
    content_columns = {
        "doc_ids": F.col("spans.doc_id"),
        "text": F.array_join("spans.text", "\n\n"),
    }
    return blocks.withColumns(content_columns).drop("spans")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as retain:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write the mix partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the mix")
    args = parser.parse_args()
    blocks = run(build_session(), args.input)
    blocks.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        args.output, partitionBy="shard"
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operator outputs cannot overwrite input columns of the same name."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _deduplicate_documents(packed: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, comparing text only for rows with a duplicate ID."""
    duplicate_ids = materialize(
        packed.groupBy("doc_id").count().filter("count > 1").select("doc_id").dropna()
    )
    if duplicate_ids.isEmpty():
        return packed
    duplicate_groups = packed.join(duplicate_ids, "doc_id", "semi").groupBy(
        "doc_id", "text"
    )
    deduplicated = duplicate_groups.agg(F.min_by("row", F.to_json("row")).alias("row"))
    return materialize(
        packed.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
    )


def _unpack_rows(packed: DataFrame) -> DataFrame:
    return packed.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
