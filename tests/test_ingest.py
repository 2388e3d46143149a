"""Test that CSV ingestion is lossless and rejects malformed input. All input files are synthetic."""

import csv
from collections import Counter

import pytest

from tallyshelf import Inputs, MissingTableError, SchemaError
from tallyshelf.jobs.ingest import RAW_SOURCES, ingest_csv
from tallyshelf.sources.inputs import SOURCES
from tests.chains import make_edge_case_chain, day


def load(spark, tmp_path, name: str, text: str):
    (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    ingest_csv(spark, str(tmp_path), str(tmp_path / "typed"), [name])
    return Inputs(spark, str(tmp_path / "typed"))[name].collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_is_lossless_and_idempotent(spark, tmp_path, line_end):
    chain = make_edge_case_chain()
    chain["holiday_events"].append(
        (day(0), " padded ", "a\r\nb", "back\\slash", '🎉, quoted "twice"', True)
    )
    for name in RAW_SOURCES:
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as csv_file:
            csv.writer(csv_file, lineterminator=line_end).writerows(
                [SOURCES[name].types, *chain[name]]
            )

    ingest_csv(spark, str(tmp_path), str(tmp_path / "typed"))
    summary = {
        row.source: row
        for row in ingest_csv(spark, str(tmp_path), str(tmp_path / "typed")).collect()
    }

    for name in RAW_SOURCES:
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in chain[name]
        ]
        values = [value for row in rows for value in row]
        assert Counter(
            map(tuple, Inputs(spark, str(tmp_path / "typed"))[name].collect())
        ) == Counter(rows)
        assert summary[name][1:4] == (
            len(rows),
            values.count(None),
            sum(len(v) for v in values if isinstance(v, str)),
        )


@pytest.mark.parametrize(
    "odd_cities",
    [
        {},
        {250: "Old\nPort"},
        {7: "Old\rPort"},
        {3: 'A "long"\r\n\nlist, ' * 900},
        dict.fromkeys(range(500), "O\nPort"),
    ],
    ids=[
        "no break",
        "one break",
        "a return",
        "a field over several splits",
        "breaks everywhere",
    ],
)
def test_large_file_is_split_across_tasks_despite_embedded_newlines(
    spark, tmp_path, odd_cities
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stores = [
        (store_nbr, odd_cities.get(store_nbr, 'The "Old", Port'), None, " A", 1)
        for store_nbr in range(500)
    ]
    with open(
        tmp_path / "store_master.csv", "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        csv.writer(csv_file).writerows([SOURCES["store_master"].types, *stores])

    ingest_csv(session, str(tmp_path), str(tmp_path / "typed"), ["store_master"])

    ingested_df = Inputs(session, str(tmp_path / "typed"))["store_master"]
    assert sorted(ingested_df.collect()) == stores
    assert (
        max(
            row_count
            for _, row_count in ingested_df.groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        < 250
    )


def test_unmatched_quote_does_not_merge_records(spark, tmp_path):
    text = 'store_nbr,city,province,store_type,store_cluster\n1,24" Wide,,A,1\n2,"a\nb","",A,1\n3,6",,A,1\n'
    locations = [row[1:3] for row in load(spark, tmp_path, "store_master", text)]
    assert locations == [('24" Wide', None), ("a\nb", None), ('6"', None)]


@pytest.mark.parametrize("line", ['2,"a\nb",,A', '2,"a\nb",,A,1,9', '2,"a\nb",,A,one'])
def test_malformed_multiline_record_raises(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED"):
        load(
            spark,
            tmp_path,
            "store_master",
            f"store_nbr,city,province,store_type,store_cluster\n{line}\n",
        )


def test_failed_ingest_preserves_existing_table(spark, tmp_path):
    original_rows = load(
        spark, tmp_path, "oil_prices", "price_date,oil_price\n2020-01-01,5\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(spark, tmp_path, "oil_prices", "price_date,oil_price\n2020-01-01,dear\n")
    assert (
        Inputs(spark, str(tmp_path / "typed"))["oil_prices"].collect() == original_rows
    )


def test_resolves_columns_by_name_despite_byte_order_mark(spark, tmp_path):
    assert load(
        spark, tmp_path, "oil_prices", f'\ufeffoil_price,"price_date"\n51.5,{day(0)}\n'
    ) == [(day(0), 51.5)]


def test_missing_source_raises_before_writing(spark, tmp_path):
    (tmp_path / "oil_prices.csv").write_text("price_date,oil_price\n")
    with pytest.raises(MissingTableError, match="daily_sales"):
        ingest_csv(spark, str(tmp_path), str(tmp_path / "typed"))
    assert not (tmp_path / "typed").exists()


@pytest.mark.parametrize("text", ["price_date\n2020-01-01\n", ""])
def test_missing_column_raises(spark, tmp_path, text):
    with pytest.raises(SchemaError, match="missing column oil_price"):
        load(spark, tmp_path, "oil_prices", text)


@pytest.mark.parametrize(
    "line",
    ["2020-01-01,dear", "01.02.2020,5", "2020-02-30,5", "2020-1-2,5", "2020-01-01,5,6"],
)
def test_unparsable_line_raises(spark, tmp_path, line):
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|INCONSISTENT_BEHAVIOR_CROSS_VERSION"
    ):
        load(spark, tmp_path, "oil_prices", f"price_date,oil_price\n{line}\n")
    assert not (tmp_path / "typed/oil_prices.parquet/_SUCCESS").exists()
