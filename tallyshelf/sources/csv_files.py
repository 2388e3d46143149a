"""RFC 4180 CSV readers and read/write options that never trim or alter text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.sources.schema import TableSpec
from tallyshelf.sources.scratch import materialize

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel is a Unicode
# noncharacter, so it never occurs in text. Unquoted empty fields are null either way.
_NULL_SENTINEL = "\uffff"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    *,
    line_breaks: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the columns in the CSV header using their declared types. Undeclared columns are read as strings.

    The schema is never inferred. An unparsable value, a wrong field count or a mismatched header fails the action
    that reads it. With `line_breaks`, each file is read by a single task; for large files see `read_large_csv`.
    """
    header = _read_header(spark, path)
    if not _parse_column_names(header):
        return spark.range(0).select()

    options = {
        **CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": line_breaks,
    }
    if header.endswith("\r"):
        options["lineSep"] = "\r\n"
    if keep_empty_text:
        options["nullValue"] = _NULL_SENTINEL
    return (
        spark.read.schema(spec.schema_for(_parse_column_names(header)))
        .options(**options)
        .csv(path)
    )


def read_large_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Like `read_csv`, but split files across tasks even if fields contain line breaks.

    A line starts inside a quoted field if an odd number of quotes precedes it in its file. One pass counts the quotes
    per split. Only splits containing part of a multiline record are then shuffled to reassemble those records.
    """
    if "string" not in spec.types.values():
        return read_csv(spark, path, spec, line_breaks=False)
    split_key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        split_key.alias("split"), "value"
    )
    multiline_splits_df = materialize(_find_multiline_splits(lines_df))
    if multiline_splits_df.isEmpty():
        return read_csv(spark, path, spec, line_breaks=False)
    reassembled_df = materialize(_reassemble_records(lines_df, multiline_splits_df))
    if not reassembled_df.filter(~F.col("value").rlike(_RECORD_PATTERN)).isEmpty():
        # A stray quote in an unquoted field invalidates the quote count. Fall back to parsing whole files.
        return read_csv(spark, path, spec)

    header = _read_header(spark, path)
    record = F.regexp_replace("value", r"\r\z", "")
    records_df = (
        lines_df.join(multiline_splits_df, "split", "left_anti")
        .select("value")
        .union(reassembled_df)
    )
    fields = F.from_csv(
        record,
        spec.schema_for(_parse_column_names(header)),
        {**CSV_OPTIONS, "header": "false", "mode": "FAILFAST"},
    )
    stripped_header = header.removesuffix("\r")
    return records_df.filter(
        ~F.col("value").isin("", "\r", stripped_header, f"{stripped_header}\r")
    ).select(F.inline(F.array(fields)))


def _read_header(spark: SparkSession, path: str) -> str:
    first_row = spark.read.text(path, lineSep="\n").first()
    return first_row.value.removeprefix("\ufeff") if first_row else ""


def _parse_column_names(header: str) -> list[str]:
    return [name.strip('"') for name in header.removesuffix("\r").split(",") if name]


def _has_odd_quote_count() -> Column:
    """Return whether a line has an odd quote count, marking the first or last line of a multiline record."""
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2 == 1


def _find_multiline_splits(lines_df: DataFrame) -> DataFrame:
    """Find splits with multiline fields. `before` is the number of earlier lines in the file with an odd quote count."""
    has_embedded_cr = F.instr("value", "\r").between(1, F.length("value") - 1)
    split_stats_df = lines_df.groupBy("split").agg(
        F.count_if(_has_odd_quote_count()).alias("odd"),
        F.bool_or(has_embedded_cr).alias("has_return"),
    )
    prior_odd_quote_lines = F.sum("odd").over(
        Window.partitionBy("split.file").orderBy("split.start")
    ) - F.col("odd")
    multiline_splits_df = split_stats_df.withColumn(
        "before", prior_odd_quote_lines
    ).filter("odd > 0 OR before % 2 = 1 OR has_return")
    return multiline_splits_df.select("split", "before")


def _reassemble_records(
    lines_df: DataFrame, multiline_splits_df: DataFrame
) -> DataFrame:
    """Return complete records for the given splits. Pairs of lines with odd quote counts delimit multiline records."""
    split_lines_df = lines_df.withColumn(
        "serial", F.monotonically_increasing_id()
    ).join(multiline_splits_df, "split")
    preceding_window = (
        Window.partitionBy("split")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted_df = split_lines_df.withColumn(
        "before",
        F.col("before") + F.count_if(_has_odd_quote_count()).over(preceding_window),
    )
    is_fragment = _has_odd_quote_count() | (F.col("before") % 2 == 1)
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split.start", "serial", "value"))
    )["value"]
    multiline_records_df = (
        counted_df.filter(is_fragment)
        .groupBy("split.file", F.shiftright("before", 1))
        .agg(sorted_fragments.alias("parts"))
    )
    return (
        counted_df.filter(~is_fragment)
        .select("value")
        .union(multiline_records_df.select(F.array_join("parts", "\n")))
    )
