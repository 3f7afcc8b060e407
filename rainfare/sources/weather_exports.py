"""Readers for hourly weather exports: CSV files with a metadata preamble, one header and observation rows.

The header and UTC offset are per file, so these functions operate on an *exports* DataFrame with ``file_name`` and
``file_text`` columns. It is read from a directory or a table of downloaded files, and any extra columns are passed
through to every parsed row. Files are parsed in parallel, each within one task; a year of hourly data is about 250 KB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.columns import with_columns_evaluated_once
from rainfare.operators.gates import GateError
from rainfare.operators.keyed import join_skewed
from rainfare.session import scoped_settings
from rainfare.sinks.text_files import content_key, write_text_files

# Export format: the exact header including units, and the schemas of the metadata (line 2) and observation rows.
HEADER = "time,temperature_2m (°C),weather_code (wmo code),precipitation (mm)"
HEADER_PREFIX = "time,"
METADATA_FIELDS = (
    "latitude double, longitude double, elevation double, "
    "utc_offset_seconds int, timezone string, timezone_abbreviation string"
)
OBSERVATION_FIELDS = (
    "raw_time string, temperature_2m double, weather_code int, precipitation double"
)

BAD_HEADER = "bad_header"

# A CSV field and its trailing comma. Quoted commas are part of the field; an unclosed quote runs to the end of line.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.?|"")*+"?+)?+[^,]*+,'

# Spark assigns each file a 4 MB open cost, so a split holds at most 32 exports even if each is only a few KB.
_SPLITS_PER_TASK = 64


def read_weather(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the exports at a file, directory or glob path into typed observation rows.

    In strict mode, raise ``GateError`` if any file fails header validation. Otherwise, skip those files.
    """
    exports = read_export_folder(spark, path)
    if strict:
        audit = audit_headers(exports)
        passed_count, example_file = audit.selectExpr(
            "count_if(passes)", "min(IF(passes, NULL, file_name))"
        ).first()
        # Spark returns no row for a zero-byte file, so derive the failure count from the file listing.
        if failed_count := len(exports.inputFiles()) - passed_count:
            failure_summary = f"{failed_count} weather file(s), such as {example_file or 'an empty one'},"
            raise GateError(
                BAD_HEADER, f"{failure_summary} lack the single header {HEADER!r}"
            )
    return parse_exports(exports)


def read_export_folder(
    spark: SparkSession, path: str, decompress: bool = True
) -> DataFrame:
    """Recursively read the UTF-8 exports at a file, directory or glob path, one row per file.

    Disable ``decompress`` if no file is compressed: initializing Hadoop's text reader costs more than reading a
    small file.
    """
    # By default, Spark would launch one listing task per subdirectory.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with scoped_settings(spark, settings):
        if decompress:
            files, text = spark.read.text(
                path, wholetext=True, recursiveFileLookup=True
            ), F.col("value")
        else:
            files, text = spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            ), F.col("content").cast("string")
    file_name = F.url_decode(
        F.replace(
            F.substring_index("_metadata.file_path", "/", -1), F.lit("+"), F.lit("%2B")
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    return (
        files.select(file_name, text)
        .toDF("file_name", "file_text")
        .coalesce(num_partitions)
    )


def unpack_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Write the exports as files in a new directory and read them back with their original file names."""
    write_text_files(exports, "file_text", output_dir)
    files = read_export_folder(exports.sparkSession, output_dir, decompress=False)
    deduplicated = files.groupBy(content_key("file_text", written=True)).agg(
        F.first("file_text").alias("file_text")
    )
    file_names = exports.select("file_name", content_key("file_text", written=False))
    joined = join_skewed(file_names, deduplicated, ["content_key"]).drop("content_key")
    # The compressed text is so small that Spark would otherwise parse it all in one task.
    return joined.repartition(
        max(
            exports.sparkSession.sparkContext.defaultParallelism,
            files.rdd.getNumPartitions(),
        )
    )


def audit_headers(exports: DataFrame) -> DataFrame:
    """Add ``header_line``, ``time_line_count`` and ``passes`` (the file has one header, and it matches exactly)."""
    return _split_and_audit(exports).drop("_lines")


def extract_export_metadata(exports: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the metadata fields from its second line. Unparseable fields are null."""
    return exports.select("*", F.inline(F.array(_metadata()))).drop("file_text")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse the exports that pass header validation into one typed row per observation line.

    A line with an unparseable number or the wrong field count is flagged ``malformed``, and retains its raw text
    and parseable fields. Only empty and space-only lines are skipped.
    """
    passthrough_columns = [name for name in exports.columns if name != "file_text"]
    utc_offset = _metadata()["utc_offset_seconds"].alias("utc_offset_seconds")
    lines = (
        _split_and_audit(exports)
        .filter("passes")
        .select(*passthrough_columns, "header_line", "_lines", utc_offset)
        .selectExpr(
            "* EXCEPT (_lines)", "posexplode(_lines) AS (_index, raw_weather_row)"
        )
        .filter("_index >= header_line AND trim(raw_weather_row) != ''")
    )
    fields = _parse_csv_fields(F.col("raw_weather_row"), OBSERVATION_FIELDS)
    parsed = with_columns_evaluated_once(lines, {"_fields": fields}).select(
        *passthrough_columns,
        F.expr("_index + 1 AS line_number"),
        "raw_weather_row",
        "utc_offset_seconds",
        "_fields.*",
        F.expr("_fields._unparsed IS NOT NULL AS malformed"),
    )
    return parsed.drop("_unparsed")


def _split_and_audit(exports: DataFrame) -> DataFrame:
    lines = F.expr(r"split(replace(file_text, '\r\n', '\n'), '\n')")
    audit_columns = {
        "header_line": F.nullifzero(F.array_position("_lines", HEADER).cast("int")),
        "time_line_count": F.size(
            F.filter("_lines", lambda line: line.startswith(HEADER_PREFIX))
        ),
    }
    audited = with_columns_evaluated_once(exports, {"_lines": lines}).withColumns(
        audit_columns
    )
    return audited.withColumn(
        "passes", F.expr("header_line IS NOT NULL AND time_line_count = 1")
    )


def _metadata() -> Column:
    return _parse_csv_fields(
        F.expr(r"get(split(file_text, '\r?\n', 3), 1)"), METADATA_FIELDS
    ).dropFields("_unparsed")


def _parse_csv_fields(line: Column, schema: str) -> Column:
    """Parse a CSV line, collapsing extra fields into one because Spark's parser fails the task on too many fields."""
    field_count = schema.count(",") + 1
    needs_truncation = F.substring_index(line, ",", field_count + 1) != line
    truncated = F.regexp_replace(
        line, rf"(?s)\A((?:{_FIELD_PATTERN}){{{field_count}}}).*", "$1surplus"
    )
    options = {"columnNameOfCorruptRecord": "_unparsed"}
    return F.from_csv(
        F.when(needs_truncation, truncated).otherwise(line),
        f"{schema}, _unparsed string",
        options,
    )
