"""Tests for reading weather export files. All invalid headers and lines are synthetic."""

import gzip

import pytest

from rainfare import GateError
from rainfare.sources.weather_exports import (
    HEADER,
    audit_headers,
    extract_export_metadata,
    parse_exports,
    read_export_folder,
    read_weather,
    unpack_exports,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_export_row,
    make_export_text,
    make_df,
    collect_rows,
    utc,
    collect_values,
)

VALID_LINE = "2024-01-09T14:00,3.4,61,0.7"
FIELDS = ("raw_time", "temperature_2m", "weather_code", "precipitation", "malformed")

INVALID_FILES = {
    "reordered": make_export_text(
        [VALID_LINE],
        header="time,precipitation (mm),weather_code (wmo code),temperature_2m (°C)",
    ),
    "other units": make_export_text(
        [VALID_LINE], header=HEADER.replace("(mm)", "(inch)")
    ),
    "missing column": make_export_text([VALID_LINE], header=HEADER.rpartition(",")[0]),
    "padded": make_export_text([VALID_LINE], header=f"{HEADER} "),
    "absent": make_export_text([VALID_LINE], header=""),
    "repeated": make_export_text([VALID_LINE, HEADER]),
    "followed by another": make_export_text([VALID_LINE, "time,wind"]),
    "zero bytes": "",
}


def test_read_weather_preserves_per_file_offset_and_line_numbers(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(
        make_export_text([VALID_LINE, "", "  ", VALID_LINE, ""], -14400).encode()
    )
    (tmp_path / "crlf.csv").write_bytes(
        make_export_text([VALID_LINE, "\t"], "0.0", ending="\r\n").encode()
    )

    weather_df = read_weather(spark, str(tmp_path))

    assert_same_rows(
        weather_df.select(
            "file_name", "line_number", "utc_offset_seconds", "raw_weather_row"
        ),
        [
            ("a b+c%20.csv", 5, -14400, VALID_LINE),
            ("a b+c%20.csv", 8, -14400, VALID_LINE),
            ("crlf.csv", 5, None, VALID_LINE),
            ("crlf.csv", 6, None, "\t"),
        ],
    )
    assert read_weather(spark, str(tmp_path / "crlf.csv")).count() == 2
    assert read_weather(spark, f"{tmp_path}/c*.csv").count() == 2


@pytest.mark.parametrize("fault", INVALID_FILES)
def test_file_with_invalid_header_raises_in_strict_mode_and_is_skipped_otherwise(
    spark, tmp_path, fault
):
    (tmp_path / "good.csv").write_text(make_export_text([VALID_LINE]), encoding="utf-8")
    (tmp_path / "bad.csv").write_text(INVALID_FILES[fault], encoding="utf-8")

    with pytest.raises(
        GateError, match="bad_header: 1 weather file.*(bad.csv|an empty one)"
    ):
        read_weather(spark, str(tmp_path))
    assert collect_values(
        read_weather(spark, str(tmp_path), strict=False), "file_name"
    ) == ["good.csv"]


def test_malformed_line_preserves_raw_text_and_parsable_fields(any_session):
    expected = {
        "t,1.5,3,0.2": ("t", 1.5, 3, 0.2, False),
        " t , 1.5 ,,": (" t ", 1.5, None, None, False),
        "t,NaN,3,-Inf": ("t", NAN, 3, -INF, False),
        '"t,u","1.5",3,0': ("t,u", 1.5, 3, 0.0, False),
        "t,cold,3,0.2": ("t", None, 3, 0.2, True),
        "t,1.5,3.0,0.2": ("t", 1.5, None, 0.2, True),
        "t,1.5, 3,0.2": ("t", 1.5, None, 0.2, True),
        "t,1.5": ("t", 1.5, None, None, True),
        "t,1.5,3,0.2,": ("t", 1.5, 3, 0.2, True),
        "t,1.5,3,0.2" + ",9" * 30_000: ("t", 1.5, 3, 0.2, True),
    }

    parsed_df = parse_exports(
        make_df(
            any_session, "weather_files", [make_export_row("a.csv", list(expected))]
        )
    )

    assert_same_rows(
        parsed_df.select("raw_weather_row", *FIELDS),
        [(line, *fields) for line, fields in expected.items()],
    )
    assert parsed_df.filter("malformed").count() == 6


def test_header_audit_and_metadata_extraction_are_independent(any_session):
    file_texts = {
        "bare": f"{HEADER}\n{VALID_LINE}",
        "headless": "x\r\n1.5,east,3,19800, Asia/Kolkata,IST,more",
        "one": "x",
    }
    exports_df = make_df(
        any_session, "file_name string, file_text string", list(file_texts.items())
    )

    assert collect_rows(audit_headers(exports_df).drop("file_text")) == [
        ("bare", 1, 1, True),
        ("headless", None, 0, False),
        ("one", None, 0, False),
    ]
    assert collect_rows(extract_export_metadata(exports_df)) == [
        ("bare", None, 3.4, 61, None, None, None),
        ("headless", 1.5, None, 3, 19800, " Asia/Kolkata", "IST"),
        ("one", *[None] * 6),
    ]


def test_long_quoted_field_does_not_affect_other_fields(spark):
    commas = "," * 50_000
    lines = [
        f'"{commas}",1.5,3,0.2',
        f'"{commas}",1.5,3,0.2{commas}',
        f't,"{commas}",3,0.2',
    ]

    parsed_df = parse_exports(
        make_df(
            spark,
            "weather_files",
            [make_export_row("a.csv", lines, at=f'"{commas}",0')],
        )
    )

    assert collect_rows(
        parsed_df.sort("line_number"), *FIELDS, "utc_offset_seconds"
    ) == [
        (commas, 1.5, 3, 0.2, False, 0),
        (commas, 1.5, 3, 0.2, True, 0),
        ("t", None, 3, 0.2, True, 0),
    ]


def test_unpack_exports_round_trip_preserves_parsed_rows(spark, tmp_path):
    file_names = [
        "007",
        "",
        "_hidden",
        ".dotted",
        "a/b=c: ü%25+*.csv",
        "part-0",
        "Twin.csv",
        "twin.csv",
        "天気" * 500,
    ]
    export_rows = [
        make_export_row(name, [VALID_LINE, f"{len(name)} ends in a return\r"])
        for name in file_names
    ]
    exports_df = make_df(
        spark, "weather_files", [*export_rows, ("empty", "park", utc("2024-02-02"), "")]
    ).repartition(2)

    round_trip_df = parse_exports(unpack_exports(exports_df, str(tmp_path / "files")))

    assert_same_rows(
        round_trip_df, parse_exports(exports_df).select(round_trip_df.columns)
    )
    assert read_weather(
        spark, str(tmp_path / "files"), strict=False
    ).count() == 2 * len(file_names)
    assert len({file.parent for file in tmp_path.rglob("*.txt")}) == 2
    with pytest.raises(FileExistsError):
        unpack_exports(exports_df, str(tmp_path / "files"))


def test_small_exports_share_partitions_and_write_one_file_each(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    export_rows = [
        make_export_row(f"{i}.csv", [VALID_LINE], offset=i)
        for i in range(100 * parallelism)
    ]

    unpacked_df = unpack_exports(
        make_df(spark, "weather_files", export_rows), str(tmp_path / "files")
    )

    assert unpacked_df.rdd.getNumPartitions() == parallelism
    assert (
        read_export_folder(spark, str(tmp_path / "files")).rdd.getNumPartitions()
        == parallelism
    )
    assert sum(entry.is_file() for entry in tmp_path.rglob("*")) == len(export_rows)
    assert_same_rows(
        parse_exports(unpacked_df).select("file_name", "utc_offset_seconds"),
        [(f"{i}.csv", i) for i in range(len(export_rows))],
    )


@pytest.mark.parametrize("storage", ["file", "viewfs"])
def test_unpack_exports_writes_identical_bytes_across_filesystems(
    spark, tmp_path, storage
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./store", tmp_path.as_uri()
    )
    root_uri = tmp_path.as_uri() if storage == "file" else "viewfs://exports/store"
    contents = [b"", None, b"twin", b"twin", "°C\r".encode(), b"\xff no UTF-8"]
    binary_df = make_df(
        spark,
        "file_name string, content binary",
        [(str(i), content) for i, content in enumerate(contents)],
    )
    exports_df = binary_df.selectExpr("file_name", "string(content) AS file_text")

    unpacked_df = unpack_exports(exports_df, f"{root_uri}/all files")

    written_contents = [
        file.read_bytes() for file in (tmp_path / "all files").rglob("*.txt")
    ]
    assert sorted(written_contents) == sorted(
        (content or b"") + b"\r\n" for content in contents
    )
    assert_same_rows(
        unpacked_df.selectExpr("file_name", "lower(hex(file_text))"),
        [
            (str(i), f"{content.hex()}0d0a")
            for i, content in enumerate(contents)
            if content is not None
        ],
    )
    assert unpack_exports(exports_df.limit(0), f"{root_uri}/none").collect() == []


def test_read_weather_supports_gzip_exports(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(make_export_text([VALID_LINE]).encode())
    )

    assert collect_rows(
        read_weather(spark, str(tmp_path)), "file_name", "raw_weather_row"
    ) == [("a.csv.gz", VALID_LINE)]
