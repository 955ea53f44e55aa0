"""Tests for CSV, SQL file and database sources."""

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import to_multiset, rows_of
from tieout import SchemaError, SourceError
from tieout.sinks.quarantine import write_with_quarantine
from tieout.sources.csv_files import read_csv, read_typed_csv

# Dummy credentials.
CREDENTIALS = {
    "host": "db.invalid",
    "database": "staff",
    "user": "auditor",
    "password": "made-up;secret",
}


@pytest.fixture
def file_with(tmp_path):
    def write(text):
        path = tmp_path / f"file-{uuid.uuid4().hex}"
        path.write_bytes(text.encode())
        return str(path)

    return write


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_values_are_read_as_untrimmed_strings(spark, file_with, line_end):
    lines = [
        '\N{ZERO WIDTH NO-BREAK SPACE} Id ,"Street, No."',
        '007," a ""b"", \\"',
        "NA",
        '"",',
        '#2,"x\ny"',
    ]
    df = read_csv(spark, file_with(line_end.join(lines)))
    assert df.columns == ["Id", "Street, No."]
    assert rows_of(df) == [
        ("007", ' a "b", \\'),
        ("NA", None),
        (None, None),
        ("#2", "x\ny"),
    ]


def test_csv_type_inference_uses_all_values(spark, file_with):
    df = read_csv(
        spark, file_with("a,b,c,d,e.f\n1,1,true,1,\n,2.5e1,FALSE, 2,"), infer_types=True
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert rows_of(df) == [(1, 1.0, True, "1", None), (None, 25.0, False, " 2", None)]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("a,b\n1,2,", SourceError, "more cells"),
        ("a,a\n1,2", SchemaError, "collide"),
        ("", SourceError, "no header"),
    ],
)
def test_malformed_csv_is_rejected(spark, file_with, text, error, message):
    with pytest.raises(error, match=message):
        read_csv(spark, file_with(text))


# Synthetic CSV records with hard-to-detect boundaries, mapped to their expected field values.
EDGE_CASE_RECORDS = {
    "1,a\n": ("1", "a"),
    "2,b\r\n\r\n\n": ("2", "b"),
    '3,"a ""b"", \\"\r\n': ("3", 'a "b", \\'),
    '4,"two\r\nlines\r"\n': ("4", "two\r\nlines\r"),
    '"5\n","\n\n""\n,"\n': ("5\n", '\n\n"\n,'),
    '6,5" disk\n': ("6", '5" disk'),
    '7" by 8,"open\nagain"\n': ('7" by 8', "open\nagain"),
    "8,a\rb\r\r\n": ("8", "a\rb\r"),
    " \n": (" ", None),
    '9,"' + "9,fake\n" * 60 + '"\n': ("9", "9,fake\n" * 60),
}


@pytest.mark.parametrize("block_bytes", ["128m", "97"])
@pytest.mark.parametrize("header", ["n,text\n", "n,text\r\n", "n,text\r\r\n"])
def test_csv_parsing_is_independent_of_partition_size(
    spark, file_with, settings, header, block_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    df = read_csv(
        spark, file_with(header + "".join(EDGE_CASE_RECORDS) * 3), order_column="line"
    )
    assert (
        rows_of(df.orderBy("line").drop("line")) == list(EDGE_CASE_RECORDS.values()) * 3
    )


def test_large_multiline_csv_among_small_files_is_split(spark, tmp_path, settings):
    for file_index in range(20):
        (tmp_path / f"{file_index}.csv").write_text(
            "n,text\n" + '1,"a\nb"\n' * (10_000 if file_index == 7 else 1)
        )
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    df = read_csv(spark, str(tmp_path), order_column="at")
    assert to_multiset(df.drop("at")) == {("1", "a\nb"): 10_019}
    assert max(to_multiset(df.select("at.file", "at.block")).values()) < 2_000


def test_null_markers_match_whole_values_and_skip_headers(spark, file_with):
    df = read_csv(
        spark,
        file_with('NA,b\nNA," NA"\n"NA",na\n7,'),
        infer_types=True,
        null_markers=["NA"],
    )
    assert df.columns == ["NA", "b"] and to_multiset(df) == to_multiset(
        [(None, " NA"), (None, "na"), (7, None)]
    )


def test_csv_part_files_require_matching_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text(",a,b\n0,1,2")
    (tmp_path / "2.csv").write_text(",a,b\n3,4,5")
    assert to_multiset(read_csv(spark, str(tmp_path))) == to_multiset(
        [("0", "1", "2"), ("3", "4", "5")]
    )
    (tmp_path / "3.csv").write_text(",b,a\n6,7,8")
    with pytest.raises(SourceError, match="different headers"):
        read_csv(spark, str(tmp_path))


def test_invalid_records_are_quarantined_with_raw_text(spark, file_with, tmp_path):
    invalid_records = {
        "1,1.005": "pay",
        '"x",1': "id",
        "1,1,2025-02-30": "since",
        "1,1,2025-1-1": "since",
    }
    invalid_records |= dict.fromkeys(
        ['1,,," a,b ",', "1,,,,,", '"1","2.0",2025-01-01,"x\r\ny",""'], "too_many_cells"
    )
    path = file_with(
        "\n".join(
            ["any,header,at,all", " 7 ,-1.5,2024-02-29, note ", "8", *invalid_records]
        )
    )
    parsed_df = read_typed_csv(
        spark,
        path,
        StructType.fromDDL("id long, pay decimal(6,2), since date, note string"),
    )
    write_with_quarantine(parsed_df, str(tmp_path / "pay"))
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/pay/rows={name}")
        for name in ("valid", "quarantined")
    )
    expected_valid = [
        (7, Decimal("-1.5"), date(2024, 2, 29), " note "),
        (8, None, None, None),
    ]
    assert to_multiset(valid_df.drop("problem", "raw_record")) == to_multiset(
        expected_valid
    )
    assert (
        dict(rows_of(quarantined_df.select("raw_record", "problem"))) == invalid_records
    )
