"""Test that landing deliveries as files preserves every record and keeps deliveries separate."""

import csv
import io
import random

import pytest

from remitscope.sources.files import LAYOUTS, SOURCES, SourceFiles
from remitscope.sources.landing import land_deliveries
from tests.building import make_df, make_service_line
from tests.comparing import assert_same_rows, collect_rows
from tests.deliveries import (
    make_csv_bytes,
    deliveries,
    parse_staging_rows,
    parse_deliveries,
)


def random_file(rng, source):
    """Generate well-formed CSV bytes with random values made of parser edge-case characters."""

    def random_value():
        return "".join(rng.choices('a,,""\n\r \\#é’\0\t\x1a', k=rng.randint(0, 4)))

    layout = LAYOUTS[source]
    buffer = io.StringIO(newline="")
    buffer.write(f"first line{layout.line_ending}")
    for _ in range(rng.randint(0, 6)):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=layout.line_ending)
        writer.writerow(
            [random_value() for _ in range(rng.choice([0, 1, 2, 7, 28, 30]))]
        )
    content = buffer.getvalue().removesuffix(rng.choice(["", layout.line_ending]))
    return content.encode(layout.encoding)


def test_landed_random_files_match_python_parser(spark):
    rng = random.Random(0)
    files = deliveries(
        *[(source, random_file(rng, source)) for source in SOURCES * 300]
    )
    landed = land_deliveries(make_df(spark, "source_files", files), records_per_file=50)
    for source in SOURCES:
        assert_same_rows(
            collect_rows(landed.read(source)), parse_deliveries(files, source)
        )


def test_malformed_quote_does_not_corrupt_other_fields_records_or_deliveries(spark):
    files = deliveries(
        (
            "hospitals",
            b'h\r\n1,"never closed,x\r\n2,5" nail,y\r\n3,"St" Ann,"a,b"\r\n4,"',
        ),
        ("hospitals", b'h\r\n5,lone\nfeed,"c,d"\r\n'),
    )
    landed = land_deliveries(make_df(spark, "source_files", files).coalesce(1))
    assert sorted(row[:4] for row in collect_rows(landed.read("hospitals"))) == [
        (1, "1", '"never closed', "x"),
        (1, "2", '5" nail', "y"),
        (1, "3", '"St" Ann', "a,b"),
        (1, "4", '"', ""),
        (2, "5", "lone\nfeed", "c,d"),
    ]


def test_handles_very_long_and_wide_records(spark):
    long_value = 'a "quoted",\nline ' * 100_000
    content = make_csv_bytes([make_service_line(last_name=long_value)]) + b"2," * 30_000
    landed = land_deliveries(
        make_df(spark, "source_files", deliveries(("medicare", content)))
    )
    rows = collect_rows(landed.read("medicare"), "npi", "last_name")
    assert sorted(rows) == [("1", long_value), ("2", "2")]


def test_skewed_deliveries_land_as_evenly_sized_files(spark):
    sizes = [250] + [1] * 50
    files = deliveries(
        *[("medicare", make_csv_bytes([make_service_line()] * size)) for size in sizes]
    )
    landed = land_deliveries(
        make_df(spark, "source_files", files).coalesce(1), records_per_file=100
    )
    assert landed.listing().count() == 3
    assert landed.read("medicare").count() == sum(sizes)


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
@pytest.mark.parametrize("source", SOURCES)
def test_plain_files_parse_like_deliveries(
    spark, settings, tmp_path, source, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    settings({"spark.sql.files.maxPartitionNum": "8"})
    rng = random.Random(1)
    contents = [random_file(rng, source) for _ in range(30)]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.txt").write_bytes(content)
    df = SourceFiles(spark, {source: str(tmp_path)}).read(source).drop("file_id")
    assert_same_rows(
        collect_rows(df),
        [row for file in contents for row in parse_staging_rows(source, file)],
    )


def test_file_without_quoted_line_breaks_is_split_into_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    content = make_csv_bytes(
        [make_service_line(npi=str(n), last_name='a, "b"') for n in range(300)]
    )
    (tmp_path / "release.csv").write_bytes(content)
    files = SourceFiles(spark, {"medicare": str(tmp_path)}, quoted_line_breaks=False)
    df = files.read("medicare").drop("file_id")
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(collect_rows(df), parse_staging_rows("medicare", content))


@pytest.mark.parametrize(
    "street", ["1 Main", '1 "A"\nRear', "\n", "1\n\n" * 3_000], ids=len
)
def test_large_file_is_split_into_partitions(spark, settings, tmp_path, street):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    step = 1 if len(street) < 100 else 100
    lines = [make_service_line(npi=str(n), last_name='a, "b"') for n in range(300)]
    lines[::step] = [
        line | {"street1": street, "street2": street} for line in lines[::step]
    ]
    content = make_csv_bytes(lines).replace(b"\n7,", b'\n7 5",')
    (tmp_path / "release.csv").write_bytes(content)
    df = (
        SourceFiles(spark, {"medicare": str(tmp_path)}).read("medicare").drop("file_id")
    )
    assert df.rdd.getNumPartitions() > 4
    assert_same_rows(collect_rows(df), parse_staging_rows("medicare", content))


def test_unclosed_quote_in_plain_file_does_not_merge_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'"h\n1,"never closed\n2,x\n3,"two\nlines"\n4,"last\n5,y\n'
    )
    df = SourceFiles(spark, {"medicare": str(tmp_path)}).read("medicare")
    assert sorted(collect_rows(df, "npi", "last_name")) == [
        ("1", '"never closed'),
        ("2", "x"),
        ("3", "two\nlines"),
        ("4", '"last'),
        ("5", "y"),
    ]
