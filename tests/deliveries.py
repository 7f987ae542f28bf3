"""Test file deliveries and a pure Python reference parser for their staging rows."""

import csv
import io
from datetime import timedelta

from remitscope import schemas
from tests.building import BASE_TIMESTAMP, make_service_line


def deliveries(*files, first_id=1):
    """Build one delivery per ``(source_name, content)`` pair, with timestamps an hour apart."""
    return [
        {
            "file_id": file_id,
            "source_name": source,
            "delivered_at": BASE_TIMESTAMP + timedelta(hours=file_id),
            "content": content,
        }
        for file_id, (source, content) in enumerate(files, start=first_id)
    ]


def make_csv_bytes(service_lines):
    """Serialise service lines as CSV bytes with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, schemas.STAGING["staging_medicare"].names, lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(service_lines)
    return buffer.getvalue().encode()


def parse_staging_rows(source, content):
    """Parse one file's content into staging rows."""
    if not content:
        return []
    if source == "medicare":
        text = content.decode("utf-8", "replace")
    else:
        text = "".join(
            bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in content
        )
    if source == "icd10":
        return [(raw_line,) for raw_line in text.removesuffix("\r\n").split("\r\n")]
    n_columns = len(schemas.STAGING[f"staging_{source}"])
    body = io.StringIO(text.partition("\n")[2], newline="")
    return [
        tuple((fields + [""] * n_columns)[:n_columns])
        for fields in csv.reader(body)
        if fields
    ]


def parse_deliveries(files, source):
    """Parse all deliveries from a source into staging rows, each prefixed with its file ID."""
    return [
        (file["file_id"], *record)
        for file in files
        if file["source_name"] == source
        for record in parse_staging_rows(source, file["content"])
    ]


# Synthetic deliveries covering the malformed input that a loader must handle.
EDGE_CASE_DELIVERIES = deliveries(
    (
        "medicare",
        make_csv_bytes(
            [make_service_line(last_name='a, "b"', street1="1 Main\nSuite 2\r\nRear")]
            * 2
        ),
    ),
    (
        "medicare",
        make_csv_bytes(
            [make_service_line(last_name='a, "b"', street1="1 Main\nSuite 2\r\nRear")]
            * 2
        ),
    ),
    (
        "medicare",
        b'h\n"",,x\n\n  \n,\n#1,back\\,"slash\\",\\N,NULL\n 007 ,\xff\xc3,\xc3\xa9\nlast',
    ),
    ("medicare", b"h\n" + b"many," * 40 + b"\n\n\n"),
    ("medicare", b"\nafter,an,empty,header\n"),
    ("medicare", b'"an unclosed header\n1,"Smith, Jr."\n2,Jones\n'),
    ("medicare", b"\xef\xbb\xbfheader only"),
    ("medicare", b""),
    ("medicare", None),
    ("hospitals", b'h\r\n1,Caf\xe9 \x92\x80\x81\x9d,"a\r\nb\nc","x ""y"""\r\n\r\n'),
    ("hospitals", b"h\r\n\r\n2,,,,,,,extra\r\n3"),
    ("hospitals", b"\r\n4,after an empty header\r\n"),
    ("hospitals", b"header only\r\n"),
    ("icd10", b'\r\nA00     Caf\xe9 \x92, "q"\t\\  \r\n\r\nlone\nfeed\rreturn\r\n\r\n'),
    ("icd10", b"no ending\r"),
    ("icd10", b"ends in a feed\n"),
    ("icd10", b"\xef\xbb\xbfB00     Starts like UTF-8\r\n"),
    ("icd10", b"\r\n"),
    ("icd10", b""),
    ("ICD10", b"not a known source\r\n"),
)
