"""Tests for reading messy files, archives and HTML pages. All data is synthetic, and some is deliberately corrupted."""

import csv
import io
import random
import zipfile

import pytest

from countylens import files
from countylens.files import Manifest
from countylens.sources import delimited
from countylens.sources.catalog_pages import extract_file_links
from countylens.sources.delimited import infer_file_schemas, scan_delimited
from countylens.sources.records import TextFormat
from tests.support import assert_same_rows, to_tuples, write_files

COLUMN_TYPES = {"item_id": "bigint", "note": "string"}


@pytest.fixture(params=["whole", "split"])
def either_way(request, monkeypatch):
    """Run a test twice: with one split per file, and with a split size small enough that records span splits."""
    if request.param == "split":
        monkeypatch.setattr(delimited, "SPLIT_BYTES", 13)


@pytest.fixture
def landed(spark, tmp_path):
    return lambda contents: Manifest.of(
        spark, write_files(tmp_path / "in box", contents)
    )


def test_matches_columns_by_name_in_messy_files(landed, either_way):
    contents = {
        "a b+c%20.csv": b'\xef\xbb\xbf"ItemID",Note\r\n1,"x\r\ny"\r\n\r\n2,"a""b"\n3\r\n  \r\n,\r\n'
        b"4,caf\xe9,surplus,more\r\n",
        "[b]{1}*.csv": b"\r\n\nNote,Extra Field,ITEM_ID\n# not a comment,007,5\n N/A,N/A,six",
        "empty.csv": b"",
        "header.csv": b"ItemID,Note",
        "c.csv._COPYING_": b"ItemID\n9",
    }
    df = scan_delimited(landed(contents), COLUMN_TYPES)
    assert df.columns == ["filename", "item_id", "note", "extra_field"]
    a_rows = [
        (1, "x\r\ny"),
        (2, 'a"b'),
        (3, None),
        (None, None),
        (4, "caf\N{REPLACEMENT CHARACTER}"),
    ]
    b_rows = [(5, "# not a comment", "007"), (None, " N/A", None)]
    assert_same_rows(
        df,
        [("a b+c%20.csv", *row, None) for row in a_rows]
        + [("[b]{1}*.csv", *row) for row in b_rows],
    )


def random_files(num_files, records_per_file):
    """Generate CSV files with random values, columns and dialects, and return their contents and expected rows."""
    rng, contents, rows = random.Random(3), {}, []
    tokens = ["x", "yz", ",", '"', '""', "\n", "\r\n", "\n\n", " ", "é", "\\", "\t"]
    for file_index in range(num_files):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer,
            rng.sample(["a", "b", "c", "d"], 3),
            lineterminator=line_ending,
            quoting=quoting,
        )
        writer.writeheader()
        for _ in range(records_per_file):
            record = {
                name: "".join(rng.choices(tokens, k=rng.randrange(5)))
                for name in writer.fieldnames
            }
            writer.writerow(record)
            rows.append(
                (f"{file_index}.csv", *(record.get(name) or None for name in "abcd"))
            )
        contents[f"{file_index}.csv"] = buffer.getvalue()
    return contents, rows


def test_random_records_round_trip(landed, either_way):
    contents, expected = random_files(12, 200)
    assert_same_rows(
        scan_delimited(landed(contents), dict.fromkeys("abcd", "string")), expected
    )


def test_parses_long_fields_and_stray_quotes(landed, either_way):
    note = "a line\n" * 500
    contents = {
        "long.csv": f'ItemID,Note\n1,"{note}"\n2,end',
        "stray.csv": 'ItemID,Note\n3,5" pipe\n4,"a\nb"\n',
    }
    expected = [
        ("long.csv", 1, note),
        ("long.csv", 2, "end"),
        ("stray.csv", 3, '5" pipe'),
        ("stray.csv", 4, "a\nb"),
    ]
    assert_same_rows(scan_delimited(landed(contents), COLUMN_TYPES), expected)


def test_parses_malformed_text_consistently_across_split_sizes(landed, either_way):
    contents = {
        "bytes.csv": b"ItemID,Note\n1,a\xed\xa0\x80b\n\xef\xbb\xbf2,marked\n",
        "cut.csv": 'ItemID,Note\n3,"never closed\n',
        "late.csv": "\nItemID,Note\nItemID,Note\n",
        "returns.csv": 'ItemID,Note\r\n4,"kept\r"\r\n5,lone\r\x1br\n',
    }
    expected = [
        (1, "a\ufffd\ufffd\ufffdb"),
        (None, "marked"),
        (3, "never closed\n"),
        (None, "Note"),
        (4, "kept\r"),
    ]
    assert_same_rows(
        scan_delimited(landed(contents), COLUMN_TYPES).drop("filename"),
        [*expected, (5, "lone\r\x1br")],
    )


def test_parsing_matches_stdlib_csv_on_random_text(landed, either_way):
    rng, contents, expected = random.Random(5), {}, []
    for file_index in range(40):
        body = "".join(
            rng.choices(["x", "x", ",", '"', '""', "x\n", ",\r\n", '"\nx'], k=60)
        )
        contents[f"{file_index}.csv"] = f'"a\n",b,c\nx{body}'
        records = csv.reader(io.StringIO(f"x{body}", newline=""))
        expected += [
            (f"{file_index}.csv", *[field or None for field in [*record, "", ""][:3]])
            for record in records
        ]
    assert_same_rows(
        scan_delimited(landed(contents), dict.fromkeys(["a_", "b", "c"], "string")),
        expected,
    )


def test_reads_unusual_filenames_and_logs_skipped_marker_files(landed, caplog):
    filenames = ["_a.csv", ".b.csv", "loans 12:30.csv", "c.csv.gz"]
    markers = ["_SUCCESS", ".b.csv.crc"]
    with caplog.at_level("INFO", "countylens"):
        df = scan_delimited(
            landed(dict.fromkeys(filenames + markers, "ItemID\n1")), COLUMN_TYPES
        )
    assert_same_rows(df, [(name, 1, None) for name in filenames])
    assert all(marker in caplog.text for marker in markers)


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    assert files.qualify_path(spark, "/data/in box") == "file:/data/in box"
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.defaultFS", "viewfs://store")
    viewfs_session.conf.set("fs.viewfs.mounttable.store.link./data", "file:///")
    assert (
        files.qualify_path(viewfs_session, "/data/in box")
        == "viewfs://store/data/in box"
    )


@pytest.mark.parametrize("encoding", ["latin-1", "windows-1252"])
def test_supports_custom_encoding_and_delimiter(landed, either_way, encoding):
    manifest = landed({"a.txt": "NOTE|ITEM_ID\nDoña Ana, NM|01\n".encode("latin-1")})
    df = scan_delimited(manifest, COLUMN_TYPES, TextFormat("|", encoding))
    assert to_tuples(df) == [("a.txt", 1, "Doña Ana, NM")]


def test_header_collision_error_includes_filename(landed):
    with pytest.raises(
        ValueError,
        match="bad.csv: headers 'ItemID' and 'item id' both name the column 'item_id'",
    ):
        scan_delimited(landed({"bad.csv": "ItemID,item id\n1,2"}), COLUMN_TYPES)


def test_missing_directory_returns_empty_dataframe(spark, tmp_path):
    assert (
        to_tuples(
            scan_delimited(Manifest.of(spark, str(tmp_path / "nothing")), COLUMN_TYPES)
        )
        == []
    )


def test_infers_types_from_all_values(landed):
    contents = {
        "a.csv": f'Whole,Huge,Mixed,Text,Nothing\n007,{2**63},1,1,NA\n-1,1,2.5e-3,"1,000"\n',
        "b.csv": "Whole\n1.5\n",
        "header.csv": "LoanNumber\n",
        "empty.csv": "",
    }
    manifest = landed(contents)
    expected = [
        ("a.csv", 1, "Whole", "whole", "bigint", 2, 0),
        ("a.csv", 2, "Huge", "huge", "double", 2, 0),
        ("a.csv", 3, "Mixed", "mixed", "double", 2, 0),
        ("a.csv", 4, "Text", "text", "string", 2, 0),
        ("a.csv", 5, "Nothing", "nothing", "empty", 0, 2),
        ("b.csv", 1, "Whole", "whole", "double", 1, 0),
        ("header.csv", 1, "LoanNumber", "loan_number", "empty", 0, 0),
    ]
    assert_same_rows(infer_file_schemas(manifest), expected)
    inferred_df = scan_delimited(manifest).select("whole", "mixed", "text")
    assert_same_rows(
        inferred_df, [(7.0, 1.0, "1"), (-1.0, 0.0025, "1,000"), (1.5, None, None)]
    )


def test_decodes_html5_entities_exactly_once(spark):
    html = "<a href='x&sol;y?a&copy=1&no;' title='&lpar;&amp;lpar;&apos;&fjlig;&#x41;;&period;csv'>"
    pages = spark.createDataFrame(
        [(1, "https://data.example", html)], "page_id BIGINT, url STRING, html STRING"
    )
    name = "(&lpar;'fjA;.csv"
    assert to_tuples(extract_file_links(pages)) == [
        (1, name, f"https://data.example/x/y?a&copy=1&no;/download/{name}")
    ]


def test_extracts_only_anchor_elements_with_csv_title(spark):
    html = """
        <A HREF = 'files/1' data-title="no.csv"\n TITLE="a&amp;b &#233;.csv">
        <a onclick="if (a > b) title='no.csv'" title=c.csv href=//2>
        <a href="http://mirror.example/3?x=1&amp;y" title="it's.csv"/>
        <!-- <a href="/4" title="comment.csv"> --> <script>"<a href='/5' title='script.csv'>"</script>
        <img alt="<a href='/6' title='alt.csv'>"> <abbr href="/7" title="abbr.csv"> <a title="bare.csv">
        <a href="/8" title="d.CSV"> <a href="/9" title="d.csv.zip"> <a href="/10" data-title="d.csv">
    """
    url = "https://data.example:8443/catalog/list?page=1"
    pages = spark.createDataFrame(
        [(1, url, html), (2, url, None)], "page_id BIGINT, url STRING, html STRING"
    )
    expected = [
        (1, "a&b é.csv", "https://data.example:8443/files/1/download/a&b é.csv"),
        (1, "c.csv", "https://data.example:8443/2/download/c.csv"),
        (1, "it's.csv", "http://mirror.example/3?x=1&y/download/it's.csv"),
    ]
    assert_same_rows(extract_file_links(pages), expected)


def test_extracts_all_links_from_large_page(spark):
    html = (
        f"<!--{'- ' * 200_000}--><p class='{'x' * 200_000}'>"
        + "<a href='/e' title='f.csv'>file</a>" * 5000
    )
    pages = spark.createDataFrame(
        [(1, "https://data.example", html)], "page_id BIGINT, url STRING, html STRING"
    )
    assert extract_file_links(pages).count() == 5000
