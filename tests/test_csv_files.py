"""Tests for reading gzip CSV files. All files, including the corrupt ones, are synthetic."""

import gzip
import random
import tracemalloc

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from staylake.sources.csv_files import read_records, readable_files
from staylake.sources.file_tasks import check_file
from staylake.sources.schema_inference import infer_schemas
from tests.comparison import collect_sorted_rows
from tests.made_up import csv_text, write_gzip

FIELDS = st.text(alphabet="a ,\"\\\r\n\t#'é😀", max_size=6)


def read(spark, *paths, **options):
    files = readable_files(spark, paths, **options)
    labelled_files = [(files[path], (str(index),)) for index, path in enumerate(paths)]
    return read_records(spark, labelled_files, ["file"])


def quoted_where_needed(field: str) -> str:
    return '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(records=st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=150, max_size=150))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, records):
    text = "a,b,c\n" + "".join(
        ",".join(map(quoted_where_needed, record)) + "\n" for record in records
    )
    path = write_gzip(tmp_path_factory.mktemp("csv") / "a.csv.gz", text)
    actual = [tuple(row) for row in read(spark, path).select("a", "b", "c").collect()]
    assert actual == [tuple(field or None for field in record) for record in records]


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    first_path = write_gzip(
        tmp_path / "1.csv.gz", 'a,b\n1,2\n3\n4,5,surplus\n"",null\na,b\n'
    )
    second_path = write_gzip(tmp_path / "2.csv.gz", "b,c,a\n6,7,8\n")
    assert collect_sorted_rows(
        read(spark, first_path, second_path), "file", "a", "b", "c"
    ) == [
        ("0", None, "null", None),
        ("0", "1", "2", None),
        ("0", "3", None, None),
        ("0", "4", "5", None),
        ("0", "a", "b", None),
        ("1", "8", "6", "7"),
    ]


def test_reads_spreadsheet_export_with_bom_crlf_and_duplicate_columns(spark, tmp_path):
    text = "﻿" + csv_text(
        ["Host Name", "file", "x", "x"],
        ["two\r\nlines", "f", "1", "2"],
        line_end="\r\n",
    )
    (row,) = read(spark, write_gzip(tmp_path / "a.csv.gz", text)).collect()
    assert row.asDict() == {
        "file": "0",
        "host_name": "two\r\nlines",
        "file_": "f",
        "x": "1",
        "x_": "2",
    }


@pytest.mark.parametrize("folder", ["with space", "a[1]{b}*", "100%25+"])
def test_special_characters_in_paths_are_treated_literally(spark, tmp_path, folder):
    assert collect_sorted_rows(
        read(spark, write_gzip(tmp_path / folder / "a.csv.gz", "a\n1\n"))
    ) == [("0", "1")]


def test_only_intact_files_with_header_are_readable(spark, tmp_path):
    text = "a,b\n" + "".join(f"{index},x\n" for index in range(5_000))
    write_gzip(tmp_path / "sound.csv.gz", text)
    write_gzip(tmp_path / "header_only.csv.gz", "a,b\n")
    write_gzip(tmp_path / "broken.csv.gz", text, broken_off=True)
    write_gzip(tmp_path / "blank.csv.gz", "")
    write_gzip(tmp_path / "one_part_broken.csv.gz" / "1.csv.gz", text)
    write_gzip(tmp_path / "one_part_broken.csv.gz" / "2.csv.gz", text, broken_off=True)
    (tmp_path / "error_page.csv.gz").write_text("<html>Not found</html>")
    (tmp_path / "wrong_checksum.csv.gz").write_bytes(
        gzip.compress(text.encode())[:-8] + bytes(8)
    )

    files = readable_files(
        spark, map(str, [*tmp_path.iterdir(), tmp_path / "absent.csv.gz"])
    )

    has_records = {
        path.rpartition("/")[2]: file.has_records for path, file in files.items()
    }
    assert has_records == {"sound.csv.gz": True, "header_only.csv.gz": False}


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path):
    for index in range(3):
        write_gzip(tmp_path / "a.csv.gz" / f"part-{index}.csv.gz", f"a\n{index}\n")
    assert collect_sorted_rows(read(spark, str(tmp_path / "a.csv.gz"))) == [
        ("0", "0"),
        ("0", "1"),
        ("0", "2"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_across_tasks_at_record_boundaries(
    spark, tmp_path, line_end
):
    rows = [
        (str(index), f'"a,{line_end}' * (index % 7) + "b") for index in range(2_000)
    ]
    text = csv_text(["id", "text"], *rows, line_end=line_end).removesuffix(line_end)

    df = read(spark, write_gzip(tmp_path / "a.csv.gz", text), bytes_per_task=1_000)

    assert collect_sorted_rows(df, "id", "text") == sorted(rows)
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_splitting_does_not_buffer_uncompressed_chunk(tmp_path):
    short_record = '1,"a\n' + "b" * 200 + '"\n'
    multi_block_record = '2,"' + ("c" * 99 + "\n") * 25_000 + '"\n'
    body = short_record * 150_000 + multi_block_record + short_record * 50_000
    write_gzip(tmp_path / "a.csv.gz", "id,text\n" + body)

    tracemalloc.start()
    try:
        result = check_file(
            (tmp_path / "a.csv.gz").as_uri(), (tmp_path / "pieces").as_uri(), 32 << 20
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 16 << 20
    chunks = [
        gzip.decompress((tmp_path / "pieces" / name).read_bytes()).decode()
        for name in result["pieces"]
    ]
    split_offset = body.rindex('"\n', 0, 32 << 20) + 2
    assert chunks == [
        "id,text\n" + body[:split_offset],
        "id,text\n" + body[split_offset:],
    ]


def test_splitting_does_not_buffer_compressed_chunk(tmp_path):
    text = "code\n" + random.Random(1).randbytes(12 << 20).hex("\n", 50) + "\n"
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode(), compresslevel=1))

    tracemalloc.start()
    try:
        result = check_file(
            (tmp_path / "a.csv.gz").as_uri(), (tmp_path / "pieces").as_uri(), 32 << 20
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 8 << 20
    assert [
        gzip.decompress((tmp_path / "pieces" / name).read_bytes()).decode()
        for name in result["pieces"]
    ] == [text]


@pytest.mark.parametrize(
    ("start", "end"), [(b'0,"', b'"\n'), (b'0,"', b""), (b'0,a 5" nail\n', b"")]
)
def test_splitting_does_not_buffer_text_after_open_quote(tmp_path, start, end):
    text = b"id,text\n" + start + b"1,abcdefg\n" * 1_200_000 + end
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text, compresslevel=1))

    tracemalloc.start()
    try:
        result = check_file(
            (tmp_path / "a.csv.gz").as_uri(), (tmp_path / "pieces").as_uri(), 32 << 20
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 8 << 20
    assert result["header"] == ["id", "text"]
    if end:
        assert [
            gzip.decompress((tmp_path / "pieces" / name).read_bytes())
            for name in result["pieces"]
        ] == [text]
    else:
        assert result["pieces"] is None


@pytest.mark.parametrize(
    ("record", "is_sound"),
    [
        (b'"a""\n",""\r\n', True),
        (b'"""","\n"\n', True),
        (b'a"b",c\n', False),
        (b'"a"b,c\n', False),
    ],
)
def test_quote_validation_is_independent_of_block_boundaries(
    tmp_path, record, is_sound
):
    for offset in range(16):
        records, chunk_dir = [b"x" * offset + b",\n", record, b"1,2"], tmp_path / str(
            offset
        )
        (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a,b\n" + b"".join(records)))

        chunk_names = check_file(
            (tmp_path / "a.csv.gz").as_uri(), chunk_dir.as_uri(), 18
        )["pieces"]

        assert (chunk_names is not None) == is_sound
        if is_sound:
            chunks = [
                gzip.decompress((chunk_dir / name).read_bytes()).removeprefix(b"a,b\n")
                for name in chunk_names
            ]
            assert b"".join(chunks) == b"".join(records)
            assert all(chunk.endswith(tuple(records)) for chunk in chunks)


def test_truncated_file_leaves_no_partial_chunk(tmp_path):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(gzip.compress(b"id\n" + b"1\n" * (2 << 20))[:-20])
    assert check_file(path.as_uri(), (tmp_path / "pieces").as_uri(), 32 << 20) == {
        "uri": path.as_uri()
    }
    assert not list(tmp_path.glob("pieces/*"))


@pytest.mark.parametrize("strays", [1, 2])
def test_large_file_with_unescaped_quotes_is_not_split(spark, tmp_path, strays):
    text = (
        "id,text\n"
        + '0,a 5" nail\n' * strays
        + "".join(f'{index},"a\nb"\n' for index in range(2_000))
    )
    path = write_gzip(tmp_path / "a.csv.gz", text)
    df = read(spark, path, bytes_per_task=1_000)
    assert len(df.inputFiles()) == 1
    assert collect_sorted_rows(df) == collect_sorted_rows(read(spark, path))


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "small": (["1", "-2147483648", "+3"], "int", 3),
        "large": (["1", "2147483648", ""], "bigint", 2),
        "huge": (["1", "9223372036854775808", ""], "double", 2),
        "decimal": (["1", "1e3", ".5"], "double", 3),
        "day": (["2024-02-29", "", ""], "date", 1),
        "mixed": (["2024-02-29", "1", ""], "string", 2),
        "padded": (["1", " 2", "3"], "string", 3),
        "endless": (["1", "1e999", "3"], "string", 3),
        "unfilled": (["", "", ""], "string", 0),
    }
    records = zip(*(fields for fields, _, _ in columns.values()), strict=True)
    path = write_gzip(tmp_path / "a.csv.gz", csv_text(list(columns), *records))
    assert collect_sorted_rows(
        infer_schemas(spark, readable_files(spark, [path])),
        "position",
        "inferred_type",
        "filled_rows",
    ) == [
        (position, data_type, non_null_count)
        for position, (_, data_type, non_null_count) in enumerate(columns.values(), 1)
    ]
