"""Key-value containers, whole files, line readers, code points and file selection."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from isobar import workspace
from isobar.operators import ordering
from isobar.plans import files as file_jobs
from isobar.sinks.containers import write_container, write_shared_containers
from isobar.sinks.text import check_text_codec, write_delimited
from isobar.sources.containers import read_container, read_header
from isobar.sources.files import read_whole_files, select_matching_files


def write_files(root: str, files: dict[str, bytes]) -> None:
    """Write made-up files under a local folder."""
    import os

    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)


@pytest.fixture
def local_root(spark):
    from isobar import workspace

    root = workspace.qualify(spark, workspace.new_output_dir(spark, "test-input"))
    return root, root.removeprefix("file:")


def test_int_text_container_round_trip(spark, out_dir):
    rows = [(k, ["One", "Two", "Three", "Four", "Five"][k % 5]) for k in range(100, 0, -1)]
    df = spark.createDataFrame(rows, "key int, value string")
    write_container(df, out_dir, codec="bzip2")
    header = read_header(spark, out_dir)
    assert header.key_class.endswith("IntWritable") and header.value_class.endswith("Text")
    assert header.codec.endswith("BZip2Codec") and header.block_compressed
    assert sorted(map(tuple, read_container(spark, out_dir).collect())) == sorted(rows)


def test_shared_containers_hold_records_that_many_tasks_compressed(spark, out_dir):
    # Made-up records: texts of lengths around each size of length prefix, and keys of both signs; file 2 gets none.
    lengths = (0, 1, 125, 126, 127, 128, 255, 256, 70_000)
    rows = [(file, key, "é" * (length // 2) + "x" * (length % 2)) for file in (0, 1, 3) for key in range(-20, 20) for length in lengths]
    df = spark.createDataFrame(rows, "file int, key int, value string")
    ordered = df.repartitionByRange(7, "file", "key", "value").sortWithinPartitions("file", "key", "value").checkpoint()
    placed = ordering.with_position_in_group(ordered, "file")
    write_shared_containers(placed, out_dir, 4, file="file")
    header = read_header(spark, out_dir)
    assert header.key_class.endswith("IntWritable") and header.value_class.endswith("Text")
    assert header.codec.endswith("BZip2Codec") and header.block_compressed
    paths = [path for path, _ in workspace.list_files(spark, out_dir)]
    assert len(paths) == 4
    for file, path in enumerate(paths):
        expected = [(r.key, r.value) for r in placed.where(F.col("file") == file).orderBy("position").collect()]
        assert [tuple(r) for r in read_container(spark, path).collect()] == expected
        assert sorted(expected) == sorted((key, value) for to_file, key, value in rows if to_file == file)
    with pytest.raises(Exception):
        write_shared_containers(placed, out_dir, 4, file="file")


def test_path_bytes_container_keeps_empty_and_binary(spark, out_dir):
    rows = [("a/empty.txt", bytearray()), ("a/bin", bytearray(b"\x00\xff")), ("a/text.txt", bytearray("é東𐐀\n".encode()))]
    df = spark.createDataFrame(rows, "path string, content binary")
    file_jobs.pack_files(df, out_dir)
    back = {r.path: bytes(r.content) for r in file_jobs.read_packed_files(spark, out_dir).collect()}
    assert back == {p: bytes(c) for p, c in rows}


def test_pack_skips_hidden_and_sorts_each_file(spark, out_dir):
    rows = [(f"d/{n}", bytearray(n.encode())) for n in ["c", "a", "_hidden", ".dot", "b"]]
    file_jobs.pack_files(spark.createDataFrame(rows, "path string, content binary"), out_dir)
    files = spark.sparkContext.wholeTextFiles(out_dir).keys().collect()
    assert files
    assert sorted(r.path for r in file_jobs.read_packed_files(spark, out_dir).collect()) == ["d/a", "d/b", "d/c"]


def test_containers_refuse_existing_output_and_unknown_codec(spark, out_dir):
    df = spark.createDataFrame([(1, "x")], "key int, value string")
    write_container(df, out_dir, codec="none")
    with pytest.raises(Exception):
        write_container(df, out_dir, codec="none")
    with pytest.raises(ValueError):
        write_container(df, out_dir + "-b", codec="zip")


def test_whole_files_keep_empty_and_skip_hidden(spark, local_root):
    root, local = local_root
    write_files(local, {"x/a.txt": b"hello", "x/empty.txt": b"", "x/_skip": b"s", "x/.dot": b"d", "bin": b"\x00\xff"})
    rows = {r.path: (bytes(r.content), r.length) for r in read_whole_files(spark, root, relative_to=root).collect()}
    assert rows == {"x/a.txt": (b"hello", 5), "x/empty.txt": (b"", 0), "bin": (b"\x00\xff", 2)}


def test_recompress_numbers_lines_and_checks_codec(spark, local_root, out_dir):
    root, local = local_root
    write_files(local, {"in/a.txt.gz": gzip.compress(b"l1\nl2\r\nl3"), "in/b.txt.gz": gzip.compress(b"")})
    rows = file_jobs.recompress_text(spark, root + "/in", out_dir, "bzip2", relative_to=root + "/in").collect()
    assert sorted((r.path, r.line_number, r.line) for r in rows) == [("a.txt", 1, "l1"), ("a.txt", 2, "l2"), ("a.txt", 3, "l3")]
    assert sorted(r.value for r in spark.read.text(out_dir).collect()) == ["l1", "l2", "l3"]
    with pytest.raises(ValueError):
        file_jobs.recompress_text(spark, root + "/in", out_dir + "-x", "zip")
    assert check_text_codec("GZIP") == "gzip"


def test_code_points(spark):
    # Made-up files; c.txt is deliberately invalid UTF-8 and must be skipped.
    rows = [("a.txt", bytearray(b"ABCD")), ("b.txt", bytearray("é東𐐀".encode())), ("c.txt", bytearray(b"\xc3\x28")), ("d.csv", bytearray(b"x")), ("e.txt", bytearray())]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = sorted((r.path, r.position, r.code_point) for r in file_jobs.explode_code_points(df).collect())
    assert got == [
        ("a.txt", 0, "41"), ("a.txt", 1, "42"), ("a.txt", 2, "43"), ("a.txt", 3, "44"),
        ("b.txt", 0, "e9"), ("b.txt", 1, "6771"), ("b.txt", 2, "10400"),
    ]


def test_glob_and_exclusion(spark):
    paths = ["inbox/p00/notes/a.txt", "inbox/p00/notes/b.gz", "inbox/p00/notes/sub/c.txt", "inbox/x/notes/.hidden", "inbox/p00/Notes/d.txt", "other/p00/notes/e.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    kept = sorted(r.path for r in select_matching_files(df, "inbox/*/notes/*", r".*\.gz").collect())
    assert kept == ["inbox/p00/notes/a.txt", "inbox/x/notes/.hidden"]
    braces = sorted(r.path for r in select_matching_files(df, "{inbox,other}/p0?/notes/[ae].txt").collect())
    assert braces == ["inbox/p00/notes/a.txt", "other/p00/notes/e.txt"]


def test_delimited_text_keeps_padding_and_tabs(spark, out_dir):
    df = spark.createDataFrame([("k1", " padded\t\"q\"  "), ("k2", None)], "k string, v string")
    write_delimited(df, out_dir, ["k", "v"], compression="gzip", sort_by=["k"], num_files=1)
    lines = [r.value for r in spark.read.text(out_dir).collect()]
    assert lines == ["k1\t padded\t\"q\"  ", "k2\t"]


def test_read_matching_files_skips_excluded_paths(spark, local_root):
    from isobar.sources.files import read_matching_files

    root, local = local_root
    # drop.gz is deliberately corrupted: reading it would fail the job.
    write_files(local, {"a/keep.txt": b"k1\nk2\n", "a/drop.gz": b"not gzip data", "b/other.txt": b"o\n"})
    df = read_matching_files(spark, root + "/a/*", r".*\.gz")
    assert sorted(r.value for r in df.collect()) == ["k1", "k2"]
    with pytest.raises(Exception):
        read_matching_files(spark, root + "/a/*").collect()


def test_map_file_layout_round_trip(spark, out_dir):
    rows = [(k, f"v{k}") for k in (-11, -1, 0, 0, 22, 111)]
    df = spark.createDataFrame(rows, "key int, value string").repartition(2, "key").sortWithinPartitions("key")
    write_container(df, out_dir, codec="deflate", layout="map")
    from isobar import workspace

    names = {p.rsplit("/", 1)[1] for p, _ in workspace.list_files(spark, out_dir)}
    assert names == {"data", "index"}
    assert sorted(map(tuple, read_container(spark, out_dir).collect())) == sorted(rows)
    assert read_header(spark, out_dir).codec.endswith("DefaultCodec")


def test_ingest_observation_files(spark, local_root):
    from lines import BASE_LINE
    from isobar.plans.observations import ingest_observation_files
    from isobar.sources import tables

    root, local = local_root
    write_files(local, {"in/011990-99999.txt": (BASE_LINE + "\n" + BASE_LINE[:50] + "\n").encode(), "in/empty.txt": b""})
    df = ingest_observation_files(spark, root + "/in", relative_to=root)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in tables.OBSERVATION_LINES.fields]
    rows = sorted((r.source_file, r.line_offset, len(r.value)) for r in df.collect())
    assert rows == [("in/011990-99999.txt", 0, 105), ("in/011990-99999.txt", 106, 50)]
    assert all(r.received_at is not None for r in df.collect())


def test_recompress_files_from_table_keeps_hidden_names(spark, out_dir):
    # Made-up compressed files; one has a hidden name and must still be read.
    rows = [
        ("d/.h.txt.gz", bytearray(gzip.compress(b"h1\r\nh2\n"))),
        ("d/a.txt.gz", bytearray(gzip.compress(b"a1\n\na3"))),
        ("d/e.txt.gz", bytearray(gzip.compress(b""))),
    ]
    files = spark.createDataFrame(rows, "path string, content binary")
    got = file_jobs.recompress_files(files, out_dir, "gzip").collect()
    assert sorted((r.path, r.line_number, r.line) for r in got) == [
        ("d/.h.txt", 1, "h1"), ("d/.h.txt", 2, "h2"), ("d/a.txt", 1, "a1"), ("d/a.txt", 2, ""), ("d/a.txt", 3, "a3"),
    ]
    assert sorted(r.value for r in spark.read.text(out_dir).collect()) == ["", "a1", "a3", "h1", "h2"]
    with pytest.raises(ValueError):
        file_jobs.recompress_files(files, out_dir + "-x", "rar")


def test_ingest_decompresses_by_extension(spark, local_root):
    from lines import BASE_LINE
    from isobar.plans.observations import ingest_observation_files

    root, local = local_root
    write_files(local, {"raw/a.txt.gz": gzip.compress((BASE_LINE + "\n" + BASE_LINE[:20] + "\n").encode())})
    rows = sorted((r.source_file, r.line_offset, r.value) for r in ingest_observation_files(spark, root + "/raw", relative_to=root).collect())
    assert rows == [("raw/a.txt.gz", 0, BASE_LINE), ("raw/a.txt.gz", 106, BASE_LINE[:20])]
