"""The index beside landed files: only new files are indexed, only files with hits are read."""

from __future__ import annotations

import pytest

from tidewater.operators import kept_index
from tidewater.sources import files

SCHEMA = "src string, line long, a string, `b c` string"


def test_index_grows_with_new_files_and_names_the_files_to_read(spark, tmp_path):
    landed, index = tmp_path / "landed files", str(tmp_path / "index")
    schema = spark.createDataFrame([], SCHEMA).schema
    bad = "not_valid"

    def land(name, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landed / name))
        kept_index.update_index(spark, str(landed), index, schema, ["src", "line"], ["a", "b c"])

    find = lambda *columns: sorted(tuple(r) for r in kept_index.indexed_rows(spark, index, schema, ["src", "line"], columns or None).collect())
    land("clean", ("x", 1, "1", None))
    assert find() == []
    land("day one", ("x", 2, bad, "2"), ("x", 2, bad, "2"), ("x", 3, " not_valid", "3"))
    land("day%2", ("y", 1, "1", bad), ("y", 2, bad, bad), ("y", 3, None, ""))
    assert find() == [("x", 2, bad, "2"), ("y", 1, "1", bad), ("y", 2, bad, bad)]
    assert find("b c") == [("y", 1, "1", bad), ("y", 2, bad, bad)]
    with pytest.raises(KeyError):
        find("line")
    before = sorted(str(p) for p in (tmp_path / "index" / "entries").rglob("*"))
    kept_index.update_index(spark, str(landed), index, schema, ["src", "line"], ["a", "b c"])
    assert sorted(str(p) for p in (tmp_path / "index" / "entries").rglob("*")) == before
    # A file without a hit can be unreadable and nobody notices; it is spoilt for this test.
    for part in (landed / "clean").glob("part-*"):
        part.write_bytes(b"spoilt")
        (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    assert len(find()) == 3


def test_folder_of_plain_and_compressed_csv(spark, tmp_path):
    rows = [("a", 'say "x", \\n'), (" b ", None), ("", "line\nbreak\r\n"), ("é", "")]
    df = spark.createDataFrame(rows, "k string, v string")
    for compression in ("none", "gzip", "bzip2"):
        files.write_csv(df.coalesce(1), str(tmp_path), mode="append", compression=compression)
    (tmp_path / "notes.txt").write_text("k,v\nno,row\n")
    (tmp_path / "old.csv.bak").write_text("k,v\nno,row\n")
    got = files.read_csv_folder(spark, str(tmp_path), "k string, v string").collect()
    sizes = {p.name: p.stat().st_size for p in tmp_path.glob("*.csv*")}
    assert {r.file_name.partition(".")[2] for r in got} == {"csv", "csv.gz", "csv.bz2"} and all(r.file_size == sizes[r.file_name] for r in got)
    assert sorted((r.k, r.v or "~" if r.v != "" else "") for r in got) == sorted((k, v or "~" if v != "" else "") for k, v in rows * 3)
