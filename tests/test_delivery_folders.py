"""Loading a tree of delivered files, with made-up contents."""

import gzip
import os

import pytest

from isobar import workspace
from isobar.plans.delivery_folders import changed_files, sync_folders
from isobar.plans.observations import load_new_files


@pytest.fixture
def folder(spark):
    return workspace.qualify(spark, workspace.new_output_dir(spark, "deliveries")).removeprefix("file:")


def deliver(folder: str, name: str, text: str, modified: int) -> None:
    path = os.path.join(folder, "landing", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    os.utime(path, (modified, modified))


def loads(folder: str) -> set[str]:
    return {name for name in os.listdir(f"{folder}/table/files") if name.startswith("load=")}


def test_new_and_changed_files_are_loaded_once(spark, folder):
    sync = lambda: sorted(tuple(row)[:3] for row in sync_folders(spark, f"{folder}/landing", f"{folder}/table").collect())
    for name, text in {"a/x.txt": "1\n22\n", "b/x.txt": "3", "b/_hidden": "no", "c/empty": "", "b/y.txt.gz": "﻿4\n5"}.items():
        deliver(folder, name, text, 1_000_000)
    first = [("a/x.txt", 0, "1"), ("a/x.txt", 2, "22"), ("b/x.txt", 0, "3"), ("b/y.txt.gz", 0, "﻿4"), ("b/y.txt.gz", 5, "5")]
    assert sync() == first and loads(folder) == {"load=1"}
    assert sync() == first and loads(folder) == {"load=1"}
    deliver(folder, "a/x.txt", "6\n77\n", 1_000_060)  # of the same size
    deliver(folder, "b/x.txt", "", 1_000_060)
    deliver(folder, "d.txt", "8\n", 1_000_060)
    assert {row.source_file for row in changed_files(spark, f"{folder}/landing", f"{folder}/table").collect()} == {"a/x.txt", "b/x.txt", "d.txt"}
    os.makedirs(f"{folder}/table/lines/load=2")  # what a run leaves that was cut off
    second = [("a/x.txt", 0, "6"), ("a/x.txt", 2, "77"), ("b/y.txt.gz", 0, "﻿4"), ("b/y.txt.gz", 5, "5"), ("d.txt", 0, "8")]
    assert sync() == second and loads(folder) == {"load=1", "load=3"}
    os.remove(f"{folder}/landing/d.txt")
    assert sync() == second


def test_nothing_delivered(spark, folder):
    os.makedirs(f"{folder}/landing")
    assert sync_folders(spark, f"{folder}/landing", f"{folder}/table").count() == 0


def test_files_known_by_name_alone(spark, folder):
    load = lambda: sorted(tuple(row)[:3] for row in load_new_files(spark, f"{folder}/landing", f"{folder}/table").collect())
    files = lambda: sorted(name for name in os.listdir(f"{folder}/table") if name.endswith(".parquet"))
    for name, text in {"a/x.txt": "1\n", "a/empty.txt": "", "a/.hidden": "no"}.items():
        deliver(folder, name, text, 1_000_000)
    assert load() == [("x.txt", 0, "1")]
    written = files()
    assert load() == [("x.txt", 0, "1")] and files() == written
    deliver(folder, "b/x.txt", "2\n", 1_000_000)
    with pytest.raises(ValueError, match="x.txt"):
        load()
