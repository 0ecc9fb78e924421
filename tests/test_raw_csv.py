"""CSV exports whose files differ in the order of their columns."""

from __future__ import annotations

import pytest

from tablefare.schemas import all_strings
from tablefare.sources.raw import scan_raw_csv


def test_files_bind_by_name_whatever_their_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"2\n3"\n')
    (tmp_path / "2.csv").write_text("b,a,extra\nB,A,x\n")
    rows = scan_raw_csv(spark, str(tmp_path), all_strings(["a", "b"])).collect()
    assert sorted(map(tuple, rows)) == [("1", "2\n3"), ("A", "B")]
    (tmp_path / "3.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="b"):
        scan_raw_csv(spark, str(tmp_path), all_strings(["a", "b"]))


def test_folder_names_may_hold_any_sign(spark, tmp_path):
    folder = tmp_path / "a b%20ü"
    folder.mkdir()
    (folder / "x y.csv").write_text("a,b\n1,2\n")
    assert [tuple(r) for r in scan_raw_csv(spark, str(folder), all_strings(["b", "a"])).collect()] == [("2", "1")]
