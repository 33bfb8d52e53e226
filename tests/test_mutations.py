"""Single mutations of the small dirty fixture: each must fire its check or give its stated result.

All rows are made up for the test (see test_end_to_end).
"""

import pytest

from salesmart.functions import packed_keys
from salesmart.plans import quality
from salesmart.schemas import BRONZE_COLUMNS, bronze_schema
from salesmart.sources.csv import land_table, run_timestamp, scan_csv


def landed(spark, tmp_path, files):
    """Bronze tables from the given CSV texts, without storing or checking them."""
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    loaded_at = run_timestamp()
    bronze = {}
    for table, columns in BRONZE_COLUMNS.items():
        text = files.get(f"{table}.csv")
        if text is None:
            bronze[table] = spark.createDataFrame([], bronze_schema(table))
            continue
        path = csv_dir / f"{table}.csv"
        path.write_text(text, encoding="utf-8")
        bronze[table] = land_table(spark, str(path), columns, loaded_at)
    return bronze


@pytest.mark.parametrize("text", [
    "a,b\n1,2,,oops\n", "a,b\n1,2,\n", 'a,b\n"1,5",2,3\n',
])
def test_a_line_with_extra_fields_fails(spark, tmp_path, text):
    # Deliberately corrupted text.
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match="more fields than its header"):
        scan_csv(spark, str(tmp_path / "t.csv"), ["a", "b"]).collect()


def test_blank_first_line_short_lines_and_quoted_commas(spark, tmp_path):
    (tmp_path / "t.csv").write_text('\na,b\n1\n\n"1,5","x\ny"\n')
    rows = scan_csv(spark, str(tmp_path / "t.csv"), ["a", "b"]).orderBy("file_row").collect()
    assert [(r.a, r.b) for r in rows] == [("1", None), ("1,5", "x\ny")]


@pytest.mark.parametrize("multi_line", [True, False])
def test_each_part_file_has_its_own_header(spark, tmp_path, multi_line):
    # Made-up files: swapped columns, a column too many, blank lines, a line of empty cells, no known column, a name with a space.
    (tmp_path / "1 first.csv").write_text("\n  \na,b\n1,2\n   \n3,\n,\n")
    (tmp_path / "2.csv").write_text("B,Notes,A\nx,n,7\n8,n\n")
    (tmp_path / "3.csv").write_text("q\n1\n")
    (tmp_path / "4.csv").write_text("b\nlast\n")
    rows = scan_csv(spark, str(tmp_path), ["a", "b"], multi_line).orderBy("file_row").collect()
    assert [tuple(r) for r in rows] == [(1, "1", "2"), (2, "3", None), (3, None, None), (4, "7", "x"), (5, None, "8"), (6, None, "last")]


def test_too_many_fields_for_a_narrow_file_fail(spark, tmp_path):
    # Deliberately corrupted text: the second file allows two fields only, though the first has three.
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n1,2,\n")
    with pytest.raises(Exception, match="more fields than its header"):
        scan_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_checks_spell_out_packed_keys(spark):
    """Packed keys are found and listed as the UUIDs they stand for."""
    key = "00000000-0000-5000-8000-0000000000aa"
    stores = packed_keys(spark.createDataFrame([(key,), (key,)], "store_id string"))
    assert [r.key_value for r in quality.check_unique_keys({"stores": stores}, None).collect()] == [key]
