"""Column types inferred from all values of CSV files without a declared schema."""

from __future__ import annotations

from claimspark.sources.inferred import column_types, read_inferred_csv, read_text_columns

COLUMNS = {
    "whole": ["1", "+2", "-2147483648"],
    "large": ["1", "2147483648", ""],
    "larger": ["1", "9223372036854775808", ""],
    "number": ["1", "-.5e3", "NaN"],
    "suffixed": ["1.0d", "2", "3"],
    "day": ["2024-02-29", "", "2024-01-01"],
    "no day": ["2024-02-30", "2024-01-01", ""],
    "flag": ["TRUE", "false", ""],
    "padded": [" 1", "2", "3"],
    "amount": ["1", "2", "n/a"],
    "empty": ["", "", ""],
}
TYPES = {"whole": "int", "large": "bigint", "larger": "double", "number": "double", "suffixed": "string", "day": "date",
         "no day": "string", "flag": "boolean", "padded": "string", "amount": "string", "empty": "string"}


def _write(folder):
    """Two files, so that a type depends on both."""
    rows = list(zip(*COLUMNS.values()))
    header = ",".join(COLUMNS)
    for i, part in enumerate((rows[:2], rows[2:])):
        (folder / f"part{i}.csv").write_text("\n".join([header, *(",".join(f'"{v}"' if v else "" for v in r) for r in part)]) + "\n")


def test_first_type_that_fits_all_values(spark, tmp_path):
    _write(tmp_path)
    found = {r["column_name"]: (r["type"], r["filled_values"]) for r in column_types(read_text_columns(spark, str(tmp_path))).collect()}
    assert found == {c: (TYPES[c], sum(v != "" for v in values)) for c, values in COLUMNS.items()}


def test_no_filled_value_is_lost_when_read_as_its_type(spark, tmp_path):
    _write(tmp_path)
    read = read_inferred_csv(spark, str(tmp_path), multi_line=False)
    assert dict(read.dtypes) == TYPES
    rows = read.collect()
    for name, values in COLUMNS.items():
        assert sum(r[name] is not None for r in rows) == sum(v != "" for v in values)


def test_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n")
    assert [tuple(r) for r in column_types(read_text_columns(spark, str(tmp_path))).collect()] == [("x", "string", 0), ("y", "string", 0)]
