"""Test uploads against a character-level reference CSV parser. Malformed files are synthetic."""

import itertools
import math
import re
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandloom.functions.parsing import MISSING_TOKENS
from demandloom.plans.uploads.cleaning import clean_files_separately, parse_file_dates
from demandloom.plans.uploads.records import (
    UPLOAD_COLUMNS,
    infer_file_schemas,
    parse_uploads,
    read_demand_files,
    read_upload_folder,
)
from demandloom.schema import COVARIATES, KEYS, NUMERIC_COLUMNS
from demandloom.sources.store import StoredTable
from tests.support import assert_same_rows, at, to_tuples, write_tables

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
YEAR = r"(?P<year>\d{4})"
MONTH = r"(?P<month>\d\d?)"
DAY = r"(?P<day>\d\d?)"
DATE_FORMATS = {
    "ymd_dash": f"{YEAR}-{MONTH}-{DAY}",
    "ymd_slash": f"{YEAR}/{MONTH}/{DAY}",
    "mdy_slash": f"{MONTH}/{DAY}/{YEAR}",
    "dmy_slash": f"{DAY}/{MONTH}/{YEAR}",
    "ymd_time": rf"{YEAR}-{MONTH}-{DAY} (?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)",
}
MALFORMED_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    "date,note",
    '"date,note\n1,2',
    '﻿"date",note,date\r\n\r\n13/02/2024,"a,""b""\r\n\nc",x\r\n'
    + '01/02/2024,"NA"\r\n1,2,3,4\n"cut',
    "date,region\n,a\nsoon,b\n01/02/2024,c\n13/02/2024,d\n2024-01-31 18:30:00,e\ndate,region\n",
    "a,b,c,d,e\n1,9223372036854775808,1.0,,x\n -2 ,1,2\n",
    'note,date\n"' + 'long ""note"",\n' * 30_000 + '",2024/1/2\n',
    "date,region,service_type,demand_units,cost_usd\n"
    + "".join(
        f"2024-1-{n % 28 + 1},r,Compute,{n * n if n % 9 else ''},\n" for n in range(300)
    ),
    *[
        "note,region\n" + "".join(text)
        for text in itertools.product('",\r\na', repeat=4)
    ],
]


@pytest.fixture(scope="module", params=["sample", "broken"])
def uploads_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    files = [
        (n, "upload.csv", at(0), content) for n, content in enumerate(MALFORMED_FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("uploads"), demand_files=files)


def split(content):
    """Parse CSV content into a list of (fields, has_unclosed_quote) records."""
    text = (content or "").removeprefix("\ufeff")
    records = []
    fields = []
    field = []
    in_quotes = False
    pos = 0
    field_start = 0
    while pos <= len(text):
        lookahead = text[pos : pos + 2]
        if lookahead and in_quotes:
            in_quotes = lookahead == '""' or lookahead[0] != '"'
            field += lookahead[0] * in_quotes
            pos += lookahead == '""'
        elif lookahead[:1] == '"' and pos == field_start:
            in_quotes = True
        elif lookahead[:1] == ",":
            fields = [*fields, "".join(field)]
            field = []
            field_start = pos + 1
        elif lookahead[:1] in ("", "\n") or lookahead == "\r\n":
            if fields or pos > field_start:
                records.append(([*fields, "".join(field)], in_quotes))
            pos += lookahead == "\r\n"
            fields, field, field_start = [], [], pos + 1
        else:
            field += lookahead[0]
        pos += 1
    return records


def read_files(folder):
    """Yield (file_id, header, [(row_num, status, cells)]) for each file that has a header."""
    for file in pq.read_table(f"{folder}/demand_files.parquet").to_pylist():
        if not (records := split(file["content"])):
            continue
        header, body = records[0][0], []
        for row_num, (fields, has_unclosed_quote) in enumerate(records[1:], start=1):
            status = "too_many_fields" if len(fields) > len(header) else "ok"
            cells = [None if text in MISSING_TOKENS else text for text in fields]
            cells += [None] * len(header)
            body.append(
                (row_num, "unclosed_quote" if has_unclosed_quote else status, cells)
            )
        yield file["file_id"], header, body


def map_cells_to_columns(header, cells):
    return {
        name: cells[header.index(name)] if name in header else None
        for name in UPLOAD_COLUMNS
    }


def to_number(text):
    is_number = text and NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
    return float(text) if is_number else None


def parse_date_candidates(text):
    """Return the parsed datetime for each matching date format, keyed by format name."""
    dates = {}
    for date_format, pattern in DATE_FORMATS.items():
        match = re.fullmatch(pattern, text or "", re.ASCII)
        if match and 1678 <= int(match["year"]) <= 2261:
            try:
                dates[date_format] = datetime(
                    **{k: int(v) for k, v in match.groupdict().items()}
                )
            except ValueError:
                continue
    return dates


def parse_records(header, body):
    """Return the inferred date format and well-formed records by row number, with dates parsed."""
    rows = {
        row_num: map_cells_to_columns(header, cells)
        for row_num, status, cells in body
        if status == "ok"
    }
    first_date = next((row["date"] for row in rows.values() if row["date"]), None)
    date_format = next(iter(parse_date_candidates(first_date)), "mixed")
    for row in rows.values():
        dates = parse_date_candidates(row["date"])
        row["date"] = (
            next(iter(dates.values()), None)
            if date_format == "mixed"
            else dates.get(date_format)
        )
    return date_format, rows


def clean_one_file(rows):
    deduplicated = {}
    for row_num, row in rows.items():
        typed = {**row, **{name: to_number(row[name]) for name in NUMERIC_COLUMNS}}
        unparsed = [
            row[name] if typed[name] is None else None
            for name in ("cost_usd", *COVARIATES)
        ]
        if row["date"]:
            deduplicated.setdefault((*typed.values(), *unparsed), (row_num, typed))
    cleaned_rows = dict(deduplicated.values())
    demands = {}
    for row in cleaned_rows.values():
        if row["demand_units"] is not None:
            demands.setdefault((row["region"], row["service_type"]), []).append(
                row["demand_units"]
            )
    for row_num, row in cleaned_rows.items():
        series_key = tuple(row[key] for key in KEYS)
        demand = row["demand_units"]
        if demand is None and series_key in demands:
            demand = float(np.median(demands[series_key]))
        row["demand_units"] = demand = None if None in series_key else demand
        if demand is not None and row["capacity_allocated"] is None:
            row["capacity_allocated"] = 1.25 * demand
        if demand is not None and rows[row_num]["cost_usd"] is None:
            row["cost_usd"] = demand * {"Compute": 0.085}.get(series_key[1], 0.022)
        if row["availability"] is not None:
            percent = row["availability"]
            row["availability"] = 99.99 if percent > 100 else max(percent, 99)
    for name in ("demand_units", "capacity_allocated"):
        if non_null_rows := [
            row for row in cleaned_rows.values() if row[name] is not None
        ]:
            q1, q3 = np.quantile([row[name] for row in non_null_rows], [0.25, 0.75])
            for row in non_null_rows:
                row[name] = float(
                    np.clip(row[name], 2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1)
                )
    return cleaned_rows


def test_parsed_records_match_reference(spark, uploads_dir, tmp_path):
    expected = [
        (
            file_id,
            row_num,
            status,
            *map_cells_to_columns(header if status == "ok" else [], cells).values(),
        )
        for file_id, header, body in read_files(uploads_dir)
        for row_num, status, cells in body
    ]
    assert_same_rows(read_demand_files(spark, uploads_dir, tmp_path), expected)
    quarantine = to_tuples(StoredTable(spark, tmp_path / "quarantine").read())
    assert {row[:3] for row in quarantine} == {
        row[:3] for row in expected if row[2] != "ok"
    }
    assert all(
        split(text)[0][1] == (reason == "unclosed_quote")
        for *_, reason, text in quarantine
    )
    assert StoredTable(spark, tmp_path / "raw").read().count() == len(expected) - len(
        quarantine
    )


def test_inferred_schemas_match_reference(spark, uploads_dir):
    expected = []
    for file_id, header, body in read_files(uploads_dir):
        for index, name in enumerate(header):
            cells = [cells[index] for _, status, cells in body if status == "ok"]
            texts = [text for text in cells if text is not None]
            dtype = (
                "double" if cells and None not in map(to_number, texts) else "string"
            )
            integers = [
                text
                for text in texts
                if dtype == "double" and not set(text) & set(".eE")
            ]
            if cells and sum(
                -(2**63) <= int(text) < 2**63 for text in integers
            ) == len(cells):
                dtype = "bigint"
            expected.append(
                (file_id, index + 1, name, dtype, len(texts), len(cells) - len(texts))
            )
    assert_same_rows(infer_file_schemas(spark, uploads_dir), expected)


def test_parsed_dates_match_reference(spark, uploads_dir):
    expected = []
    for file_id, header, body in read_files(uploads_dir):
        date_format, rows = parse_records(header, body)
        expected += [
            (file_id, row_num, date_format, row["date"])
            for row_num, row in rows.items()
        ]
    assert_same_rows(parse_file_dates(spark, uploads_dir), expected)


def test_files_are_cleaned_independently(spark, uploads_dir, small_tasks, tmp_path):
    expected, counts = [], {}
    for file_id, header, body in read_files(uploads_dir):
        _, rows = parse_records(header, body)
        cleaned_rows = clean_one_file(rows)
        expected += [
            (file_id, row_num, *row.values()) for row_num, row in cleaned_rows.items()
        ]
        counts[file_id] = (len(rows), len(cleaned_rows))
    assert_same_rows(clean_files_separately(spark, uploads_dir, tmp_path), expected)
    for row in StoredTable(spark, tmp_path / "row_counts").read().collect():
        assert (row.n_before, row.n_after) == counts.get(row.file_id, (0, 0))


def test_parses_all_files_in_upload_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeffregion,note\r\neast,"é\nè"\r\n'.encode())
    (tmp_path / "b.csv").write_text("note,region\n,west\n")
    records_df = parse_uploads(read_upload_folder(spark, str(tmp_path)))
    assert_same_rows(
        records_df.select("region", "note"), [("east", "é\nè"), ("west", None)]
    )
    assert records_df.select("file_id").distinct().count() == 2
