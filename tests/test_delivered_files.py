"""The JSON and CSV queries agree with Python's own parsers."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from quadra.queries import files, panels, streams
from quadra.schema import ID_SOURCE_COLUMNS, NUMERIC_FIELDS, ROOM_MEASURES
from tests import brute_force as plain
from tests.support import assert_same_rows, get_executed_plan, settings

LEAF_KINDS = ("null", "number", "string", "boolean", "array")


def extract_measures(record: dict) -> list[float | None]:
    price = plain.safe_divide(record.get("preco"), record.get("area_m2"))
    return [price, *[plain.parse_number(record.get(name)) for name in ROOM_MEASURES]]


def flatten_record(record: dict, prefix: str = "") -> dict:
    leaves = {
        prefix + key: value
        for key, value in record.items()
        if not isinstance(value, dict)
    }
    for key, value in record.items():
        if isinstance(value, dict):
            leaves |= flatten_record(value, f"{prefix}{key}.")
    return leaves


def resolve_source_columns(header: list[str]) -> tuple[str | None, str | None]:
    derived = "preco/area_m2" if {"preco", "area_m2"} <= set(header) else None
    return next((n for n in ID_SOURCE_COLUMNS if n in header), None), (
        "preco_m2" if "preco_m2" in header else derived
    )


def first_matching_status(checks: dict[str, bool]) -> str:
    return next((status for status, applies in checks.items() if applies), "ok")


def test_json_scan(spark, tables):
    expected = [
        (
            file_id,
            position,
            plain.parse_integer(record.get("anuncio_id")),
            plain.scalar_to_string(record.get("finalidade")),
            plain.scalar_to_string(record.get("bairro")),
            *[plain.parse_number(record.get(name)) for name in NUMERIC_FIELDS],
            flatten_record(record).get("endereco.geo.lat"),
            record["tags"] if isinstance(record.get("tags"), list) else None,
        )
        for file_id, position, record in plain.iter_json_listings(tables)
    ]
    assert_same_rows(files.json_scan(spark, tables), expected)


def test_json_field_census(spark, tables):
    kinds = {
        type(None): "null",
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
    }
    files_by_field = defaultdict(set)
    counts = defaultdict(Counter)
    for file_id, _, record in plain.iter_json_listings(tables):
        for field, value in flatten_record(record).items():
            files_by_field[field].add(file_id)
            counts[field][kinds[type(value)]] += 1
    expected = [
        (f, len(files_by_field[f]), n.total(), *[n[kind] for kind in LEAF_KINDS])
        for f, n in counts.items()
    ]
    assert_same_rows(files.json_field_census(spark, tables), expected)


def test_listing_file_checks(spark, tables):
    expected = []
    for file_id, body in plain.read_raw_files(tables, "listing_files"):
        records = plain.parse_json_objects(body)
        keys = {
            key
            for record in records or []
            for key, value in record.items()
            if not isinstance(value, dict)
        }
        status = first_matching_status(
            {
                "malformed": records is None,
                "no_price_or_area": not {"preco", "area_m2"} <= keys,
                "no_date": not ({"ano", "mes"} <= keys or "date" in keys),
                "no_bairro": "bairro" not in keys,
                "no_finalidade": "finalidade" not in keys,
            }
        )
        details = "ano_mes" if {"ano", "mes"} <= keys else "date", [
            m for m in ROOM_MEASURES if m not in keys
        ]
        n_records = None if records is None else len(records)
        expected.append(
            (file_id, status, n_records, *(details if status == "ok" else (None, None)))
        )
    assert_same_rows(files.listing_file_checks(spark, tables), expected)


def test_monthly_panel_from_json(spark, tables):
    records = [record for _, _, record in plain.iter_json_listings(tables)]
    names = sorted(
        {plain.scalar_to_string(record.get("bairro")) for record in records} - {None}
    )
    ids = {name: index for index, name in enumerate(names)}
    groups = defaultdict(list)
    for record in records:
        if str(
            record.get("finalidade")
        ).strip().lower() == "venda" and plain.parse_record_month(record):
            series_id = ids.get(plain.scalar_to_string(record.get("bairro")), -1)
            groups[plain.parse_record_month(record), series_id].append(
                extract_measures(record)
            )
    expected = []
    for key, rows in groups.items():
        non_null = [
            [value for value in values if value is not None] for values in zip(*rows)
        ]
        expected.append(
            (*key, *[fmean(values) if values else None for values in non_null])
        )
    assert_same_rows(panels.monthly_panel_from_json(spark, tables), expected)


def test_stream_json_ingest(spark, tables):
    expected = []
    for file_id, position, record in plain.iter_json_listings(tables):
        offer_type = plain.scalar_to_string(record.get("finalidade"))
        name = plain.scalar_to_string(record.get("bairro"))
        keys = file_id, position, plain.parse_integer(record.get("anuncio_id"))
        expected.append(
            (
                *keys,
                offer_type and offer_type.strip().lower(),
                name,
                plain.parse_record_month(record),
                *extract_measures(record),
            )
        )
    assert_same_rows(streams.stream_json_ingest(spark, tables), expected)


def test_panel_file_checks(spark, tables):
    expected = []
    for file_id, body in plain.read_raw_files(tables, "panel_files"):
        header, records = plain.parse_csv_records(body)
        rows = [row for row in records if row is not None]
        n_bad_dates = sum(
            bool(row.get("date")) and not plain.parse_date(row["date"]) for row in rows
        )
        id_source, target_source = resolve_source_columns(header or [])
        status = first_matching_status(
            {
                "empty": header is None,
                "too_long": None in records,
                "no_date": "date" not in (header or []),
                "bad_date": n_bad_dates > 0,
                "no_id": not id_source,
                "no_target": not target_source,
            }
        )
        expected.append(
            (
                file_id,
                status,
                id_source,
                target_source,
                len(rows),
                records.count(None),
                n_bad_dates,
            )
        )
    assert_same_rows(files.panel_file_checks(spark, tables), expected)


def test_normalize_panel_files(spark, tables):
    expected = []
    for file_id, body in plain.read_raw_files(tables, "panel_files"):
        header, records = plain.parse_csv_records(body)
        id_source, target_source = resolve_source_columns(header or [])
        if not (id_source and target_source and "date" in header):
            continue
        ids = {None: -1}
        for position, row in enumerate(records):
            if row is None:
                continue
            encoded_id = ids.setdefault(row.get(id_source), len(ids) - 1)
            series_id = (
                plain.parse_integer(row.get("id")) if id_source == "id" else encoded_id
            )
            derived = plain.safe_divide(row.get("preco"), row.get("area_m2"))
            price = (
                plain.parse_number(row.get("preco_m2"))
                if target_source == "preco_m2"
                else derived
            )
            if not row.get("date") or plain.parse_date(row["date"]):
                expected.append(
                    (
                        file_id,
                        position,
                        plain.parse_date(row.get("date")),
                        series_id,
                        price,
                    )
                )
    assert_same_rows(files.normalize_panel_files(spark, tables), expected)


def test_each_csv_body_is_split_once(spark, sample_dir):
    assert (
        get_executed_plan(files.panel_file_checks(spark, sample_dir)).count(
            "regexp_extract_all(body"
        )
        == 1
    )
