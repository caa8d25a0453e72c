"""Builders for small input tables. All names, ids and addresses are synthetic test data."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.functions.vectors import EMBEDDING_SIZE
from tillroll.sources.schemas import LOOKUPS, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
UPLOADED_AT = datetime(2026, 3, 10, 12)

_id_counter = count(1)


def write_table(path: Path | str, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    assert all(row.keys() <= TABLES[table].keys() for row in rows)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, deriving completed receipts and users from line items by default."""
    line_items = tables.get("raw_transactions", [])
    tables.setdefault(
        "raw_receipts",
        [make_receipt(id=key) for key in {row["receipt_id"] for row in line_items}],
    )
    tables.setdefault(
        "raw_users", [user(key) for key in {row["user_id"] for row in line_items}]
    )
    assert tables.keys() <= TABLES.keys()
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_line(**values) -> dict:
    return {
        "id": f"line-{next(_id_counter):06d}",
        "user_id": "ann",
        "receipt_id": "r1",
        "store_name": "Corner",
        "item_price": 2.0,
        "quantity": 1,
        "unit_price": 2.0,
        "normalized_name": "whole milk",
        "normalized_brand": "Moo",
        "granular_category": "Milk",
        "category": "Dairy",
        "date": date(2026, 3, 10),
        "created_at": UPLOADED_AT,
        **values,
    }


def make_receipt(**values) -> dict:
    return {
        "id": f"receipt-{next(_id_counter):06d}",
        "user_id": "ann",
        "store_name": "Corner",
        "status": "COMPLETED",
        "created_at": UPLOADED_AT,
        **values,
    }


def user(name: str, **values) -> dict:
    return {"id": name, "firebase_uid": f"login-{name}", **values}


def profile(name: str, **values) -> dict:
    return {
        "id": f"profile-{next(_id_counter):06d}",
        "user_id": f"login-{name}",
        **values,
    }


def make_category(granular: str, parent: str = "Dairy", group: str = "Fresh") -> dict:
    return {
        "granular_category": granular,
        "parent_category": parent,
        "group_name": group,
    }


def make_vector(*leading_values: float | None) -> list[float | None]:
    return [*leading_values, *[0.0] * (EMBEDDING_SIZE - len(leading_values))]


def make_brand(name: str, *leading_values: float, **values) -> dict:
    embedding = make_vector(*leading_values) if leading_values else None
    return {
        "master_brand": name,
        "embedding_string": name.lower(),
        "embedding": embedding,
        **values,
    }


def alias(name: str | None, text: str | None, *leading_values: float) -> dict:
    embedding = make_vector(*leading_values) if leading_values else None
    return {"master_brand": name, "alias_string": text, "embedding": embedding}


def make_text_embedding(text: str, *leading_values: float) -> dict:
    return {"brand_text": text, "embedding": make_vector(*leading_values)}


def page(page_no: int, body: list[dict] | str | None, crawl_id: int = 1) -> dict:
    text = json.dumps({"products": body}) if isinstance(body, list) else body
    return {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "fetched_at": UPLOADED_AT,
        "body": text,
    }


def make_osm_shop(
    osm_id: int, name: str = "Corner", lat: float = 50.0, lon: float = 4.0, **address
) -> dict:
    tags = {
        key if key == "branch" else f"addr:{key}": value
        for key, value in address.items()
    }
    return {
        "type": "node",
        "id": osm_id,
        "lat": lat,
        "lon": lon,
        "tags": {"name": name, **tags},
    }


def make_response(body: list[dict] | str | None, **values) -> dict:
    text = json.dumps({"elements": body}) if isinstance(body, list) else body
    return {
        "response_id": next(_id_counter),
        "fetched_at": UPLOADED_AT,
        "body": text,
        **values,
    }


def lookup(name: str, *lines: str, header: str | None = None) -> list[dict]:
    csv_lines = [header or ",".join(LOOKUPS[name]), *lines]
    return [
        {"file_name": f"{name}.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, start=1)
    ]
