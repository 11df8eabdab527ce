"""Builders for small test inputs. All numbers, names and addresses are synthetic."""

import datetime as dt
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmledger.sources.schemas import SOURCES

_STRING_FIELDS = {
    source: [(column, pa.string()) for column in source.columns] for source in SOURCES
}
_DELIVERY_ID_FIELD = ("delivery_id", pa.int64())
SCHEMAS = {
    **{source.name: pa.schema(_STRING_FIELDS[source]) for source in SOURCES},
    **{
        source.feed_name: pa.schema([_DELIVERY_ID_FIELD, *_STRING_FIELDS[source]])
        for source in SOURCES
    },
    "deliveries": pa.schema(
        [
            _DELIVERY_ID_FIELD,
            ("input_data_date", pa.date32()),
            ("received_at", pa.timestamp("us", "UTC")),
        ]
    ),
    "file_lines": pa.schema(
        {
            "file_id": pa.int64(),
            "line_no": pa.int64(),
            "source_name": pa.string(),
            "raw_line": pa.string(),
        }
    ),
}

day = dt.date.fromisoformat


def write_inputs(data_dir: Path | str, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append one Parquet file to each given input table and create any missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(data_dir)


def make_register_row(tin: str, start_date: str, end_date: str, **overrides) -> dict:
    """Build a raw register row with valid defaults."""
    return {
        "tin": tin,
        "reg_number": f"R{tin}",
        "category": "1",
        "org_name": f"Firm {tin}",
        "org_short_name": f"F {tin}",
        "activity_code_main": "01.11",
        "region": "North",
        "address_raw": f"Street {tin}",
        "start_date": start_date,
        "end_date": end_date,
    } | overrides


def make_finance_row(
    tin: str, year: object, revenue: object, expenditure: object = 0, **overrides
) -> dict:
    """Build a raw finance row."""
    values = {
        "year": str(year),
        "revenue": str(revenue),
        "expenditure": str(expenditure),
    }
    return {"tin": tin} | values | overrides


def make_headcount_row(tin: str, year: object, employees: object, **overrides) -> dict:
    """Build a raw headcount row."""
    count = None if employees is None else str(employees)
    return {"tin": tin, "year": str(year), "employees_count": count} | overrides


def make_delivery_row(delivery_id: int, input_data_date: str, received_at: str) -> dict:
    """Build a delivery log row."""
    return {
        "delivery_id": delivery_id,
        "input_data_date": day(input_data_date),
        "received_at": dt.datetime.fromisoformat(received_at).replace(tzinfo=dt.UTC),
    }
