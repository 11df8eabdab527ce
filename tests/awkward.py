"""A small dataset of mostly edge cases. All values, including the corrupt ones, are synthetic."""

import datetime as dt
import random

from firmledger.sources.schemas import SOURCES, Source
from tests.builders import (
    make_delivery_row,
    make_register_row,
    make_finance_row,
    make_headcount_row,
)

PLACEHOLDER_TIN = "0000000000"
# The last two sort in opposite orders by code point and by UTF-16 code unit.
TINS = [f"{number:010d}" for number in range(1, 90)] + [
    "",
    "7",
    "07",
    "7 ",
    "７",
    "\U0001d7df",
]
EDGE_CASE_TEXTS = [
    " a ",
    'say "a;b"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#1",
    "",
    "NuLl",
]

COLUMN_CHOICES = {
    "reg_number": [None, "", "R1", "R2"],
    "category": ["1", "01", " +1 ", "2", "3", "-1", "0"],
    "org_name": ["Ромашка", "РОМАШКА", "Лютик", *EDGE_CASE_TEXTS],
    "org_short_name": [
        None,
        "ab",
        "abc",
        "aaaa",
        "aaaaa",
        "ООО Ромашка",
        "ООО Ромашки",
        "😀😀😀",
    ],
    "activity_code_main": [
        "01.11",
        "01.13",
        "01.11.2",
        "01",
        "02..3",
        ".5",
        "7.",
        "",
        "UNKOWN",
    ],
    "region": ["North", "north", "North ", "South", "", "ALL", "UNKOWN"],
    "area": [None, "", "ab", "a", "__null__"],
    "settlement": [None, "c", "bc"],
    "lat": [
        None,
        "55",
        "55.0",
        "55.07",
        "5.507e1",
        "-0",
        "0",
        "-.01",
        "1e-5",
        "90",
        "91",
        "1e7",
    ],
    "lon": [None, "37.", "37.07", "37.13", "180", "-180", "0.30000000000000004"],
    "address_raw": ["Centre 1", "Centre 2", *EDGE_CASE_TEXTS],
}
MALFORMED_VALUES = {
    "int": ["", " ", "1.0", "2147483648", "1\n", "\t1", "١", "+", "1e1"],
    "double": [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1 000",
        ".",
        "5d",
        "0x1p3",
        "1e",
    ],
    "date": [
        "",
        "2020",
        "2020-05",
        "2021-02-29",
        "0000-01-01",
        "2020-01-01 00:00",
        "02020-1-1",
    ],
    "string": [],
}
DELIVERY_LOG = [
    make_delivery_row(5, "2023-01-10", "2023-01-17T23:59:59"),
    make_delivery_row(4, "2023-01-10", "2023-01-18T00:00:00"),
    make_delivery_row(1, "2023-03-01", "2023-03-31T23:30:00"),
    make_delivery_row(2, "2023-03-01", "2023-04-01T00:30:00"),
    make_delivery_row(7, "2023-06-01", "2024-02-01T12:00:00"),
    make_delivery_row(8, "2023-09-01", "2023-09-02T12:00:00"),
    make_delivery_row(9, "2023-09-01", "2023-09-02T12:00:00"),
    make_delivery_row(3, "2024-01-01", "2024-01-02T12:00:00"),
]
EMPTY_DELIVERY = 2
UNLISTED_DELIVERY = 99
FAULTY_DELIVERIES = (9, 7, 99)


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table in a data directory."""
    rng = random.Random(seed)
    extracts = dict(
        zip(SOURCES, [_generate_register_rows(rng), *_generate_metric_rows(rng)])
    )
    inputs = {"deliveries": DELIVERY_LOG, "file_lines": []}
    for source, rows in extracts.items():
        inputs[source.name] = rows + _generate_invalid_rows(rng, rows, source)
        rng.shuffle(inputs[source.name])
        inputs[source.feed_name] = _generate_feed(rng, rows, source)
        inputs["file_lines"] += _generate_file_lines(rng, inputs[source.name], source)
    return inputs


def _generate_date(rng: random.Random, month_offset: int) -> str:
    value = dt.date(
        2016 + month_offset // 12, month_offset % 12 + 1, rng.choice([1, 15, 28])
    )
    return rng.choice([str(value), f" {value.year}-{value.month}-{value.day} "])


def _generate_register_rows(rng: random.Random) -> list[dict]:
    rows, values, month_offset = [], {}, 0
    for tin in TINS:
        is_successor = values and month_offset < 100 and rng.random() < 0.7
        if not is_successor:
            values = {
                column: rng.choice(choices)
                for column, choices in COLUMN_CHOICES.items()
            }
            values |= {
                "lat": rng.choice(["55", "55.07"]),
                "lon": rng.choice(COLUMN_CHOICES["lon"][1:4]),
            }
            month_offset = rng.choice([12, 24, rng.randrange(2, 80)])
        values["reg_number"] = f"N{tin}"
        for _ in range(rng.randrange(1, 7)):
            num_months = rng.choice([1, 3, 6, 6, 12, 12, 30, 0])
            rows.append(
                make_register_row(
                    tin,
                    _generate_date(rng, month_offset),
                    _generate_date(rng, month_offset + num_months - 1),
                    **values,
                )
            )
            month_offset += num_months + rng.choice([0, 0, 0, 0, 0, 0, 1, 14, -1])
            column = rng.choice(
                [*COLUMN_CHOICES, "category", "region", "activity_code_main"]
            )
            change = {column: rng.choice(COLUMN_CHOICES[column])}
            if rng.random() < 0.2:
                rows.append(
                    rows[-1] | rng.choice([{}, {"address_raw": "Elsewhere"}, change])
                )
            values |= change
        if rng.random() < 0.3:
            rows[-1]["end_date"] = "2099-12-31"
    for row in rng.sample(rows, len(rows) // 2):
        rows.append(
            row | {"tin": PLACEHOLDER_TIN, "reg_number": None, "address_raw": "-"}
        )
    # Cover a key collision between two regions, a null that shifts columns, a TIN whose period
    # spans no months, and a date skipped by the Gregorian calendar cutover.
    return rows + [
        make_register_row(
            "collides", "2019-01-01", "2020-06-30", region="ab", area="c"
        ),
        make_register_row(
            "collides", "2020-07-01", "2022-12-31", region="a", area="bc"
        ),
        make_register_row("shifted", "2019-01-01", "2020-06-30", area="x"),
        make_register_row("shifted", "2019-01-01", "2020-06-30", settlement="x"),
        make_register_row("reversed", "2021-05-01", "2019-01-31"),
        make_register_row("ancient", "1582-10-10", "1583-02-01"),
    ]


def _generate_metric_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    finance_rows, headcount_rows = [], []
    amounts = ["0", "-0", "-5", "100", "1e2", " 100.0 ", "250.5", "4000", "9e9", ".25"]
    for tin in [
        *TINS,
        "collides",
        "shifted",
        "reversed",
        "unregistered",
        *[PLACEHOLDER_TIN] * 40,
    ]:
        for year in range(2018, 2025):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                row = make_finance_row(
                    tin, year, rng.choice(amounts), rng.choice(amounts[:4])
                )
                finance_rows += [row] * rng.choice([1, 1, 3])
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                count = rng.choice([None, "0", "5", "+5", "12", "-3", "2147483647"])
                headcount_rows.append(make_headcount_row(tin, f" {year + 1}", count))
    # A year with conflicting versions must not extend the year range.
    return [
        *finance_rows,
        make_finance_row("7", 2030, 1),
        make_finance_row("7", 2030, 2),
    ], headcount_rows


def _generate_invalid_rows(
    rng: random.Random, rows: list[dict], source: Source
) -> list[dict]:
    invalid_rows = [
        rng.choice(rows) | {field.name: value}
        for field in source.fields
        for value in MALFORMED_VALUES[field.data_type] + [None] * field.required
    ]
    return [*invalid_rows, invalid_rows[0], dict.fromkeys(source.columns)]


def _generate_feed(rng: random.Random, rows: list[dict], source: Source) -> list[dict]:
    feed = []
    for index, delivery_id in enumerate(
        [*(row["delivery_id"] for row in DELIVERY_LOG), UNLISTED_DELIVERY]
    ):
        available_rows = [
            row for row in rows if int(row.get("year", 0)) <= 2018 + index
        ]
        delivery_rows = [row for row in available_rows[:250] if rng.random() < 0.85]
        if delivery_id in FAULTY_DELIVERIES[SOURCES.index(source) :]:
            delivery_rows += _generate_invalid_rows(rng, rows, source)[:5]
        if delivery_id != EMPTY_DELIVERY:
            feed += [row | {"delivery_id": delivery_id} for row in delivery_rows]
    return feed


def _format_csv_record(rng: random.Random, values: list[str | None]) -> str:
    def format_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", '""', "null", '"NULL"'])
        if ";" in value or value.startswith('"') or rng.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    return ";".join(map(format_field, values))


def _generate_file_lines(
    rng: random.Random, rows: list[dict], source: Source
) -> list[dict]:
    columns = source.columns
    valid_headers = [
        columns,
        columns[::-1],
        ["note", *columns, "note", "revenue "],
        columns,
    ]
    invalid_headers = [columns[1:], [*columns, "tin"], ["TIN", *columns[1:]]]
    lines = []
    for index, names in enumerate([*valid_headers, *invalid_headers, columns, columns]):
        header = rng.choice(["", "\ufeff"]) + _format_csv_record(rng, names)
        file_rows = (
            rows[index :: len(valid_headers)]
            if index < len(valid_headers)
            else rows[:3]
        )
        records = [
            _format_csv_record(rng, [row.get(name) for name in names])
            for row in file_rows
        ]
        last_record = records[-1]
        delimiters = ";" * (len(names) - 1)
        records += [
            "",
            last_record + ";",
            '"open' + delimiters,
            '"a"b' + delimiters,
            delimiters + '"',
            'a"b' + delimiters,
            header,
        ]
        file_metadata = {
            "file_id": 100 * SOURCES.index(source) + index,
            "source_name": source.name,
        }
        # Of the last two files, one has an unclosed quote in its header and one has no header line.
        header_lines = {7: [(1, header + ';"')], 8: []}.get(index, [(1, header)])
        numbered_lines = [*header_lines, *enumerate(records, start=2)]
        lines += [
            file_metadata | {"line_no": line_no, "raw_line": text}
            for line_no, text in numbered_lines
        ]
    return [
        *lines,
        lines[0] | {"file_id": -1 - SOURCES.index(source), "source_name": "other"},
    ]
