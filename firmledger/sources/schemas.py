"""Explicit schemas for the three sources. Schemas are never inferred from data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A source column that arrives as a string and has the target type ``data_type``."""

    name: str
    data_type: str = "string"
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


@dataclass(frozen=True)
class Source:
    """A source extract with its columns and expected unique key."""

    name: str
    key: tuple[str, str]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def checked_fields(self) -> list[Field]:
        """The fields that need validation: those that are required or have a non-string type."""
        return [field for field in self.fields if field.required or not field.is_text]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def feed_name(self) -> str:
        return f"{self.name}_feed"

    @property
    def feed_schema(self) -> str:
        return f"delivery_id bigint, {self.raw_schema}"


REGISTER = Source(
    name="smb",
    key=("tin", "start_date"),
    fields=(
        Field("tin", required=True),
        Field("reg_number"),
        Field("category", "int", required=True),
        Field("org_name", required=True),
        Field("org_short_name"),
        Field("activity_code_main", required=True),
        Field("region", required=True),
        Field("area"),
        Field("settlement"),
        Field("settlement_type"),
        Field("oktmo"),
        Field("lat", "double"),
        Field("lon", "double"),
        Field("address_raw", required=True),
        Field("start_date", "date", required=True),
        Field("end_date", "date", required=True),
    ),
)

FINANCE = Source(
    name="revexp",
    key=("tin", "year"),
    fields=(
        Field("tin", required=True),
        Field("year", "int", required=True),
        Field("revenue", "double", required=True),
        Field("expenditure", "double", required=True),
    ),
)

HEADCOUNT = Source(
    name="empl",
    key=("tin", "year"),
    fields=(
        Field("tin", required=True),
        Field("year", "int", required=True),
        Field("employees_count", "int"),
    ),
)

SOURCES = (REGISTER, FINANCE, HEADCOUNT)
