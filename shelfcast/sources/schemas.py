"""Input table schemas, mapping each source column to its English name."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


class SchemaError(ValueError):
    """Raised when an input's columns or values do not match its declared schema."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``source`` is the input column name, matched case-insensitively."""

    source: str
    name: str
    dtype: str
    required: bool = False
    non_negative: bool = False

    @property
    def expected(self) -> str:
        """A description of the expected value, for error messages."""
        return f"non-negative {self.dtype}" if self.non_negative else self.dtype


@dataclass(frozen=True)
class Table:
    """An input table definition. ``name`` is the table's base name in the input folder."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def only(self, names: Iterable[str]) -> Table:
        """Return a copy with only the given columns, selected by English or source name."""
        lookup = {
            key.lower(): field
            for field in self.fields
            for key in (field.name, field.source)
        }
        try:
            return replace(self, fields=tuple(lookup[name.lower()] for name in names))
        except KeyError as exc:
            raise SchemaError(f"{self.name} declares no column {exc}") from None

    def with_field(self, field: Field) -> Table:
        return replace(self, fields=(*self.fields, field))

    def without(self, field: Field) -> Table:
        return replace(
            self, fields=tuple(other for other in self.fields if other != field)
        )

    def require_columns(self, columns: Iterable[str], path: str) -> None:
        """Raise :class:`SchemaError` if any declared column is missing from ``columns``."""
        found = {name.lower() for name in columns}
        missing = [
            field.source for field in self.fields if field.source.lower() not in found
        ]
        if missing:
            raise SchemaError(
                f"{path} lacks the column(s) {', '.join(missing)} of {self.name}"
            )


# A row's position in its source file. Generated on read if a CSV input does not include it.
LINE_NO = Field("line_no", "line_no", "bigint", required=True)

# Map the Spanish source column names to the English names that the library uses.
_WEEK = Field("Semana", "week_num", "int", required=True)
_DEPOT = Field("Agencia_ID", "depot_id", "bigint", required=True)
_CHANNEL = Field("Canal_ID", "channel_id", "bigint")
_ROUTE = Field("Ruta_SAK", "route_id", "bigint")
_CLIENT = Field("Cliente_ID", "client_id", "bigint")
_PRODUCT = Field("Producto_ID", "product_id", "bigint", required=True)
_KEYS = (_WEEK, _DEPOT, _CHANNEL, _ROUTE, _CLIENT, _PRODUCT)
_MEASURES = (
    Field("Venta_uni_hoy", "sales_units", "int", required=True),
    Field("Venta_hoy", "sales_pesos", "double"),
    Field("Dev_uni_proxima", "returns_units", "int", required=True),
    Field("Dev_proxima", "returns_pesos", "double"),
    Field("Demanda_uni_equil", "adj_demand", "int", required=True, non_negative=True),
)
_PRODUCT_NAME = Field("NombreProducto", "product_name", "string")
_CLIENT_NAME = Field("NombreCliente", "client_name", "string")
_TOWN = Field("Town", "town", "string")
_STATE = Field("State", "state", "string")

HISTORY = Table("demand_history", (LINE_NO, *_KEYS, *_MEASURES))
REQUESTS = Table(
    "demand_requests", (Field("id", "id", "bigint", required=True), *_KEYS)
)
PRODUCTS = Table("product_catalog", (_PRODUCT, _PRODUCT_NAME))
DEPOTS = Table("depot_towns", (_DEPOT, _TOWN, _STATE))
CLIENTS = Table(
    "client_directory", (LINE_NO, replace(_CLIENT, required=True), _CLIENT_NAME)
)
REVISIONS = Table(
    "history_revisions",
    (
        Field("revision_no", "revision_no", "bigint", required=True),
        Field("issued_at", "issued_at", "timestamp", required=True),
        *_KEYS,
        *_MEASURES,
    ),
)
DELIVERED_LINES = Table(
    "csv_lines",
    (
        Field("file_name", "file_name", "string", required=True),
        Field("feed", "feed", "string", required=True),
        LINE_NO,
        Field("line_text", "line_text", "string"),
    ),
)
