"""Bidirectional mapping between nested JSON payloads and flat profile columns."""

from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollcall.model import COORDINATES, PAYLOAD_FIELDS, STREET_FIELDS, PayloadField

T = TypeVar("T")

_DECIMAL_NUMBER_PATTERN = (
    r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
)
_NUMBERED_STREET_PATTERN = r"(?s)\A([0-9]{1,9}), (.*)\z"


def payload_schema(fields: Iterable[PayloadField]) -> StructType:
    """Build a nested schema containing exactly these leaf fields."""

    def build_struct_ddl(field_types: dict[str, str]) -> str:
        return (
            "struct<"
            + ", ".join(
                f"`{name}`: {data_type}" for name, data_type in field_types.items()
            )
            + ">"
        )

    return DataType.fromDDL(
        _build_nested({field.path: field.type for field in fields}, build_struct_ddl)
    )


def declared_paths(
    fields: Iterable[PayloadField] = PAYLOAD_FIELDS.values(),
) -> list[str]:
    """Return the sorted dotted paths of these leaf fields and all their parent objects."""
    split_paths = [field.path.split(".") for field in fields]
    return sorted(
        {
            ".".join(path[:depth])
            for path in split_paths
            for depth in range(1, len(path) + 1)
        }
    )


def get_source_fields(columns: Iterable[str]) -> dict[str, PayloadField]:
    """Return the payload leaf fields that these profile columns are derived from."""
    names = (
        leaf
        for column in columns
        for leaf in (STREET_FIELDS if column == "street_info" else [column])
    )
    return {name: PAYLOAD_FIELDS[name] for name in names}


def profile_column(name: str) -> Column | str:
    """Derive a flat profile column from its source payload columns."""
    if name == "street_info":
        return F.concat(
            F.col("street_number").cast("string"), F.lit(", "), "street_name"
        ).alias(name)
    if name in COORDINATES:
        return F.when(
            F.col(name).rlike(_DECIMAL_NUMBER_PATTERN), F.col(name).try_cast("double")
        ).alias(name)
    return name


def encode_profile() -> Column:
    """Serialize a flat profile to a UTF-8 JSON payload with every declared field, including nulls."""
    numbered_street = F.when(
        F.col("street_info").rlike(_NUMBERED_STREET_PATTERN), F.col("street_info")
    )
    derived = {
        "street_number": F.regexp_extract(
            numbered_street, _NUMBERED_STREET_PATTERN, 1
        ).cast("int"),
        "street_name": F.regexp_extract(numbered_street, _NUMBERED_STREET_PATTERN, 2),
        **{name: F.col(name).cast("string") for name in COORDINATES},
    }
    leaves = {
        field.path: derived.get(name, F.col(name))
        for name, field in PAYLOAD_FIELDS.items()
    }
    payload = _build_nested(
        leaves,
        lambda fields: F.struct(*(value.alias(name) for name, value in fields.items())),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


def _build_nested(
    leaves: Mapping[str, T], make_object: Callable[[dict[str, T]], T]
) -> T:
    """Build a tree from values keyed by dotted path, calling ``make_object`` on the children at each level."""
    children = {}
    for path, leaf in leaves.items():
        name, _, subpath = path.partition(".")
        if subpath:
            children.setdefault(name, {})[subpath] = leaf
        else:
            children[name] = leaf
    return make_object(
        {
            name: (
                _build_nested(child, make_object) if isinstance(child, dict) else child
            )
            for name, child in children.items()
        }
    )
