"""Input table schemas and schema validation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "issue_daily": _build_schema(
        date=_DATE,
        asset_id=_TEXT,
        ams_id=_ID,
        cmh_id=_ID,
        device_type=_TEXT,
        loaded_at=_TIME,
    ),
    "assets": _build_schema(ams_id=_ID, status=_TEXT),
    "accounts": _build_schema(cmh_id=_ID, ranking=IntegerType(), parent_cmh_id=_ID),
    "assets_history": _build_schema(
        export_date=_TIME,
        ams_id=_ID,
        cmh_id=_ID,
        asset_tag=_TEXT,
        status=_TEXT,
        product=_TEXT,
    ),
    "asset_registry": _build_schema(field_services_tag=_TEXT, sku_id=_ID),
    "sku": _build_schema(id=_ID, sku_type_id=_ID),
    "sku_type": _build_schema(id=_ID, name=_TEXT),
    "closed_case_export": _build_schema(
        asset_name=_TEXT, completed_date=_DATE, case_number=_ID
    ),
    "export_lines": _build_schema(
        file_name=_TEXT, line_no=_ID, exported_on=_DATE, line_text=_TEXT
    ),
    "cases": _build_schema(
        case_number=_ID,
        cmh_id=_ID,
        opened_at=_TIME,
        closed_at=_TIME,
        description=_TEXT,
        cause=_TEXT,
    ),
    "clinics": _build_schema(id=_ID, cmh_id=_ID),
    "devices": _build_schema(
        id=_ID, client_id=_TEXT, asset_id=_TEXT, type=_TEXT, clinic_table_id=_ID
    ),
}

# Columns not needed by the ten published reports. A job that uses one must request it by name.
OPTIONAL_COLUMNS = {
    "loaded_at",
    "parent_cmh_id",
    "opened_at",
    "closed_at",
    "description",
    "cause",
}

# The headers of the help desk's closed-ticket report, in file order, mapped to column names.
EXPORT_HEADINGS = {
    "Asset Name": "asset_name",
    "Completed Date": "completed_date",
    "Case: Case Number": "case_number",
}

_HEADING_TO_COLUMN = {header.lower(): name for header, name in EXPORT_HEADINGS.items()}

# Source types that can be cast losslessly to a declared type.
_COMPATIBLE_TYPES = {
    _ID: (IntegerType(), ShortType()),
    IntegerType(): (ShortType(),),
    _TIME: (TimestampType(),),
    # Spark infers NullType for a partition column that contains only nulls.
    _DATE: (NullType(),),
}


class InputSchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


def normalize_column_name(column: str, table: str) -> str:
    """Resolve a column name or CSV header to its declared name, if any, ignoring case."""
    name = _HEADING_TO_COLUMN.get(column.lower(), column.lower())
    return name if name in SCHEMAS[table].names else column


def required_columns(table: str, needs: Collection[str] = ()) -> dict[str, DataType]:
    """Return the required columns of `table`, including the optional ones listed in `needs`."""
    return {
        field.name: field.dataType
        for field in SCHEMAS[table]
        if field.name not in OPTIONAL_COLUMNS or field.name in needs
    }


def validate_schema(
    schema: StructType, table: str, needs: Collection[str] = ()
) -> StructType:
    """Validate `schema` and return it with declared types applied to the required columns only.

    Raises `InputSchemaError` naming the table and every missing or incompatible column.
    """
    required = required_columns(table, needs)
    fields, errors = [], []
    for field in schema:
        name = normalize_column_name(field.name, table)
        declared_type = required.pop(name, field.dataType)
        if field.dataType not in (
            declared_type,
            *_COMPATIBLE_TYPES.get(declared_type, ()),
        ):
            actual = field.dataType.simpleString()
            expected = declared_type.simpleString()
            errors.append(f"{table}.{name} is {actual}, expected {expected}")
        fields.append(StructField(field.name, declared_type))
    errors += [f"{table}.{name} is missing" for name in required]
    if errors:
        raise InputSchemaError("; ".join(errors))
    return StructType(fields)


def conform_to_schema(
    df: DataFrame, table: str, needs: Collection[str] = ()
) -> DataFrame:
    """Validate a DataFrame from any source and apply the declared column names and types."""
    target_schema = validate_schema(df.schema, table, needs)
    typed_df = (
        df
        if target_schema.simpleString() == df.schema.simpleString()
        else df.to(target_schema)
    )
    names = [normalize_column_name(name, table) for name in df.columns]
    return typed_df if names == df.columns else typed_df.toDF(*names)
