"""Dataset schemas, with columns in file order."""

from __future__ import annotations

from collections.abc import Mapping

from tablewright.functions.values import quoted

Schema = Mapping[str, str]

MEASUREMENT_COLUMNS = (
    "length",
    "diameter",
    "height",
    "weight1",
    "weight2",
    "weight3",
    "weight4",
)
CROP_FEATURES = tuple(f"f{number:02d}" for number in range(1, 13))
SCAN_READING_COLUMNS = tuple(f"s{number:02d}" for number in range(1, 25))

PASSENGERS_SCHEMA = {
    "row_id": "bigint",
    "passenger_id": "bigint",
    "voyage_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "siblings": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
FARE_LINES_SCHEMA = {"line_no": "bigint", "line": "string"}
COMPANY_SCHEMA = {
    "employee": "string",
    "department": "string",
    "salary": "bigint",
    "gender": "string",
}
DEPARTMENTS_SCHEMA = {
    "row_id": "bigint",
    "department_id": "bigint",
    "department_name": "string",
}
EMPLOYEES_SCHEMA = {
    "row_id": "bigint",
    "employee_id": "bigint",
    "name": "string",
    "salary": "double",
    "department_id": "bigint",
}
READINGS_SCHEMA = {"row_id": "bigint", "series": "string", "value": "double"}
AGE_TEST_SCHEMA = {
    "row_id": "bigint",
    "gender": "string",
    **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
}
AGE_TRAIN_SCHEMA = {**AGE_TEST_SCHEMA, "age": "int"}
CROP_TEST_SCHEMA = {"row_id": "bigint", **dict.fromkeys(CROP_FEATURES, "float")}
CROP_TRAIN_SCHEMA = {**CROP_TEST_SCHEMA, "crop_class": "int"}
SENSOR_SCANS_SCHEMA = {
    "scan_id": "bigint",
    **dict.fromkeys(SCAN_READING_COLUMNS, "float"),
}

BY_TABLE: dict[str, Schema] = {
    "passengers": PASSENGERS_SCHEMA,
    "fare_lines": FARE_LINES_SCHEMA,
    "company": COMPANY_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
    "employees_a": EMPLOYEES_SCHEMA,
    "employees_b": EMPLOYEES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "age_train": AGE_TRAIN_SCHEMA,
    "age_test": AGE_TEST_SCHEMA,
    "crop_train": CROP_TRAIN_SCHEMA,
    "crop_test": CROP_TEST_SCHEMA,
    "sensor_scans": SENSOR_SCANS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
