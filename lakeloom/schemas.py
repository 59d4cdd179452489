"""Schemas and column constants for the source data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
PRICE_TOTAL = DecimalType(20, 2)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source names used in the control log and in reports.
CSV, SQL, API = "csv", "sql", "api"

# Each source's cursor column, which records when a row was created or last updated.
CURSOR_COLUMNS = {CSV: "created_at", SQL: "fecha_actualizacion", API: "updated_at"}

# The leading columns expected in every check-in file, and the optional columns that some files add.
CHECKIN_HEADER = (
    "passenger_id",
    "name",
    "flight_id",
    "origin",
    "destination",
    "created_at",
)
OPTIONAL_CHECKIN_COLUMNS = ("channel", "document_no", "remarks")

_CHECKIN_FIELDS = dict.fromkeys(CHECKIN_HEADER + OPTIONAL_CHECKIN_COLUMNS, STRING)
CHECKINS_SCHEMA = make_schema(**_CHECKIN_FIELDS, delivered_at=TIMESTAMP)
BRONZE_CHECKINS_SCHEMA = make_schema(
    **_CHECKIN_FIELDS | {"created_at": TIMESTAMP}, delivered_at=TIMESTAMP
)

TICKETS_SCHEMA = make_schema(
    version_id=LONG,
    ticket_id=LONG,
    passenger_id=LONG,
    name=STRING,
    flight_id=STRING,
    ticket_price=PRICE,
    fecha_actualizacion=TIMESTAMP,
    status=STRING,
    fare_class=STRING,
    replaces_ticket_id=LONG,
    delivered_at=TIMESTAMP,
)

_WEATHER_FIELDS = {
    "flight_id": STRING,
    "weather_conditions": STRING,
    "updated_at": STRING,
    "readings": make_schema(wind_knots=DOUBLE, visibility_m=LONG),
    "alerts": ArrayType(STRING),
}
WEATHER_SCHEMA = make_schema(**_WEATHER_FIELDS, delivered_at=TIMESTAMP)
WEATHER_RECORD_SCHEMA = make_schema(**_WEATHER_FIELDS, forecast=BOOLEAN)
BRONZE_WEATHER_SCHEMA = make_schema(
    **_WEATHER_FIELDS, forecast=BOOLEAN, response_id=LONG, record_no=INT
)

CHECKIN_FILES_SCHEMA = make_schema(
    file_name=STRING, content=STRING, delivered_at=TIMESTAMP
)
WEATHER_RESPONSES_SCHEMA = make_schema(
    response_id=LONG, http_status=INT, body=STRING, delivered_at=TIMESTAMP
)
FLIGHT_DELAYS_SCHEMA = make_schema(
    flight_id=STRING, delay_minutes=INT, reported_at=TIMESTAMP
)

# ``fuente`` is the source name and ``ultima_fecha`` is the watermark reached by a completed load.
WATERMARKS_SCHEMA = make_schema(fuente=STRING, ultima_fecha=TIMESTAMP)

BOOKING_KEYS = ("passenger_id", "flight_id")
ROUTE_KEYS = ("origin", "destination")
