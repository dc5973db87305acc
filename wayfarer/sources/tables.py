"""The four raw tables of the booking site and a reader that checks them.

Each table is read from Parquet with its declared schema.  A file that lacks a
declared column, or stores it with another type, fails the read instead of
silently producing NULLs further down the pipeline.  Only the declared columns
are selected, so Parquet column pruning and filter push-down keep working.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("flight_discount", T.BooleanType()),
    T.StructField("hotel_discount", T.BooleanType()),
    T.StructField("flight_discount_amount", T.DecimalType(4, 2)),
    T.StructField("hotel_discount_amount", T.DecimalType(4, 2)),
    T.StructField("flight_booked", T.BooleanType()),
    T.StructField("hotel_booked", T.BooleanType()),
    T.StructField("page_clicks", T.IntegerType()),
    T.StructField("cancellation", T.BooleanType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("married", T.BooleanType()),
    T.StructField("has_children", T.BooleanType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("home_airport", T.StringType()),
    T.StructField("home_airport_lat", T.DecimalType(9, 6)),
    T.StructField("home_airport_lon", T.DecimalType(9, 6)),
    T.StructField("sign_up_date", T.DateType()),
])

HOTELS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("nights", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("check_in_time", T.TimestampNTZType()),
    T.StructField("check_out_time", T.TimestampNTZType()),
    T.StructField("hotel_per_room_usd", T.DecimalType(10, 2)),
])

FLIGHTS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("return_flight_booked", T.BooleanType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("return_time", T.TimestampNTZType()),
    T.StructField("checked_bags", T.IntegerType()),
    T.StructField("trip_airline", T.StringType()),
    T.StructField("destination_airport_lat", T.DecimalType(9, 6)),
    T.StructField("destination_airport_lon", T.DecimalType(9, 6)),
    T.StructField("base_fare_usd", T.DecimalType(10, 2)),
])

SCHEMAS = {"sessions": SESSIONS, "users": USERS, "hotels": HOTELS, "flights": FLIGHTS}


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Return ``df`` restricted to the declared columns, or raise SchemaMismatch."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` and check it against its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, SCHEMAS[name], name)


@dataclass(frozen=True)
class Tables:
    """The four raw tables of one snapshot of the site."""

    sessions: DataFrame
    hotels: DataFrame
    flights: DataFrame
    users: DataFrame

    def with_sessions(self, sessions: DataFrame) -> "Tables":
        return Tables(sessions, self.hotels, self.flights, self.users)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read sessions, hotels, flights and users from one folder."""
    return Tables(
        sessions=read_table(spark, folder, "sessions"),
        hotels=read_table(spark, folder, "hotels"),
        flights=read_table(spark, folder, "flights"),
        users=read_table(spark, folder, "users"),
    )
