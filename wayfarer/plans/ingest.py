"""Ingest jobs: raw files -> clean tables plus quarantine tables.

Each job reads its raw table with the declared schema (a missing or mistyped
column fails the read), splits rows by the input rules, writes the clean
rows (exact repeats dropped) and the rule-breaking rows with their rule, and
replaces any earlier run's output.  Because every write is an overwrite of a
folder committed by Spark's output committer, a run stopped half-way is
repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.rules import broken_rules, flight_rules, hotel_rules
from wayfarer.operators.whole_rows import distinct_rows
from wayfarer.plans import quality
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import USERS, Tables, load_tables, read_table

USER_FIELDS = [f.name for f in USERS.fields]


def _split(df: DataFrame, rules) -> tuple[DataFrame, DataFrame]:
    marked = df.withColumn("_rules", broken_rules(rules))
    clean = distinct_rows(marked.where(F.size("_rules") == 0).drop("_rules"), source=df)
    bad = marked.where(F.size("_rules") > 0).select(*df.columns, F.explode("_rules").alias("rule"))
    return clean, bad


def clean_hotels(hotels: DataFrame) -> DataFrame:
    """Distinct hotel rows breaking no booking rule; orphans and re-priced repeats stay."""
    return _split(hotels, hotel_rules())[0]


def clean_flights(flights: DataFrame) -> DataFrame:
    """Distinct flight rows breaking no booking rule; orphans and re-priced repeats stay."""
    return _split(flights, flight_rules())[0]


def clean_users(users: DataFrame) -> DataFrame:
    """One row per user_id; unusable home coordinates blanked; conflicting rows fail.

    The versions of each user_id are counted with a grouped aggregation, and
    a user_id with two different rows raises an error instead of a row being
    picked silently.
    """
    lat, lon = F.col("home_airport_lat"), F.col("home_airport_lon")
    bad = (lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    rows = distinct_rows(users)
    fixed = rows.select(
        *[F.when(bad, F.lit(None).cast(USERS[c].dataType)).otherwise(F.col(c)).alias(c)
          if c in ("home_airport_lat", "home_airport_lon") else F.col(c) for c in USER_FIELDS])
    versions = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_versions"))
    checked = fixed.join(versions, "user_id")
    guard = F.when(F.col("_versions") > 1, F.raise_error(
        F.concat(F.lit("user_id "), F.col("user_id").cast("string"),
                 F.lit(" has several different rows"))))
    return checked.select(*[F.coalesce(guard.cast(USERS[c].dataType), F.col(c)).alias(c)
                            if c == "user_id" else F.col(c) for c in USER_FIELDS])


def run_ingest(spark: SparkSession, raw_folder: str, out_folder: str) -> dict[str, str]:
    """Ingest all four raw tables from ``raw_folder`` into ``out_folder``.

    Writes ``sessions``, ``sessions_quarantine``, ``hotels``,
    ``hotels_quarantine``, ``flights``, ``flights_quarantine`` and ``users``,
    each replacing an earlier run.
    """
    tables = load_tables(spark, raw_folder)
    out = out_folder.rstrip("/")
    written = {}
    marked = quality.with_session_rules(tables)
    written["sessions"] = write_table(
        distinct_rows(marked.where(F.size("_rules") == 0).drop("_rules"), source=tables.sessions),
        f"{out}/sessions")
    written["sessions_quarantine"] = write_table(
        marked.where(F.size("_rules") > 0).select("session_id", "user_id", "session_start",
                                                  F.explode("_rules").alias("rule")),
        f"{out}/sessions_quarantine")
    for name, rules in (("hotels", hotel_rules()), ("flights", flight_rules())):
        clean, bad = _split(read_table(spark, raw_folder, name), rules)
        written[name] = write_table(clean, f"{out}/{name}")
        written[f"{name}_quarantine"] = write_table(bad, f"{out}/{name}_quarantine")
    written["users"] = write_table(clean_users(tables.users), f"{out}/users")
    return written


def ingest_sessions(tables: Tables) -> DataFrame:
    """Clean sessions: distinct rows that break no input rule."""
    return quality.clean_sessions(tables)
