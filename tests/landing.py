"""Build small landed tables for tests: each table is a folder of Parquet files."""

from __future__ import annotations

import datetime as dt
import uuid

PERSON_SCHEMA = (
    "batch_id bigint, landed_at timestamp, name string, height string, mass string, hair_color string, "
    "skin_color string, eye_color string, birth_year string, gender string, homeworld string, "
    "films array<string>, species array<string>, vehicles array<string>, starships array<string>, "
    "created string, edited string, url string"
)
PLANET_SCHEMA = (
    "url string, name string, rotation_period string, orbital_period string, diameter string, climate string, "
    "gravity string, terrain string, surface_water string, population string, residents array<string>, "
    "films array<string>, created string, edited string"
)
LOG_SCHEMA = "submission_id bigint, file_name string, submitter string, submitted_at timestamp, header array<string>"
ROWS_SCHEMA = "submission_id bigint, row_index bigint, name string, lead_actor string, rating string, extra string"
PAGES_SCHEMA = (
    "fetch_id bigint, run_id bigint, endpoint string, page int, request_url string, status int, "
    "fetched_at timestamp, body string"
)


def land(spark, folder: str, name: str, rows, schema: str) -> None:
    """Append one Parquet file of ``rows`` to the landed table ``name``."""
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.mode("append").parquet(f"{folder}/{name}.parquet")


def person(batch, url, edited_day, name="N", height="170", mass="70", homeworld="p/1/", landed_day=None):
    landed = dt.datetime(2025, 3, landed_day or batch, 12, 0, 0)
    return (batch, landed, name, height, mass, "h", "s", "e", "19BBY", "g", homeworld, [], [], [], [],
            "2025-01-01T00:00:00.000000Z", f"2025-02-{edited_day:02d}T00:00:00.000000Z", url)


def planet(url, name, rotation="24", edited_day=1):
    return (url, name, rotation, "1", "1", "c", "g", "t", "1", "1", [], [], "2025-01-01T00:00:00.000000Z",
            f"2025-01-{edited_day:02d}T00:00:00.000000Z")


def tag() -> str:
    return uuid.uuid4().hex[:8]
