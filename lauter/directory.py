"""Columns, categories and table schemas for brewery directory records."""

from __future__ import annotations

# Source fields stored in the raw table, in column order.
TEXT_COLUMNS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Accepted brewery types. The first ten each have a column in the state summary.
ACCEPTED_TYPES = (
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "closed",
    "taproom",
    "cidery",
    "beergarden",
    "location",
)
COUNTED_TYPES = ACCEPTED_TYPES[:10]

# Country filter for the cleaned layer, trimmed and lowercased.
HOME_COUNTRY = "united states"

# Number of records requested per API call.
PAGE_SIZE = 200

RAW_COLUMNS = (*TEXT_COLUMNS, "ingestion_timestamp")
RAW_SCHEMA = (
    "".join(f"{name} string, " for name in TEXT_COLUMNS)
    + "ingestion_timestamp timestamp"
)

PAGE_SCHEMA = (
    "feed_id bigint, run_date date, attempt int, page int, fetched_at timestamp, "
    "http_status int, body string"
)

FILE_SCHEMA = "file_path string, run_date date, feed_id bigint, written_at timestamp, content string"
