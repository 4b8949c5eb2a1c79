"""Input table schemas, and the column names and constants shared by all jobs."""

# The raw fields of an inspection record. ``camis`` identifies a restaurant; ``dba`` is its trading
# name, which the branches of a chain share.
RECORD_FIELDS = (
    "camis",
    "dba",
    "boro",
    "zipcode",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "critical_flag",
    "score",
    "grade",
)

# Chronological sort order for records. ``row_id`` breaks ties within a date.
TIME_ORDER = ("inspection_date", "row_id")
RESTAURANT_ORDER = ("camis", *TIME_ORDER)

# Values of ``critical_flag``.
CRITICAL = "Critical"
NOT_CRITICAL = "Not Critical"
NOT_APPLICABLE = "Not Applicable"

_RECORD_COLUMNS = ", ".join(f"{field} string" for field in RECORD_FIELDS)

TABLE_SCHEMAS = {
    "inspections": f"row_id bigint, {_RECORD_COLUMNS}",
    "inspection_updates": (
        f"update_id bigint, row_id bigint, changed_at timestamp, withdrawn boolean, {_RECORD_COLUMNS}"
    ),
    "feed_pages": (
        "response_id bigint, pull_id bigint, page_offset bigint, page_limit int, "
        "fetched_at timestamp, status_code int, body string"
    ),
    "name_requests": "request_id bigint, dba string, requested_at timestamp",
    "borough_shapes": "boro_name string, geometry binary",
}
