"""The data dictionary for questions and the declared schemas of the input tables."""

QUESTION_TYPES = {
    "question_id": "bigint",
    "title": "string",
    "body": "string",
    "tags": "string",
    "creation_date": "bigint",
    "score": "bigint",
    "answer_count": "bigint",
    "view_count": "bigint",
    "favorite_count": "bigint",
}
QUESTION_COLUMNS = tuple(QUESTION_TYPES)
INTEGER_COLUMNS = tuple(
    name for name, dtype in QUESTION_TYPES.items() if dtype == "bigint"
)
COUNTER_COLUMNS = ("answer_count", "view_count", "favorite_count")
REQUIRED_COLUMNS = ("question_id", "creation_date")
QUESTION_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in QUESTION_TYPES.items())

TABLE_SCHEMAS = {
    "collect_runs": "run_id string, max_rows bigint, page_size int, finished_at timestamp",
    "api_responses": "run_id string, site string, page bigint, status_code int, payload string, fetched_at timestamp",
    "snapshot_files": "file_path string, landed_at timestamp, file_text string",
    "snapshot_manifest": "snapshot_id bigint, root_rank int, file_name string, saved_at timestamp, landed_at timestamp",
    "snapshot_rows": (
        "snapshot_id bigint, row_pos bigint, fetched_at timestamp, "
        f"{QUESTION_SCHEMA}, last_activity_date bigint, owner_id bigint"
    ),
    "questions": f"{QUESTION_SCHEMA}, last_activity_date bigint, owner_id bigint",
    "answer_posts": (
        "answer_id bigint, question_id bigint, owner_id bigint, creation_date bigint, score bigint, "
        "is_accepted boolean, landed_at timestamp"
    ),
    "user_profiles": "user_id bigint, time_zone string",
}

# Default collector settings.
MAIN_SITE = "main"
PAGE_SIZE = 100
MAX_ROWS = 20000
SNAPSHOT_PREFIX = "raw"
SNAPSHOT_PATTERN = "*raw_*.csv"
