"""Factories for synthetic API responses and collection runs used in tests."""

import json

from tests.support import parse_utc_datetime

NOON = parse_utc_datetime("2026-01-02 12:00:30")


def run(run_id, max_rows=None, finished_at=NOON):
    return run_id, max_rows, 100, finished_at


def make_response(run_id, page, content, site="main", fetched_at=NOON):
    """Build a response row. ``content`` is an item list, a number of items to generate, or a (status, payload) tuple."""
    if isinstance(content, int):
        content = [
            {"question_id": page * 1000 + n, "creation_date": n} for n in range(content)
        ]
    status, payload = (
        content if isinstance(content, tuple) else (200, json.dumps({"items": content}))
    )
    return run_id, site, page, status, payload, fetched_at


def make_responses(run_id, *contents):
    """Build a run's response rows, numbering pages from 1. Pass None to skip a page."""
    return [
        make_response(run_id, page, content)
        for page, content in enumerate(contents, 1)
        if content is not None
    ]
