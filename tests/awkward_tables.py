"""Small synthetic input tables with many ties, nulls, duplicates, boundary values and hot keys.

All text, including the malformed payloads and cells, is synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_utc_datetime, to_epoch_seconds

START_DATE = "2026-01-26"
TAGS = ["c++", "c#", ".net", "Sql", "sql", "é", "a-b", "z🙂"]
TITLES = [
    "NA",
    "None",
    ' say "hi", ok ',
    "a\nb",
    "cr\r\nlf",
    "back\\",
    "Привет мир",
    "café 🙂",
    "a a",
    '""',
    "#1",
]
MALFORMED_TAGS = ["['a', 'b", "[1]", "a", "['a'] x", "['a',]", "[", ""]
MALFORMED_CELLS = [
    "3k",
    "2.5",
    "-4",
    "NA",
    "",
    " 7",
    "1e3",
    "9223372036854775808",
    "7\n",
    "42.00",
]
BAD_RESPONSES = [
    (None, None),
    (429, '{"items": [{"question_id": 1}]}'),
    (200, None),
    (200, "<html>"),
    (200, '{"items": [{"question_id": 1'),
    (200, '{"items": [{"question_id": 1}]} trailing'),
    (200, '{"detail": {"items": [{}]}, "Items": [{}]}'),
    (200, "[1]"),
    (200, '{"items": null}'),
    (200, '{"items": "[1]"}'),
    (200, '{"items": []}'),
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, folder: str) -> None:
        for table_name in (
            "collect_runs",
            "api_responses",
            "snapshot_files",
            "snapshot_manifest",
            "snapshot_rows",
            "questions",
            "answer_posts",
            "user_profiles",
        ):
            rows = getattr(self, table_name)()
            self.random.shuffle(rows)
            pq.write_table(
                create_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
            )

    def maybe(self, value, null_probability=0.12):
        return None if self.random.random() < null_probability else value

    def skewed(self, n: int) -> int:
        """Return a random integer in [0, n), skewed so that more than a third of the values are 0."""
        return 0 if self.random.random() < 0.35 else self.random.randrange(n)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def moment(self):
        """Return a random timestamp from a coarse grid, so that ties and exact one-minute gaps are common."""
        choice = self.random.choice
        offset = timedelta(
            days=choice([0, 1, 9, 40, 75]),
            seconds=choice([-30, 0, 30, 60]),
            microseconds=choice([0, 0, 1]),
        )
        return parse_utc_datetime(START_DATE) + offset

    def date(self, question_id: int | None = None) -> int:
        """Return epoch seconds, often exactly 30 minutes, a day or a week apart; deterministic per question ID."""
        choice = (
            self.random if question_id is None else random.Random(question_id)
        ).choice
        day = choice([0, 1, 2, 5, 7, 8, 33, 34, 34, 34, 35, 41, 100])
        return (
            to_epoch_seconds(START_DATE)
            + day * 86400
            + choice(
                [0, 1, 1800, 3600, 3601, 9 * 3600, 18 * 3600 - 1, 18 * 3600, 86399]
            )
        )

    def tag_list(self) -> list[str]:
        return [TAGS[self.skewed(len(TAGS))] for _ in range(self.random.randrange(5))]

    def question(self, question_id: int | None) -> dict:
        choice, tags = self.random.choice, self.tag_list()
        values = {
            "title": TITLES[self.skewed(len(TITLES))],
            "body": choice(["<p>plain</p>", "<code>x</code>\n", "", '\\"']),
            "tags": choice(
                [repr(tags), json.dumps(tags, ensure_ascii=False)] * 4
                + [choice(MALFORMED_TAGS)]
            ),
            "creation_date": self.date(question_id),
            "score": choice([-1, 0, 0, 5]),
            "answer_count": choice([0, 0, 1, 3]),
            "view_count": choice([0, 1, 7, 8, 2**33]),
            "favorite_count": choice([0, 2]),
            "last_activity_date": self.date(),
            "owner_id": self.skewed(40),
        }
        return {"question_id": question_id} | {
            name: self.maybe(value) for name, value in values.items()
        }

    def questions(self) -> list[dict]:
        return [self.question(question_id) for question_id in range(300)]

    def answer_posts(self) -> list[dict]:
        def generate_answer(answer_id: int, question_id: int) -> dict:
            delay = self.random.choice(
                [-1, 0, 0, 1800, 3600, 86400, 86401, 7 * 86400, 9 * 86400]
            )
            return {
                "answer_id": answer_id,
                "question_id": question_id,
                "owner_id": self.maybe(self.skewed(60)),
                "creation_date": self.maybe(self.date(question_id) + delay),
                "score": self.maybe(self.random.randrange(-2, 5)),
                "is_accepted": self.maybe(self.random.random() < 0.3),
                "landed_at": self.moment(),
            }

        return self.with_repeats(
            [generate_answer(answer_id, self.skewed(330)) for answer_id in range(500)]
        )

    def user_profiles(self) -> list[tuple]:
        time_zones = [
            "Europe/Berlin",
            " asia/KATHMANDU ",
            "Australia/Adelaide",
            "UTC",
            "Atlantis/Town",
            "",
            None,
        ]
        return [
            (user_id, time_zones[user_id % len(time_zones)]) for user_id in range(50)
        ]

    def snapshot_manifest(self) -> list[dict]:
        return [
            {
                "snapshot_id": snapshot_id,
                "root_rank": self.random.randrange(2),
                "file_name": self.random.choice(
                    ["raw_a.csv", "raw_B.csv", "raw_é.csv"]
                ),
                "saved_at": self.maybe(self.moment(), 0.2),
                "landed_at": self.moment(),
            }
            for snapshot_id in [*range(27), 90, 91]
        ]

    def snapshot_rows(self) -> list[dict]:
        ids_by_date = sorted(range(200, 400), key=self.date)
        rows, hot_key_question = [], self.question(7)
        for snapshot_id in range(30):
            start = self.random.randrange(190)
            fetched_at = self.moment()
            for row_pos in range(1, 120 if snapshot_id == 0 else 12):
                if self.random.random() < 0.35:
                    record = hot_key_question | {
                        "creation_date": None,
                        "score": self.skewed(2),
                    }
                else:
                    record = self.question(
                        self.random.choice(ids_by_date[start : start + 12])
                    )
                    record["question_id"] = self.maybe(record["question_id"], 0.05)
                row_fetched_at = self.maybe(fetched_at, 0.05) or self.moment()
                rows.append(
                    record
                    | {
                        "snapshot_id": snapshot_id,
                        "row_pos": row_pos * 2,
                        "fetched_at": row_fetched_at,
                    }
                )
        return self.with_repeats(rows)

    def run_id(self, run_number: int) -> str:
        return {1: "_odd/run ~1", 2: ".é+%41*"}.get(run_number, f"run-{run_number}")

    def collect_runs(self) -> list[dict]:
        return [
            {
                "run_id": self.run_id(run_number),
                "max_rows": (
                    self.random.choice([None, None, 0, -3, 3, 5])
                    if run_number > 2
                    else None
                ),
                "page_size": self.random.choice([2, 100]),
                "finished_at": self.moment(),
            }
            for run_number in range(42)
        ]

    def item(self) -> dict:
        item = self.question(self.maybe(self.skewed(80))) | {
            "tags": self.maybe(self.tag_list())
        }
        item["heat"] = self.random.choice([1, 1.0, 1e30, 10**30])
        item["owner"] = {"id": self.maybe(1), "at": {"x1": 'a":1'}}
        return {
            name: value for name, value in item.items() if self.random.random() < 0.85
        }

    def api_responses(self) -> list[dict]:
        rows = []
        for run_number in [*range(40), 99]:
            for page in range(1, 70 if run_number == 0 else 5):
                items = [self.item() for _ in range(self.random.randrange(1, 4))]
                status = 200
                payload = json.dumps({"items": items}, ensure_ascii=bool(page % 2))
                if run_number > 2 and self.random.random() < 0.25:
                    status, payload = self.random.choice(BAD_RESPONSES)
                if run_number <= 2 or self.random.random() < 0.9:
                    site = "meta" if run_number % 7 == 6 else "main"
                    rows.append(
                        (
                            self.run_id(run_number),
                            site,
                            page,
                            status,
                            payload,
                            self.moment(),
                        )
                    )
        return self.with_repeats(rows)

    def csv_text(self, n_records: int) -> str:
        header = self.random.sample(
            [*self.question(None), "flag", "heat", "remark"],
            self.random.randrange(6, 14),
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.random.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(n_records):
            record = self.question(self.maybe(self.skewed(80)))
            choice = self.random.choice
            record[choice(["question_id", "score", "view_count"])] = choice(
                [*MALFORMED_CELLS, 42.0, 42]
            )
            record |= {
                "flag": choice(["True", "FALSE", "nan"]),
                "heat": choice([1, ".5", "1e-3"]),
            }
            cells = [record.get(name) for name in header]
            writer.writerow(
                self.random.choice([cells] * 12 + [cells[:-2], [*cells, ""], []])
            )
        return buffer.getvalue()

    def snapshot_files(self) -> list[tuple]:
        file_names = [
            "raw_10_20260102_0900.csv",
            "raw_9_20260102_0900.csv",
            "pc_raw_10_20260101_0900.csv",
            "raw_10_20260101_0900 (2).csv",
            "raw_[a]+%41 é{b,c}.csv",
            "_raw_10_20251231_0900.csv",
            "Raw_10_20250101_0900.csv",
            "raw_10_20250101_0900.csv.tmp",
        ]
        folders = ("", "data/", "old/", "data/x=1/")
        contents_by_path = {
            f"{folder}{name}": self.csv_text(10)
            for folder in folders
            for name in file_names
        }
        contents_by_path |= {
            "raw_0_20260103_0900.csv": "",
            "data/raw_blank.csv": "\r\n\n",
            "raw_head.csv": self.csv_text(0),
        }
        contents_by_path["data/raw_200_20260104_0900.csv"] = self.csv_text(200)
        files = [(path, self.moment(), text) for path, text in contents_by_path.items()]
        edge_case_names = [
            ".raw_1_20260230_0900.csv",
            "data/raw_1_2026-01-01T09:00.csv",
            "log 09:00.txt",
        ]
        return files + [
            (name, parse_utc_datetime(START_DATE), f"question_id\n{900 + n}\n")
            for n, name in enumerate(edge_case_names)
        ]
