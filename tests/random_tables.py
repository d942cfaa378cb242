"""Random service tables, generated from small value pools so ties and key collisions are common.

All text is synthetic, and some of the CSV and JSON is deliberately malformed.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from tests import awkward_tables

NUMBERS = [
    "-1",
    "1",
    "1.0",
    "01",
    "-0",
    "+3",
    "-0.000001",
    "999999999999",
    "1234567890123",
    "1.",
]
TYPED = [
    "true",
    "FALSE",
    "2024-02-29",
    "2023-02-29",
    "2024-01-01 00:00:00",
    "NULL",
    "NaN",
]
TEXTS = ["", "a", "A", " a", "x-12", "a;b"]
SPECIAL_CHARACTERS = ["é", "e\u0301", "😀", "\x00", "\t", "\u0085", "\ufeff"]
VALUES = [*NUMBERS, *TYPED, *TEXTS, *SPECIAL_CHARACTERS, '"q"', '"a,b"', '""', '"a""b"']
NAMES = ["a", "b", "c", "", "total_records", '"a"', "A", "é\x1f"]
HANDLES = ["-1", "h-1", "", "H1", *(f"h{n}" for n in range(20))]
DEVICES = ["", " d1", *(f"d{n}" for n in range(60))]
TASK_IDS = ["", "é", *(f"t{n}" for n in range(250))]
JOB_TYPES = ["profile", "profile", "wordcount", "device_report", "extraction", "other"]


class RandomTables(random.Random):
    def rows(self) -> dict[str, list[tuple]]:
        return awkward_tables.rows() | self.files() | self.feed() | self.tasks()

    def files(self) -> dict[str, list[tuple]]:
        uploaded_ids = self.sample(range(130), 115)
        return {
            "csv_lines": self.lines(range(60), self.csv_line),
            "device_lines": self.lines(range(50, 90), self.device_line),
            "txt_lines": self.lines(
                range(85, 120), lambda *_: self.joined(" ", VALUES)
            ),
            "export_files": [(file_id, self.export()) for file_id in range(120)],
            "uploads": [
                (f, f"name{self.randrange(25)}", None, self.time())
                for f in uploaded_ids
            ],
        }

    def feed(self) -> dict[str, list[tuple]]:
        columns = [
            HANDLES,
            DEVICES,
            ["tv", "TV", ""],
            ["os", "", '"\\', "\x1f"],
            ["US", "", "NA"],
        ]
        records = [
            (
                record_id,
                *map(self.maybe, columns),
                self.maybe([self.time()]),
                self.time(),
            )
            for record_id in range(-20, 180)
        ]
        return {"device_records": self.with_copies(records)}

    def tasks(self) -> dict[str, list[tuple]]:
        requests = [
            (task_id, self.choice(JOB_TYPES), self.maybe(range(135)), self.time())
            for task_id in self.sample(TASK_IDS, 220)
        ]
        fields = [[0, 1, 1, 100, 100, 50], [100], ["Failed", "ok", ""]]
        updates = [
            (
                task_id,
                seq,
                self.time(),
                *map(self.maybe, [*fields, [self.time()], [self.result()]]),
            )
            for task_id in TASK_IDS
            for seq in self.sample(range(-2, 7), self.randrange(5))
        ]
        states = [
            (
                task_id,
                self.choice(["SUCCESS", "FAILURE", "REVOKED"]),
                self.maybe(["", "error"]),
            )
            for task_id in self.sample(TASK_IDS, 200)
        ]
        polls = [
            (poll_id, self.choice(TASK_IDS[:40]), self.time()) for poll_id in range(300)
        ]
        return {
            "task_requests": self.with_copies(requests),
            "status_updates": self.with_copies(updates),
            "task_states": states,
            "status_polls": self.with_copies(polls),
        }

    def lines(
        self, file_ids: range, make_line: Callable[[int, int], str]
    ) -> list[tuple]:
        lengths = {file_id: self.choice([1, 2, 3, 6, 14, 30]) for file_id in file_ids}
        rows = [
            (f, 2 * n, make_line(f, n))
            for f, length in lengths.items()
            for n in range(length)
        ]
        return self.sample(rows, len(rows))

    def csv_line(self, file_id: int, index: int) -> str:
        if file_id % 3 == 0 and self.random() < 0.2:
            return self.choice(["", '"x', 'a"b,c', "a,b,c,d,e,f"])
        file_rng = random.Random(file_id)
        columns = [
            file_rng.sample(VALUES, file_rng.choice([1, 2, 9]))
            for _ in range(file_id % 4 + 1)
        ]
        return ",".join(self.choice(values if index else NAMES) for values in columns)

    def device_line(self, file_id: int, index: int) -> str:
        columns = [HANDLES[:6], DEVICES[:9], ["tv", ""], ["os"], ["US"], ["extra"]]
        n_fields = self.randrange(7) if file_id % 3 == 0 and self.random() < 0.3 else 5
        return ",".join(map(self.choice, columns[:n_fields]))

    def export(self) -> str:
        header = self.joined(
            ",", ["device_id", "visits", "added_on", "note", '"note"', "x"]
        )
        values = [*VALUES, '"two\nlines"', '"\r"', '"']
        records = [
            header,
            *(self.joined(",", values) for _ in range(self.randrange(6))),
        ]
        return "".join(
            record + self.choice(["\n", "\r", "\r\n", "\n\r", ""]) for record in records
        )

    def result(self) -> str:
        names = [json.dumps(name, ensure_ascii=self.random() < 0.5) for name in NAMES]
        members = [f"{name}: {n}" for name in names for n in (1, 2, -5)] + [
            '"a":1.0',
            '"a":null',
        ]
        text = "{" + self.joined(",", members) + "}"
        return self.choice([text] * 6 + ["", text[:-1]])

    def time(self) -> datetime:
        days = timedelta(days=self.choice([0, 0, 0, 1, self.randrange(-1, 10)]))
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1, 999]))
        return awkward_tables.timestamp_at(30 * self.randrange(8)) + days + jitter

    def joined(self, separator: str, values: list[str]) -> str:
        return separator.join(self.choices(values, k=self.randrange(6)))

    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 4)
