"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and dates.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import (
    code,
    delivery,
    make_employee,
    page,
    project,
    task,
    write_tables,
)

SKILLS = ["sql", "etl", "año", "a b", "SQL"]
PEOPLE = [
    "Ana Pérez",
    "Bo O'Neil",
    "Cy Ñu",
    *(f"Person {number}" for number in range(17)),
]
PROJECTS = ["ALPHA", "BETA", "A.C", "NOBODY", "IDLE"]
STATUSES = [
    "To Do",
    "to do",
    "Open",
    "In Progress",
    "Resolved",
    "Closed",
    "Waiting",
    "",
    None,
]
NAME_VARIANTS = [
    *PEOPLE[:4],
    "Pérez, Ana",
    " Pérez\t, Ana , Jr",
    " Ana Pérez",
    "Ana Pérez",
    "New, Comer",
    ",",
    "",
    None,
]
RAW_DATES = [
    "2025-06-20T23:30:15.987+0200",
    "2025-03-09T00:30:00Z",
    "2025-05-01T00:00:00.900-0500",
    "2025-06-02",
    "2025-02-30T10:00:00.000+0100",
    "2025-06-02 10:00:00",
    "junk",
    "",
    None,
]
DATES = [
    datetime(2022, 7, 1, 12),
    datetime(2024, 10, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 0, 30),
    datetime(2025, 5, 1),
    datetime(9999, 12, 31),
    datetime(9999, 12, 31, 23, 59, 59),
    None,
]
RECENT_DATES = [
    datetime(2025, 5, 1, 0, 0, 1),
    datetime(2025, 6, 1),
    datetime(2025, 7, 9, 8),
]
WORDS = [
    "Query",
    "query",
    "load",
    "año",
    "AÑO",
    "x",
    "de",
    "la",
    "数据",
    "id_7",
    '"q",',
    "🙂",
    "\\",
]
DESCRIPTIONS = [
    {"content": [{"text": "a"}, {"type": "hardBreak"}, {"text": "b"}]},
    {"z": {"text": "query"}, "a": {"text": "load "}, "text": " año "},
    {
        "text": 7,
        "content": [[], [{"text": "deep\nline"}], None, 1.5],
        "marks": {"text": None},
    },
    [{"text": "listed"}, {"text": {"text": "hidden"}}],
    "a bare string",
    '{"text": "a string that only looks like a tree"}',
    None,
]
MALFORMED_BODIES = [
    '{"issues": [{"key": "ALPHA-1"',
    '{"issues": []} and more',
    '{"issues": []}, {"issues": []}',
    "{'issues': []}",
    '[{"issues": []}]',
    '{"issues": {"key": "ALPHA-1"}}',
    '{"issues": null}',
    "<html></html>",
    "",
    None,
]


class _EdgeCaseGenerator(Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def hot(self, values):
        """Sample a value with skew, returning the first more than a third of the time."""
        return values[0] if self.random() < 0.35 else self.choice(values)

    def entries(self, key_field, keys, value_field, values, max_entries):
        def make_entry():
            return {
                key_field: self.maybe(self.hot(keys), 0.95),
                value_field: self.maybe(self.choice(values)),
            }

        return self.maybe(
            [
                self.maybe(make_entry(), 0.95)
                for _ in range(self.randint(0, max_entries))
            ]
        )

    def text(self):
        words = (
            self.choice(WORDS) + self.choice([" ", " ", "\r\n", "\t"]) for _ in range(9)
        )
        return "".join(list(words)[: self.randint(0, 9)])

    def task(self, number):
        project_name = self.hot(PROJECTS[:4] + ["LOST"])
        employee_codes = [code(person) for person in [*PEOPLE[:-2], "Not Exported"]]
        assignee = (
            None
            if project_name == "NOBODY"
            else self.maybe(self.hot(employee_codes), 0.75)
        )
        return task(
            self.maybe(f"{code(project_name)}-{number}", 0.95) or f"clear{number}",
            self.entries(
                "skill", [*SKILLS, ""], "hours", [0.0, 0.3333, 2.0, 5.5, 40.0], 3
            ),
            self.entries(
                "employee_code", employee_codes, "score", [0.1, 0.55, 0.9, 1.0, 1.25], 3
            ),
            changed_at=self.choice(
                DATES + RECENT_DATES if assignee in employee_codes[:6] else DATES
            ),
            spent_seconds=self.choice([0, 1800, 3600, 3700, 432_000, None]),
            estimated_hours=self.choice([0.0, 1.0, 1.02, 35.5, 170.0, -2.0, None]),
            project_code=self.maybe(code(project_name)),
            assignee_code=assignee,
            status=self.choice(STATUSES),
            issue_type=self.choice(["Task", "Sub-task", "sub-task", None]),
            text=self.maybe(self.text()),
            modified_at=self.choice(DATES[:3] + [None]),
        )

    def issue(self):
        project_name = self.hot(PROJECTS[:3] + ["NEW"])
        fields = {
            "statuscategorychangedate": self.choice(RAW_DATES),
            "timespent": self.choice([0, 3600, 9000, None]),
            "project": self.maybe(
                {"key": self.choice([project_name] * 8 + ["", "A", None])}
            ),
            "assignee": self.maybe({"displayName": self.choice(NAME_VARIANTS)}),
            "status": self.maybe({"name": self.choice(STATUSES)}),
            "issuetype": self.maybe({"name": "Bug"}),
            "summary": self.maybe(self.text()),
            "description": self.choice(DESCRIPTIONS),
        }
        key = self.choice([f"{project_name}-{self.hot(range(40))}"] * 12 + ["", None])
        return {"key": key, "fields": self.maybe(fields, 0.95)}

    def moment(self):
        return datetime(2025, 3, 8, 22) + timedelta(
            milliseconds=self.randrange(4 * 3_600_000)
        )

    def page(self, number):
        issues = [self.maybe(self.issue(), 0.97) for _ in range(self.randint(0, 12))]
        body = json.dumps({"total": 9, "issues": issues}, indent=self.choice([None, 1]))
        return page(
            number * 10,
            project_name=self.hot(["ALPHA", "BETA", "alpha", "A.C"]),
            start_at=self.randrange(0, 600, 100),
            fetched_at=self.moment(),
            http_status=200 if number < 20 else self.choice([200, 429, 503, None]),
            body=MALFORMED_BODIES[number] if number < len(MALFORMED_BODIES) else body,
        )

    def label(self, task_keys):
        skills = self.choices([*SKILLS, "", " etl", 'x,"y"\nz'], k=self.randint(0, 3))
        return {"task_key": self.hot(task_keys), "skills": self.maybe("|".join(skills))}

    def with_repeats(self, records):
        records = records + self.choices(records, k=len(records) // 5)
        self.shuffle(records)
        return records


def write_edge_case_tables(output_dir, seed=7):
    """Write the edge-case tables and return their directory. Only key constraints are guaranteed."""
    generator = _EdgeCaseGenerator(seed)
    tasks = [generator.task(number) for number in range(300)]
    levels = [1.0, 2.0, 5.4, 5.5, 10.0]
    feed = [
        delivery(number * 3, generator.issue(), generator.moment())
        for number in range(150)
    ]
    for row in feed[::25]:
        row["issue_fields"] = {"description": '{"text": "cut off'}
    label_keys = [row["task_key"] for row in tasks[:80]] + [
        "",
        None,
        " padded ",
        "ALPHA-1",
    ]
    return write_tables(
        output_dir,
        tasks=tasks,
        employees=[
            make_employee(
                name,
                generator.entries("skill", [*SKILLS, ""], "level", levels, 7),
                generator.choice([True, True, True, True, False, None]),
            )
            for name in PEOPLE
        ],
        projects=[
            project(
                name,
                generator.entries(
                    "skill", [*SKILLS, "rare"], "required_level", levels, 4
                ),
            )
            for name in PROJECTS
        ],
        issue_pages=generator.with_repeats(
            [generator.page(number) for number in range(36)]
        )
        + [page(999, project_name="DOWN", http_status=403)],
        issue_feed=generator.with_repeats(feed),
        tracked_projects=[
            (name,) for name in ("ALPHA", "ALPHA", " BETA", "A.C", "IDLE", "DOWN")
        ],
        task_labels=generator.with_repeats(
            [generator.label(label_keys) for _ in range(120)]
        ),
    )
