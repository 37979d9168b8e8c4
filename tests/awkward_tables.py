"""Small synthetic source tables with a high rate of edge cases.

One client, staff member and account hold a third of the rows. IDs are sparse and too large for a
double to represent exactly. Dates and timestamps have ties, and request bodies and upload lines
are deliberately malformed.
"""

import csv
import io
import json
import random
from datetime import timedelta

from caselake.schema import (
    GENDERS,
    HOUSING_STATUSES,
    SERVICE_TYPES,
    STAFF_ROLES,
    UPLOAD_LAYOUTS,
)
from tests.support import START_TIME, day

LARGE_ID = 2**60
CLIENT_IDS = [*range(1, 56), *range(LARGE_ID, LARGE_ID + 5)]
STAFF_IDS = [*range(1, 12), LARGE_ID + 1]
EVENT_IDS = [*range(1, 120), LARGE_ID + 3]
FIRST_NAMES = [
    "Élara",
    "ELARA",
    "E\u0301lara",
    "Elira",
    "Eliras",
    "Jo",
    "",
    "민수",
    "민서",
    "a_b",
]
LAST_NAMES = [
    "Ødeg",
    "Okafor",
    "okafór",
    "Okafr",
    ' O"Neil, Jr.',
    "Ли",
    "x" * 40,
    "x" * 38 + "y",
]
EXTERNAL_KEYS = [
    None,
    "",
    "N/A",
    "n/a",
    "K-1",
    " k-1\u3000",
    "K-2",
    "50%",
    *(f"R-{n}" for n in range(30)),
]
EMAILS = [
    f"{name}@example.org" for name in ("ann", "ANN", "bo", "cy", "di", "éa", "ÉA", "fu")
]
BIRTH_DATES = [
    None,
    day("1900-01-01"),
    day("1980-02-29"),
    day("1980-02-29"),
    day("1999-12-31"),
]
BAD_DATES = ["2025-02-30", "2025-1-1", "20250101", "2025-01-01T00:00", "soon"]
BAD_NUMBERS = [0, -1, "1.5", 2.5, "n/a", "", None, "+1", "\u0661", 10**30, 999]
BAD_BODIES = [
    None,
    "",
    "[]",
    "null",
    '{"first_name": "A',
    '{"q": "el"} x',
    "{'q': 'el'}",
    "{}",
]
SEARCH_TERMS = [
    "el",
    " ÉL ",
    "el_r",
    "o%r",
    "%%",
    "__",
    "0\\%",
    "a\\_",
    "\\el",
    "민",
    "수",
    "k-",
    "x" * 39,
]


def generate_edge_case_rows(seed=1):
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        return {
            "client_records": [self.client(client_id) for client_id in CLIENT_IDS],
            "staff_records": [self.worker(staff_id) for staff_id in STAFF_IDS],
            "service_events": [self.event(service_id) for service_id in EVENT_IDS],
            "client_services": [self.link(n) for n in range(1, 400)],
            "outcomes": [self.outcome(n) for n in self.sample(range(1, 9000), 300)],
            "contacts": self.contacts(),
            "programs": self.programs(),
            "service_catalog": list(
                enumerate(
                    ["Meal", " meal\t", "Résumé", "RESUME", "", " ", None, "Unknown"], 1
                )
            ),
            "app_users": [
                (n, email, "Some One", self.flag(), self.choice([None, self.instant()]))
                for n, email in enumerate(EMAILS[:4], 1)
            ],
            "app_user_roles": [
                *[
                    (1, "Staff"),
                    (1, "Staff"),
                    (2, "Admin"),
                    (2, "admin"),
                    (2, "Executive"),
                ],
                *[
                    (3, "ProgramDirector"),
                    (6, "Executive"),
                    (7, "Admin"),
                    (77, "Staff"),
                ],
            ],
            "app_requests": self.requests(),
            "upload_lines": self.uploads(),
        }

    def sometimes(self, default, *edge_cases, share=0.1):
        return self.choice(edge_cases or [None]) if self.random() < share else default

    def skewed(self, ids):
        return self.sometimes(
            ids[0] if self.random() < 1 / 3 else self.choice(ids), 999
        )

    def flag(self):
        return self.sometimes(True, False, False, None, share=0.25)

    def date(self):
        days = self.choice(
            [self.randrange(20), self.randrange(400), 91 * self.randrange(15)]
        )
        return day("2026-01-03") - timedelta(days=days)

    def instant(self):
        return START_TIME + timedelta(
            seconds=30 * self.randrange(60), microseconds=self.randrange(2)
        )

    def listed(self, allowed_values):
        value = self.choice(allowed_values)
        return self.sometimes(
            value, value.upper(), f" {value}", "", "Else", None, share=0.15
        )

    def client(self, client_id):
        return (
            *(
                client_id,
                self.choice(EXTERNAL_KEYS),
                self.choice(FIRST_NAMES),
                self.choice(LAST_NAMES),
            ),
            *(
                self.choice(BIRTH_DATES),
                self.sometimes(self.choice([18, 90]), 17, 91, None),
            ),
            *(self.listed(GENDERS), self.listed(HOUSING_STATUSES)),
            *(self.sometimes(self.date()), self.flag()),
        )

    def worker(self, staff_id):
        name = self.sometimes(self.choice(FIRST_NAMES))
        hire_date = self.sometimes(self.date())
        return staff_id, name, self.listed(STAFF_ROLES), hire_date, self.flag()

    def event(self, service_id):
        minutes = self.sometimes(
            self.choice([5, 45, 480]), 4, 481, -15, 2**31 - 1, None
        )
        return (
            service_id,
            self.listed(SERVICE_TYPES),
            self.sometimes(self.date()),
            minutes,
        )

    def link(self, link_id):
        parent_ids = (CLIENT_IDS[:25], EVENT_IDS, STAFF_IDS[:8])
        return link_id, *(
            self.sometimes(self.skewed(ids), share=0.04) for ids in parent_ids
        )

    def outcome(self, outcome_id):
        score = self.sometimes(self.randrange(101), -1, 101, None, 2**31 - 1, -(2**31))
        notes = self.choice(
            [None, "", ' "a",\r\nb ', "🙂" * 255, "x" * 256, "\\n\u2028\x00"]
        )
        client_id = self.sometimes(self.skewed(CLIENT_IDS[:45] + CLIENT_IDS[-2:]))
        return outcome_id, client_id, self.sometimes(self.date()), score, notes

    def contacts(self):
        rows = []
        for contact_id in self.sample(range(LARGE_ID, LARGE_ID + 9000), 700):
            staff_id = self.sometimes(self.skewed(STAFF_IDS))
            caseload = CLIENT_IDS[:8] if staff_id in STAFF_IDS[1:5] else CLIENT_IDS
            values = (
                *(self.skewed(caseload), self.skewed(range(1, 9))),
                *(staff_id, self.skewed(range(1, 9)), self.date()),
                self.sometimes(self.randrange(1, 90), -30, 0, 2**31 - 1),
            )
            entered_at = self.instant() + timedelta(days=self.choice([0, 0, 30]))
            if rows and self.random() < 0.25:
                values = rows[0][1:7]
            rows.append(
                (contact_id, *values, self.choice([None, "note/1"]), entered_at)
            )
        return rows

    def programs(self):
        names = [
            "Harrowmere Clinic",
            "Éb",
            "ea",
            None,
            "",
            ' "Van",\nlate ',
            "ea",
            "Unknown",
            "Z",
        ]
        return [(n, name, self.flag()) for n, name in enumerate(names, 1)]

    def padded(self, value):
        return (
            self.sometimes(value, f"\u00a0{value}\t", " ", None)
            if value is not None
            else None
        )

    def client_fields(self):
        values = (
            *(
                self.choice(EXTERNAL_KEYS + [f"NEW-{n}" for n in range(9)]),
                self.choice(FIRST_NAMES),
            ),
            *(
                self.choice(LAST_NAMES),
                self.sometimes("1980-02-29", *BAD_DATES, "0001-01-01"),
            ),
            *(self.listed(GENDERS), self.listed(HOUSING_STATUSES[:2])),
        )
        return dict(zip(UPLOAD_LAYOUTS["client"], map(self.padded, values)))

    def contact_fields(self):
        def add_noise(value):
            return self.sometimes(
                self.sometimes(value, f" 0{value}"), *BAD_NUMBERS, share=0.04
            )

        values = (
            *(
                add_noise(self.client_id()),
                add_noise(self.randrange(1, 9)),
                add_noise(self.randrange(1, 9)),
            ),
            *(
                self.sometimes(str(self.date()), *BAD_DATES),
                self.sometimes(30, 2**31, 0),
                "Phone",
            ),
            self.sometimes(
                add_noise(self.skewed(STAFF_IDS)), 0, "0", "", None, share=0.3
            ),
        )
        return dict(zip(UPLOAD_LAYOUTS["contact"], values))

    def outcome_fields(self):
        values = (
            self.sometimes(self.choice(CLIENT_IDS), *BAD_NUMBERS, share=0.03),
            self.sometimes(str(self.date()), *BAD_DATES, share=0.03),
            self.sometimes(self.choice([0, 100]), 101, -1, "", share=0.03),
            self.sometimes(
                self.choice(["", 'a "b", c', "🙂" * 255]), "x" * 256, share=0.03
            ),
        )
        return dict(zip(UPLOAD_LAYOUTS["outcome"], values))

    def client_id(self):
        """Return an existing client ID, or sometimes an unused one that a create or rekey may assign."""
        return self.sometimes(self.skewed(CLIENT_IDS), *self.free_ids(), share=0.3)

    def free_ids(self):
        return [*range(100, 140), *range(LARGE_ID + 5, LARGE_ID + 25), 999]

    def body(self, request_type):
        email = self.sometimes(self.choice(EMAILS), "", None, " ann@example.org")
        fields = {
            "create_client": self.client_fields(),
            "update_client": self.client_fields(),
            "add_contact": {
                **self.contact_fields(),
                "notes_ref": self.padded("note/2"),
            },
            "search_clients": {"q": self.choice(SEARCH_TERMS)},
            "register": {"email": email, "full_name": self.sometimes(" A B", "", None)},
            "bootstrap_admin": {"email": email, "full_name": "Root"},
            "login": {
                "email": email,
                "password_ok": self.choice([True, False, False, "true"]),
            },
        }.get(request_type)
        if fields is None:
            return None
        payload = {
            name: value for name, value in fields.items() if self.random() > 0.02
        }
        return self.sometimes(json.dumps({**payload, "extra": [1, {}]}), *BAD_BODIES)

    def requests(self):
        weights = {
            "create_client": 3,
            "update_client": 6,
            "add_contact": 6,
            "search_clients": 3,
            "register": 0.6,
            "bootstrap_admin": 0.3,
            "login": 6,
            "delete_client": 1,
            "rekey_client": 3,
            "org_monthly": 1,
            "program_monthly": 1,
        }
        rows = []
        for request_id in self.sample(range(1, 9000), 900):
            (request_type,) = self.choices(list(weights), list(weights.values()))
            user_id = self.sometimes(self.skewed([1, 2, 3, 4, 5, 6, 7, 77]))
            new_id = self.sometimes(
                self.choice(self.free_ids()), *CLIENT_IDS, None, share=0.3
            )
            client_ids = self.sometimes(self.client_id(), 0, None), new_id
            rows.append(
                (
                    request_id,
                    self.instant(),
                    user_id,
                    request_type,
                    *client_ids,
                    self.body(request_type),
                )
            )
        return rows + self.choices(rows, k=90)

    def upload(self, layout, n_records):
        header = ",".join(UPLOAD_LAYOUTS[layout])
        lines = [
            self.sometimes(header, "\ufeff" + header, header + " ", "a,b", share=0.3)
        ]
        for _ in range(n_records):
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            values = getattr(self, f"{layout}_fields")().values()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
            line = buffer.getvalue()
            lines.append(
                self.sometimes(line, "", " ", line + ",", '"' + line, share=0.05)
            )
        return [
            (n, layout, line) for n, line in enumerate(lines, 1) if self.random() > 0.03
        ]

    def uploads(self):
        sizes = (0, 1, 2, 3, 4, 5, 6, 60)
        files = [
            self.upload(layout, size) for layout in UPLOAD_LAYOUTS for size in sizes
        ]
        files += self.sample(files, 5)
        return [
            (LARGE_ID - 7 * n, *line) for n, lines in enumerate(files) for line in lines
        ]
