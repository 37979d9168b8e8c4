"""Reference implementation of request replay that applies requests sequentially in memory."""

import json
import re
from contextlib import suppress
from datetime import date

from caselake.schema import CLIENT_FIELDS, TABLES
from tests.support import read_table


def text(form, name):
    return None if form.get(name) is None else str(form[name]).strip() or None


def number(value, bits=63):
    return (
        int(value)
        if re.fullmatch("[0-9]+", value or "") and int(value) < 2**bits
        else None
    )


def parse_date(value):
    with suppress(ValueError):
        if re.fullmatch(r"\d{4}-\d\d-\d\d", value or ""):
            return date.fromisoformat(value)
    return None


class SequentialReplay:
    """Replay requests through one handler per type, each returning a rejection reason or None."""

    def __init__(self, folder):
        self.tables = {name: read_table(folder, name) for name in TABLES}
        self.last_ids = {name: max(self.ids(name), default=0) for name in TABLES}
        self.log = []
        requests = {row["request_id"]: row for row in self.tables["app_requests"]}
        for row in sorted(
            requests.values(), key=lambda r: (r["received_at"], r["request_id"])
        ):
            if handler := getattr(self, row["request_type"], None):
                form = None
                with suppress(TypeError, ValueError):
                    form = json.loads(row["body"])
                rejection_reason = handler(
                    row, form if isinstance(form, dict) else None
                )
                self.log.append(
                    (
                        row["request_id"],
                        row["request_type"],
                        rejection_reason or "accepted",
                    )
                )

    def ids(self, table_name):
        return [row[TABLES[table_name].key] for row in self.tables[table_name]]

    def of_client(self, table_name, client_id):
        return [row for row in self.tables[table_name] if row["client_id"] == client_id]

    def insert(self, table_name, **values):
        self.last_ids[table_name] += 1
        null_row = dict.fromkeys(TABLES[table_name].columns)
        self.tables[table_name].append(
            {**null_row, **values, TABLES[table_name].key: self.last_ids[table_name]}
        )
        return self.last_ids[table_name]

    def may_write(self, request):
        grants = {
            (row["user_id"], row["role_name"]) for row in self.tables["app_user_roles"]
        }
        return any((request["user_id"], role) in grants for role in ("Staff", "Admin"))

    def account(self, email):
        matches = [
            row
            for row in self.tables["app_users"]
            if row["email"].lower() == email.lower()
        ]
        return min(matches, key=lambda row: row["user_id"], default=None)

    def client_form(self, form, *required):
        if form is None:
            return "malformed", None
        values = {name: text(form, name) for name in CLIENT_FIELDS}
        if not all(values[name] for name in ("first_name", "last_name", *required)):
            return "missing", None
        if values["dob"] and not parse_date(values["dob"]):
            return "bad_date", None
        return None, {**values, "dob": parse_date(values["dob"])}

    def register(self, request, form, role="Staff"):
        if form is None:
            return "malformed"
        email = form.get("email")
        name = form.get("full_name")
        if not email or not name:
            return "missing"
        if self.account(email):
            return "exists"
        user_id = self.insert("app_users", email=email, full_name=name, is_active=True)
        self.tables["app_user_roles"].append({"user_id": user_id, "role_name": role})

    def bootstrap_admin(self, request, form):
        return self.register(request, form, "Admin")

    def login(self, request, form):
        if form is None:
            return "malformed"
        if not form.get("email"):
            return "missing"
        if not (account := self.account(form["email"])):
            return "unknown_account"
        if not account["is_active"]:
            return "inactive"
        if form.get("password_ok") is not True:
            return "wrong_password"
        login_at = request["received_at"]
        account["last_login_at"] = max(login_at, account["last_login_at"] or login_at)

    def create_client(self, request, form):
        if request["user_id"] is None:
            return "unauthorized"
        rejection_reason, values = self.client_form(form)
        if rejection_reason:
            return rejection_reason
        self.insert("client_records", **values, is_active=True)

    def update_client(self, request, form):
        if not self.may_write(request):
            return "forbidden"
        if not request["client_id"]:
            return "no_client_id"
        rejection_reason, values = self.client_form(form, "external_client_key")
        if rejection_reason:
            return rejection_reason
        if not (matches := self.of_client("client_records", request["client_id"])):
            return "unknown_id"
        matches[0].update(values)

    def delete_client(self, request, form):
        if (client_id := request["client_id"]) is None:
            return "no_client_id"
        if not self.of_client("client_records", client_id):
            return "unknown_id"
        if self.of_client("client_services", client_id):
            return "blocked"
        for name in ("client_records", "outcomes"):
            self.tables[name] = [
                row for row in self.tables[name] if row["client_id"] != client_id
            ]

    def rekey_client(self, request, form):
        old_id = request["client_id"]
        new_id = request["new_client_id"]
        if old_id is None or new_id is None:
            return "no_client_id"
        if not self.of_client("client_records", old_id):
            return "unknown_id"
        if self.of_client("client_records", new_id):
            return "id_taken"
        for name in ("client_records", "client_services", "outcomes", "contacts"):
            for row in self.of_client(name, old_id):
                row["client_id"] = new_id
        self.last_ids["client_records"] = max(self.last_ids["client_records"], new_id)

    def add_contact(self, request, form):
        if not self.may_write(request):
            return "forbidden"
        if form is None:
            return "malformed"
        foreign_keys = {"client_id": "client_records", "program_id": "programs"}
        foreign_keys["service_id"] = "service_catalog"
        if text(form, "staff_id") and number(text(form, "staff_id")) != 0:
            foreign_keys["staff_id"] = "staff_records"
        values = {name: number(text(form, name)) for name in foreign_keys}
        values["duration_minutes"] = number(text(form, "duration_minutes"), bits=31)
        values["service_date"] = parse_date(text(form, "service_date"))
        if not all(values.values()):
            return "invalid"
        if any(
            values[name] not in self.ids(parent)
            for name, parent in foreign_keys.items()
        ):
            return "unknown_id"
        values |= {
            "notes_ref": text(form, "notes_ref"),
            "entered_at": request["received_at"],
        }
        self.insert("contacts", **values)
