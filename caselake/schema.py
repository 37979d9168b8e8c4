"""Schemas and constraints for the casework tables.

Parquet does not enforce constraints, so they are declared here as metadata. Validation, loading,
deletes and key changes are all driven by these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

# Allowed values for the four categorical columns, in report sort order.
GENDERS = ("Male", "Female", "Nonbinary", "Other", "Prefer not to say")
HOUSING_STATUSES = ("Unhoused", "Shelter", "Transitional", "Permanent", "Other")
STAFF_ROLES = (
    "Case Manager",
    "Peer Specialist",
    "Clinician",
    "Housing Specialist",
    "Supervisor",
    "Admin",
)
SERVICE_TYPES = (
    "Case Management",
    "Housing Navigation",
    "Benefits Assistance",
    "Crisis Intervention",
    "Medication Support",
    "Employment Support",
    "Life Skills",
    "Referral",
)

# Maps each restricted request type to the user roles authorized to submit it.
ACCESS_POLICY = {
    "org_monthly": ("Executive", "Admin"),
    "program_monthly": ("ProgramDirector", "Executive", "Admin"),
    "staff_caseload": ("Executive", "Admin"),
    "update_client": ("Staff", "Admin"),
    "add_contact": ("Staff", "Admin"),
}

# Client form fields, and the columns of each CSV upload layout in file order.
CLIENT_FIELDS = (
    "external_client_key",
    "first_name",
    "last_name",
    "dob",
    "gender",
    "housing_status",
)
UPLOAD_LAYOUTS = {
    "client": CLIENT_FIELDS,
    "contact": (
        "client_id",
        "program_id",
        "service_id",
        "service_date",
        "duration_minutes",
        "service_mode",
        "staff_id",
    ),
    "outcome": ("client_id", "assessment_date", "outcome_score", "notes"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of ``parent``, with its ON DELETE action."""

    column: str
    parent: str
    on_delete: Literal["cascade", "restrict", "keep"] = "keep"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Ranges are inclusive; string keys are case-insensitive."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    declared: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique_together: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        """The name of the key column, which is always the first column."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


CLIENT_RECORDS = Table(
    "client_records",
    {
        "client_id": "bigint",
        "external_client_key": "string",
        "first_name": "string",
        "last_name": "string",
        "dob": "date",
        "age": "int",
        "gender": "string",
        "housing_status": "string",
        "enrollment_date": "date",
        "is_active": "boolean",
    },
    required=("age", "gender", "housing_status", "enrollment_date"),
    declared={"gender": GENDERS, "housing_status": HOUSING_STATUSES},
    ranges={"age": (18, 90)},
)
STAFF_RECORDS = Table(
    "staff_records",
    {
        "staff_id": "bigint",
        "full_name": "string",
        "role": "string",
        "hire_date": "date",
        "is_active": "boolean",
    },
    required=("role", "hire_date"),
    declared={"role": STAFF_ROLES},
)
SERVICE_EVENTS = Table(
    "service_events",
    {
        "service_id": "bigint",
        "service_type": "string",
        "service_date": "date",
        "duration_minutes": "int",
    },
    required=("service_type", "service_date", "duration_minutes"),
    declared={"service_type": SERVICE_TYPES},
    ranges={"duration_minutes": (5, 480)},
)
CLIENT_SERVICES = Table(
    "client_services",
    {
        "client_service_id": "bigint",
        "client_id": "bigint",
        "service_id": "bigint",
        "staff_id": "bigint",
    },
    required=("client_id", "service_id", "staff_id"),
    unique_together=("client_id", "service_id", "staff_id"),
    foreign_keys=(
        ForeignKey("client_id", "client_records", "restrict"),
        ForeignKey("service_id", "service_events", "cascade"),
        ForeignKey("staff_id", "staff_records", "restrict"),
    ),
)
OUTCOMES = Table(
    "outcomes",
    {
        "outcome_id": "bigint",
        "client_id": "bigint",
        "assessment_date": "date",
        "outcome_score": "int",
        "notes": "string",
    },
    required=("client_id", "assessment_date", "outcome_score"),
    ranges={"outcome_score": (0, 100)},
    max_lengths={"notes": 255},
    foreign_keys=(ForeignKey("client_id", "client_records", "cascade"),),
)
CONTACTS = Table(
    "contacts",
    {
        "client_service_id": "bigint",
        "client_id": "bigint",
        "program_id": "bigint",
        "staff_id": "bigint",
        "service_id": "bigint",
        "service_date": "date",
        "duration_minutes": "int",
        "notes_ref": "string",
        "entered_at": "timestamp",
    },
    foreign_keys=(
        ForeignKey("client_id", "client_records"),
        ForeignKey("program_id", "programs"),
        ForeignKey("staff_id", "staff_records"),
        ForeignKey("service_id", "service_catalog"),
    ),
)
PROGRAMS = Table(
    "programs",
    {"program_id": "bigint", "program_name": "string", "is_active": "boolean"},
)
SERVICE_CATALOG = Table(
    "service_catalog", {"service_id": "bigint", "service_type": "string"}
)
APP_USERS = Table(
    "app_users",
    {
        "user_id": "bigint",
        "email": "string",
        "full_name": "string",
        "is_active": "boolean",
        "last_login_at": "timestamp",
    },
    unique_together=("email",),
)
APP_USER_ROLES = Table("app_user_roles", {"user_id": "bigint", "role_name": "string"})
APP_REQUESTS = Table(
    "app_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "user_id": "bigint",
        "request_type": "string",
        "client_id": "bigint",
        "new_client_id": "bigint",
        "body": "string",
    },
)
UPLOAD_LINES = Table(
    "upload_lines",
    {"file_id": "bigint", "line_no": "int", "layout": "string", "line_text": "string"},
)

# Listed in dependency order: parent tables before child tables.
REPORTING_TABLES = (
    CLIENT_RECORDS,
    STAFF_RECORDS,
    SERVICE_EVENTS,
    CLIENT_SERVICES,
    OUTCOMES,
)
OPERATIONAL_TABLES = (
    PROGRAMS,
    SERVICE_CATALOG,
    CONTACTS,
    APP_USERS,
    APP_USER_ROLES,
    APP_REQUESTS,
    UPLOAD_LINES,
)
TABLES = {table.name: table for table in REPORTING_TABLES + OPERATIONAL_TABLES}


def get_child_tables(parent: Table) -> list[tuple[Table, ForeignKey]]:
    """Return a ``(table, foreign_key)`` pair for every foreign key that references ``parent``."""
    return [
        (table, foreign_key)
        for table in TABLES.values()
        for foreign_key in table.foreign_keys
        if foreign_key.parent == parent.name
    ]
