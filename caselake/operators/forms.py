"""Parse and validate staff submissions, received as JSON requests or CSV lines.

Both are normalized to the same schema, a form: one cleaned string column per field, and a
``status`` that is null until a check fails. The ``validate_*`` functions cast the fields and set
the status, so the same rules apply to requests, uploads and streams.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lit,
    nullifzero,
    struct,
    when,
)

from caselake.functions.parsing import (
    csv_fields,
    iso_date,
    parse_json_object,
    evaluate_once,
    parse_positive_number,
    unquote,
)
from caselake.functions.text import clean
from caselake.functions.values import any_null
from caselake.operators.constraints import with_orphan_flag
from caselake.operators.joins import lookup_join
from caselake.schema import (
    ACCESS_POLICY,
    APP_REQUESTS,
    CLIENT_FIELDS,
    CONTACTS,
    UPLOAD_LAYOUTS,
    ForeignKey,
)
from caselake.sources.staging import CheckpointFn, materialize
from caselake.sources.tables import Tables

ACCEPTED = "accepted"
REQUEST_ORDER = ("received_at", "request_id")
LINE_ORDER = ("file_id", "line_no")
CONTACT_FIELDS = (
    "client_id",
    "program_id",
    "staff_id",
    "service_id",
    "service_date",
    "duration_minutes",
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def reject_forms(forms: DataFrame, **reasons: Column) -> DataFrame:
    """Set ``status`` to the first matching rejection reason, unless it is already set."""
    existing_status = [col("status")] if "status" in forms.columns else []
    reason_cols = [when(condition, reason) for reason, condition in reasons.items()]
    return forms.withColumn("status", coalesce(*existing_status, *reason_cols))


def filter_accepted(forms: DataFrame) -> DataFrame:
    """Return the valid forms, dropping the raw text that is only needed for rejections."""
    return forms.where(col("status").isNull()).drop("body", "line_text")


def filter_rejected(forms: DataFrame) -> DataFrame:
    """Return the forms that have a rejection reason."""
    return forms.where(col("status").isNotNull())


def final_status() -> Column:
    """Return a form's rejection reason, or ``accepted`` if it has none."""
    return coalesce("status", lit(ACCEPTED)).alias("status")


def deduplicate_requests(deliveries: DataFrame, *request_types: str) -> DataFrame:
    """Return the requests of the given types, deduplicated by ``request_id``."""
    return deliveries.where(col("request_type").isin(*request_types)).dropDuplicates(
        ["request_id"]
    )


def newest_request_first() -> list[Column]:
    """Return the descending sort order that gives the latest request precedence."""
    return [desc(name) for name in REQUEST_ORDER]


def check_role(requests: DataFrame, grants: DataFrame, request_type: str) -> DataFrame:
    """Reject requests as ``forbidden`` if the sender has no role authorized for ``request_type``.

    A grant with the ``received_at`` and ``request_id`` of a request applies only to later requests.
    """
    event_order = struct(*REQUEST_ORDER)
    missing_order_cols = {
        name: lit(None).cast(APP_REQUESTS.columns[name])
        for name in REQUEST_ORDER
        if name not in grants.columns
    }
    authorized_users = (
        grants.withColumns(missing_order_cols)
        .where(col("role_name").isin(*ACCESS_POLICY[request_type]))
        .groupBy("user_id")
        .agg(F.min(event_order).alias("_allowed_since"))
    )
    joined = lookup_join(requests, authorized_users, "user_id", "left")
    is_authorized = (event_order > col("_allowed_since")).eqNullSafe(True)
    return reject_forms(joined, forbidden=~is_authorized).drop("_allowed_since")


def parse_request_bodies(requests: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract typed, uncleaned ``fields`` from each JSON body; reject non-objects as ``malformed``."""
    parsed = requests.withColumn(
        "_form", evaluate_once(parse_json_object(col("body"), fields))
    )
    forms = parsed.withColumns({name: col("_form")[name] for name in fields})
    return reject_forms(forms, malformed=col("_form").isNull()).drop("_form")


def parse_request_forms(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse request bodies into forms with one cleaned string column per field."""
    forms = parse_request_bodies(requests, dict.fromkeys(fields, "string"))
    return forms.withColumns({name: clean(col(name)) for name in fields})


def is_valid_header(layout: str) -> Column:
    """Return whether an uploaded line is the first in its file and matches the ``layout`` header."""
    header = ",".join(UPLOAD_LAYOUTS[layout])
    return (col("line_no") == 1) & col("line_text").isin(
        header, _BYTE_ORDER_MARK + header
    )


def parse_upload_forms(lines: DataFrame, layout: str) -> DataFrame:
    """Parse the non-empty data lines of each file with the given ``layout`` into forms."""
    fields = UPLOAD_LAYOUTS[layout]
    lines = lines.where(col("layout") == layout).drop("layout")
    valid_files = lines.where(is_valid_header(layout)).select(
        "file_id", lit(True).alias("_headed")
    )
    records = lines.where((col("line_no") > 1) & (col("line_text") != ""))
    forms = (
        lookup_join(records, valid_files, "file_id", "left")
        .withColumn("_form", evaluate_once(csv_fields(col("line_text"), len(fields))))
        .withColumns(
            {name: clean(unquote(get("_form", i))) for i, name in enumerate(fields)}
        )
    )
    forms = reject_forms(
        forms, bad_header=col("_headed").isNull(), malformed=col("_form").isNull()
    )
    return forms.drop("_headed", "_form")


def validate_client_forms(forms: DataFrame, require_key: bool) -> DataFrame:
    """Require both names and, if ``require_key``, the external key; ``dob`` must be null or valid."""
    required = [
        "first_name",
        "last_name",
        *(["external_client_key"] if require_key else []),
    ]
    dob = iso_date(col("dob"))
    validated = reject_forms(
        forms,
        missing=any_null(required),
        bad_date=col("dob").isNotNull() & dob.isNull(),
    )
    return validated.withColumn("dob", dob)


def validate_client_edits(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Validate client edit requests, without checking that the client exists."""
    role_checked = check_role(requests, grants, "update_client")
    id_checked = reject_forms(
        role_checked, no_client_id=nullifzero("client_id").isNull()
    )
    return validate_client_forms(
        parse_request_forms(id_checked, CLIENT_FIELDS), require_key=True
    )


def validate_contact_forms(forms: DataFrame) -> DataFrame:
    """Require positive ids and minutes and a valid date. A blank or 0 ``staff_id`` becomes null."""
    typed_cols = {
        name: (
            iso_date(col(name))
            if dtype == "date"
            else parse_positive_number(col(name), dtype)
        )
        for name, dtype in CONTACTS.columns.items()
        if name in CONTACT_FIELDS
    }
    has_staff_id = ~col("staff_id").rlike(r"\A0+\z")
    parsed = forms.withColumns({**typed_cols, "_names_worker": has_staff_id})
    missing_required = any_null([name for name in CONTACT_FIELDS if name != "staff_id"])
    invalid_staff_id = col("_names_worker") & col("staff_id").isNull()
    return reject_forms(parsed, invalid=missing_required | invalid_staff_id).drop(
        "_names_worker"
    )


def validate_contact_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Validate contact requests, without checking their foreign keys."""
    role_checked = check_role(requests, grants, "add_contact")
    return validate_contact_forms(
        parse_request_forms(role_checked, [*CONTACT_FIELDS, "notes_ref"])
    )


def check_foreign_keys(
    forms: DataFrame,
    tables: Tables,
    keys: Collection[ForeignKey],
    checkpoint: CheckpointFn = materialize,
) -> DataFrame:
    """Reject forms as ``unknown_id`` if a referenced row does not exist; inactive rows are valid."""
    flagged = with_orphan_flag(forms, tables, keys, checkpoint)
    return reject_forms(flagged, unknown_id=col("is_orphan")).drop("is_orphan")


def check_client_exists(
    forms: DataFrame, tables: Tables, checkpoint: CheckpointFn = materialize
) -> DataFrame:
    """Reject forms as ``unknown_id`` if their client does not exist."""
    return check_foreign_keys(
        forms, tables, [ForeignKey("client_id", "client_records")], checkpoint
    )
