"""Tests for SQL dump import, using a synthetic dump with some deliberately invalid statements."""

from caselake.plans.exchange.migration import import_sql_dump
from caselake.schema import CLIENT_RECORDS
from caselake.sources.store import TableStore
from tests.support import day, rows, session_setting

DUMP = r"""-- It's a dump; really;
/*!40101 SET NAMES utf8 */;
USE casework;
CREATE TABLE staff (role ENUM('Admin'));
INSERT INTO `clients` (`age`, `client_id`, enrollment_date) VALUES
(200, 1, '2025-01-31'), -- the first one's too old
(NULL, -2, null); insert into staff values (7, 'NULL', NULL);
INSERT INTO staff (role) VALUES ('Second'), ('First');
INSERT INTO outcomes (outcome_id, notes) VALUES
(1, ''), (2, ' a\'b''c\\n\n -- ), (3, \\'), (3, '🙂;
and more;
# text');
"""
UNPARSEABLE_STATEMENTS = [
    "INSERT INTO services (service_id, service_date) VALUES (1, '2025-01-01'), (2, '2025-02-30')",
    "INSERT INTO services (service_id) VALUES (3, 4)",
    "INSERT INTO services (service_id, colour) VALUES (5, 'red')",
    "INSERT INTO pets (pet_id) VALUES (1)",
    "UPDATE staff SET role = 'Admin'",
    "INSERT INTO services (service_id, service_type) VALUES (6, 'cut off",
]
FINAL_STATEMENT = "INSERT INTO client_services VALUES (1, 2, 3, 4);\r\n"


def test_import_restores_dump_and_quarantines_unparseable_statements(
    spark, tmp_path, target
):
    dump_path = tmp_path / "dump.sql"
    dump_path.write_bytes(
        (DUMP + ";\n".join([*UNPARSEABLE_STATEMENTS, FINAL_STATEMENT])).encode()
    )
    import_sql_dump(spark, dump_path, target)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"):
        assert import_sql_dump(spark, dump_path, target).count() == 9
    store = TableStore(spark, target)
    assert store["client_records"].dtypes == list(CLIENT_RECORDS.columns.items())
    clients = rows(
        store["client_records"], "client_id", "age", "enrollment_date", "first_name"
    )
    assert clients == [(-2, None, None, None), (1, 200, day("2025-01-31"), None)]
    staff = rows(store["staff_records"], "staff_id", "role", "hire_date")
    assert staff == [(7, "NULL", None), (8, "Second", None), (9, "First", None)]
    assert rows(store["outcomes"], "outcome_id", "notes") == [
        (1, ""),
        (2, " a'b'c\\n\n -- ), (3, \\"),
        (3, "🙂;\nand more;\n# text"),
    ]
    assert rows(store["service_events"]) == [] and rows(store["client_services"]) == [
        (1, 2, 3, 4)
    ]
    assert [text.strip() for (text,) in rows(store["dump_quarantine"])] == sorted(
        UNPARSEABLE_STATEMENTS
    )
