"""The statements the JDBC export issues, and how it looks for its table."""

from fnmatch import fnmatchcase

import pytest

from ridelake.sources.jdbc import column_types, create_statement, merge_statement, table_exists
from ridelake.tables import BLOCK_RIDERSHIP, RUNTIMES


def test_merge_statement_keys_and_columns():
    sql = merge_statement("ccc_bus_runtimes", "ccc_bus_runtimes_staging", RUNTIMES)
    assert sql.startswith("MERGE INTO ccc_bus_runtimes t USING ccc_bus_runtimes_staging s ON (")
    assert 't."busid" = s."busid" AND t."starttime" = s."starttime"' in sql
    assert 'UPDATE SET "route" = s."route", "endtime" = s."endtime"' in sql
    assert 'INSERT ("busid", "route", "starttime", "endtime")' in sql


def test_statement_ends_and_times_suit_sql_server():
    assert merge_statement("t", "s", RUNTIMES).endswith(";")
    assert column_types("jdbc:sqlserver://host")["timestamp_ntz"] == "DATETIME2"
    assert column_types("jdbc:postgresql://host/db")["timestamp_ntz"] == "TIMESTAMP"


def test_new_table_has_declared_lengths():
    assert create_statement("dbo.grid", BLOCK_RIDERSHIP, "jdbc:sqlserver://host") == (
        'CREATE TABLE dbo.grid ("RidershipDate" DATE, "Route" VARCHAR(10), "BlockID" INTEGER, "Riders" INTEGER, '
        'PRIMARY KEY ("RidershipDate", "Route", "BlockID"))'
    )


class Catalogue:
    """A made-up database that holds the tables of ``names`` and answers as JDBC connections do."""

    def __init__(self, *names):
        self.names, self.found = names, False

    def getMetaData(self):
        return self

    def getSearchStringEscape(self):
        return "!"

    def getTables(self, _catalog, schema, name, _types):
        pattern = lambda text: text.replace("!_", "\0").replace("_", "?").replace("%", "*").replace("\0", "_")
        self.found = any(fnmatchcase(n, pattern(name)) and (schema is None or fnmatchcase(s, pattern(schema))) for s, n in self.names)
        return self

    def next(self):
        return self.found

    def close(self):
        pass


@pytest.mark.parametrize(
    ("target", "exists"),
    [("dbo.bus_runs", True), ("bus_runs", True), ("other.bus_runs", False), ("old.day_runs", True), ("dbo.bus_run", False), ("bus_stops", False)],
)
def test_tables_are_found_with_and_without_their_schema(target, exists):
    assert table_exists(Catalogue(("dbo", "bus_runs"), ("OLD", "DAY_RUNS"), ("dbo", "busxstops")), target) == exists
