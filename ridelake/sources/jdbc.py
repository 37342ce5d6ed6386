"""Load keyed target tables into a relational database chosen by connection string.

Spark's JDBC writer appends or overwrites but does not upsert.  The export
therefore writes the rows to a staging table in parallel (one connection per
task) and then runs one ``MERGE`` on the database, keyed on the table's key:
matched rows take every supplied column, nulls included, new keys are
inserted, nothing is deleted.  The staging table is replaced on every run, so
a repeated export changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.tables import TableSpec


# Column types of the target tables in portable SQL.
_SQL_TYPES = {
    "string": "VARCHAR(255)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "decimal(9,6)": "DECIMAL(9,6)",
}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def column_types(url: str) -> dict[str, str]:
    """SQL types by column type; SQL Server's TIMESTAMP is a row version, its date and time type DATETIME2."""
    return _SQL_TYPES | ({"timestamp_ntz": "DATETIME2"} if url.startswith("jdbc:sqlserver:") else {})


def create_statement(target: str, spec: TableSpec, url: str) -> str:
    """Creates ``target`` with the table's key and its declared text lengths."""
    types = column_types(url)
    kinds = {f.name: f"VARCHAR({spec.lengths[f.name]})" if f.name in spec.lengths else types[f.dataType.simpleString()] for f in spec.schema.fields}
    columns = ", ".join(f"{_quote(c)} {kind}" for c, kind in kinds.items())
    return f"CREATE TABLE {target} ({columns}, PRIMARY KEY ({', '.join(map(_quote, spec.keys))}))"


def table_exists(conn, target: str) -> bool:
    """Whether the database has ``target``, a table name with or without its schema.

    Databases store unquoted names in upper or lower case, or as written.
    """
    meta = conn.getMetaData()
    mark = meta.getSearchStringEscape()
    exactly = lambda name: name.replace("_", f"{mark}_").replace("%", f"{mark}%")
    *above, name = target.split(".")
    for spelled in (str, str.upper, str.lower):
        schema = exactly(spelled(above[-1])) if above else None
        found = meta.getTables(None, schema, exactly(spelled(name)), None)
        exists = found.next()
        found.close()
        if exists:
            return True
    return False


def merge_statement(target: str, staging: str, spec: TableSpec) -> str:
    """A standard SQL ``MERGE`` from ``staging`` into ``target`` on the table's key."""
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in spec.keys)
    sets = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in spec.non_keys)
    cols = ", ".join(_quote(c) for c in spec.columns)
    vals = ", ".join(f"s.{_quote(c)}" for c in spec.columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if sets else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}){matched} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals});"
    )


def export_table(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    target: str,
    spec: TableSpec,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> None:
    """Merges ``df`` (one row per key) into ``target`` of the database at ``url``.

    ``num_partitions`` bounds the number of concurrent connections the staging
    write opens.
    """
    props = dict(properties or {})
    staging = f"{target}_staging"
    rows = df.select(*spec.columns).repartition(num_partitions)
    rows.write.mode("overwrite").option("truncate", "true").jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        if not table_exists(conn, target):
            ddl = conn.createStatement()
            ddl.executeUpdate(create_statement(target, spec, url))
            ddl.close()
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, spec))
        stmt.close()
    finally:
        conn.close()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    spec: TableSpec,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A keyed table read back from the database, in declared columns.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    bounds the read is split into ``num_partitions`` range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load().select(*spec.columns)
