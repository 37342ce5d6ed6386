"""Reference SQL (DuckDB dialect) stating what the table audit returns."""

_TABLES = {
    "stored_arrivals": (
        ("date", "route", "block_id", "scheduled_arrival_time"),
        {"route": 50, "block_id": 100, "on_time_status": 10, "vehicle": 20},
    ),
    "stored_boardings": (("vehicle", "route", "stop", "datetime"), {"vehicle": 15, "route": 20, "stop": 70}),
    "stored_runtimes": (("busid", "starttime"), {"busid": 10}),
    "stored_operators": (
        ("Bus", "Block", "Operator", "Date", "Time_of_day"),
        {"Bus": 10, "Vehicle": 10, "Route": 15, "Block": 15, "Operator": 50, "Time_of_day": 2},
    ),
}


def _audit(name: str) -> str:
    keys, lengths = _TABLES[name]
    nulls = " or ".join(f"{k} is null" for k in keys)
    longs = " or ".join(f"coalesce(length({c}) > {n}, false)" for c, n in lengths.items())
    klist = ", ".join(keys)
    return (
        f"select '{name}' as table_name, c.name as \"check\", c.v as violations, t.rows from "
        f"(select count(*) as rows, count(*) filter (where {nulls}) as nk, count(*) filter (where {longs}) as tl "
        f"from {name}) t, "
        f"(select coalesce(sum(n - 1), 0) as dk from (select count(*) as n from {name} group by {klist})) d, "
        "lateral (values ('null_key', t.nk), ('duplicate_key', d.dk), ('too_long', t.tl)) c(name, v)"
    )


TARGET_TABLE_AUDIT = " union all ".join(_audit(n) for n in _TABLES)
