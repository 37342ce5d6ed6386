"""Declared target tables and landed feeds: schemas, keys, lengths, partitions.

Every target key holds a date or a timestamp, and every table is partitioned
by the calendar day (or month) that key carries.  A key therefore never moves
between partitions, and an upsert rewrites only the partitions it touches.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Where a stored row came from; null when unknown.  Feed rows keep the request day and
# position of their extract row, connector rows the workbook and the run that loaded it.
EXTRACT_ORIGIN = (T.StructField("_request_date", T.DateType()), T.StructField("_load_seq", T.LongType()))
WORKBOOK_ORIGIN = (T.StructField("_path", T.StringType()), T.StructField("_run", T.StringType()))


@dataclass(frozen=True)
class TableSpec:
    """A keyed target table.

    ``partition_col`` is either one of ``columns`` or a derived column that is
    stored only as the Parquet partition folder; ``partition_expr`` computes it.
    ``lengths`` are the declared ``varchar(n)`` limits, counted in characters.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_col: str
    partition_expr: Callable[[], Column]
    lengths: dict[str, int] = field(default_factory=dict)
    # Columns stored beside the table's own that tell where a row came from.
    origin: tuple[T.StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def derived_partition(self) -> bool:
        return self.partition_col not in self.columns

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the files on disk, partition column included."""
        fields = self.schema.fields + list(self.origin)
        if self.derived_partition:
            fields = fields + [T.StructField(self.partition_col, T.DateType())]
        return T.StructType(fields)

    @property
    def non_keys(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(9,6)": T.DecimalType(9, 6),
}


def _schema(ddl: str) -> T.StructType:
    """A schema from ``name type, ...`` text; needs no running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


HC_RIDERSHIP = TableSpec(
    name="hc_ridership",
    schema=_schema("route_id int, date date, riders int"),
    keys=("route_id", "date"),
    partition_col="month",
    partition_expr=lambda: F.trunc("date", "month"),
    origin=WORKBOOK_ORIGIN,
)

BLOCK_RIDERSHIP = TableSpec(
    name="ccc_aggregate_ridership_manual",
    schema=_schema("RidershipDate date, Route string, BlockID int, Riders int"),
    keys=("RidershipDate", "Route", "BlockID"),
    partition_col="month",
    partition_expr=lambda: F.trunc("RidershipDate", "month"),
    lengths={"Route": 10},
)

ARRIVALS = TableSpec(
    name="ccc_arrival_times",
    schema=_schema(
        "date date, route string, stop string, block_id string, scheduled_arrival_time string, "
        "actual_arrival_time string, scheduled_departure_time string, actual_departure_time string, "
        "on_time_status string, vehicle string"
    ),
    keys=("date", "route", "block_id", "scheduled_arrival_time"),
    partition_col="date",
    partition_expr=lambda: F.col("date"),
    lengths={"route": 50, "block_id": 100, "on_time_status": 10, "vehicle": 20},
    origin=EXTRACT_ORIGIN,
)

RUNTIMES = TableSpec(
    name="ccc_bus_runtimes",
    schema=_schema("busid string, route string, starttime timestamp_ntz, endtime timestamp_ntz"),
    keys=("busid", "starttime"),
    partition_col="start_day",
    partition_expr=lambda: F.to_date("starttime"),
    lengths={"busid": 10},
    origin=EXTRACT_ORIGIN,
)

BOARDINGS = TableSpec(
    name="ccc_ridership",
    schema=_schema(
        "vehicle string, route string, stop string, latitude decimal(9,6), longitude decimal(9,6), "
        "datetime timestamp_ntz, boardings int, alightings int"
    ),
    keys=("vehicle", "route", "stop", "datetime"),
    partition_col="event_day",
    partition_expr=lambda: F.to_date("datetime"),
    lengths={"vehicle": 15, "route": 20, "stop": 70},
    origin=EXTRACT_ORIGIN,
)

OPERATORS = TableSpec(
    name="ccc_operators",
    schema=_schema(
        "Bus string, Vehicle string, Route string, Block string, Operator string, Date date, Time_of_day string"
    ),
    keys=("Bus", "Block", "Operator", "Date", "Time_of_day"),
    partition_col="month",
    partition_expr=lambda: F.trunc("Date", "month"),
    lengths={"Bus": 10, "Vehicle": 10, "Route": 15, "Block": 15, "Operator": 50, "Time_of_day": 2},
)


@dataclass(frozen=True)
class FeedSpec:
    """A vendor report as landed: one row per row returned for a requested day.

    ``renames`` maps feed columns to target columns (feed order kept);
    ``text_nulls`` lists the feed columns whose text stand-ins become null
    before any check; ``time_columns`` must hold ``HH:mm:ss`` when not null;
    ``row_day`` gives the service day a row belongs to.
    """

    feed: str
    feed_table: str
    stored_table: str
    target: TableSpec
    schema: T.StructType
    renames: dict[str, str]
    row_day: Callable[[], Column]
    text_nulls: dict[str, tuple[str, ...]] = field(default_factory=dict)
    time_columns: tuple[str, ...] = ()

    def feed_name(self, target_col: str) -> str:
        inverse = {v: k for k, v in self.renames.items()}
        return inverse.get(target_col, target_col)


ARRIVAL_FEED = FeedSpec(
    feed="arrivals",
    feed_table="arrival_feed",
    stored_table="stored_arrivals",
    target=ARRIVALS,
    schema=_schema(
        "request_date date, load_seq bigint, date date, route string, stop string, blockid string, "
        "scheduledarrivaltime string, actualarrivaltime string, scheduleddeparturetime string, "
        "actualdeparturetime string, vehicle string, ontimestatus string"
    ),
    renames={
        "blockid": "block_id",
        "scheduledarrivaltime": "scheduled_arrival_time",
        "actualarrivaltime": "actual_arrival_time",
        "scheduleddeparturetime": "scheduled_departure_time",
        "actualdeparturetime": "actual_departure_time",
        "ontimestatus": "on_time_status",
    },
    row_day=lambda: F.col("date"),
    # Text forms a missed time or an unknown vehicle arrives as.
    text_nulls={"actualarrivaltime": ("NaT", ""), "actualdeparturetime": ("NaT", ""), "vehicle": ("nan",)},
    time_columns=("scheduledarrivaltime", "actualarrivaltime", "scheduleddeparturetime", "actualdeparturetime"),
)

RUNTIME_FEED = FeedSpec(
    feed="runtimes",
    feed_table="runtime_feed",
    stored_table="stored_runtimes",
    target=RUNTIMES,
    schema=_schema(
        "request_date date, load_seq bigint, route string, vehicle string, "
        "start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    renames={"vehicle": "busid", "start_time": "starttime", "end_time": "endtime"},
    row_day=lambda: F.to_date("start_time"),
)

BOARDING_FEED = FeedSpec(
    feed="boardings",
    feed_table="boarding_feed",
    stored_table="stored_boardings",
    target=BOARDINGS,
    schema=_schema(
        "request_date date, load_seq bigint, vehicle string, route string, stop string, "
        "latitude decimal(9,6), longitude decimal(9,6), datetime timestamp_ntz, entries int, exits int"
    ),
    renames={"entries": "boardings", "exits": "alightings"},
    row_day=lambda: F.to_date("datetime"),
)

FEEDS = {spec.feed: spec for spec in (ARRIVAL_FEED, BOARDING_FEED, RUNTIME_FEED)}

TARGETS = {spec.name: spec for spec in (HC_RIDERSHIP, BLOCK_RIDERSHIP, ARRIVALS, RUNTIMES, BOARDINGS, OPERATORS)}
