"""Declared schema of the season tables.

One :class:`TableSpec` per table drives reading, cleaning checks and writing:
column names and types, the primary key (always the first column), the
required columns, enumeration and range rules, business keys and foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), DateType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    nullable: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: dict[str, tuple[int | None, int | None]] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    lookup: bool = False
    keys: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The declared key columns; the first column unless several are declared."""
        return self.keys or (self.key,)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.nullable]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])


GENDERS = ("M", "F")
# The five strokes and the two event kinds a season's event types may use.
STROKES = ("freestyle", "breaststroke", "butterfly", "backstroke", "medley")
EVENT_KINDS = ("individual", "medley")

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "coaches",
            (("coachID", S), ("firstName", S), ("lastName", S), ("employeeStartDate", T)),
            lookup=True,
        ),
        TableSpec(
            "divisions",
            (("divisionID", S), ("age", I), ("gender", S), ("coachID", S)),
            allowed={"gender": GENDERS},
            ranges={"age": (5, 20)},
            lookup=True,
        ),
        TableSpec(
            "event_types",
            (
                ("eventTypeID", S),
                ("eventDescription", S),
                ("strokeType", S),
                ("distancePerLeg", I),
                ("numberOfLegs", I),
                ("individualOrMedley", S),
            ),
            allowed={"strokeType": STROKES, "individualOrMedley": EVENT_KINDS},
            ranges={"distancePerLeg": (1, None), "numberOfLegs": (1, None)},
            lookup=True,
        ),
        TableSpec(
            "lane_types",
            (("laneTypeID", S), ("laneNumber", I)),
            ranges={"laneNumber": (1, 8)},
            unique=(("laneNumber",),),
            lookup=True,
        ),
        TableSpec(
            "result_types",
            (("resultTypeID", S), ("positionResult", S), ("points", I)),
            ranges={"points": (0, None)},
            lookup=True,
        ),
        TableSpec(
            "meets",
            (("racemeetInstanceID", S), ("weekOfCompetition", I), ("racemeetDate", T), ("startTime", S)),
            ranges={"weekOfCompetition": (1, 52)},
            lookup=True,
        ),
        TableSpec(
            "meet_events",
            (("racemeetEventInstanceID", S), ("startTime", S), ("racemeetInstanceID", S), ("eventTypeID", S)),
            lookup=True,
        ),
        TableSpec(
            "swimmers",
            (
                ("swimmerID", S),
                ("firstName", S),
                ("lastName", S),
                ("dob", T),
                ("age", I),
                ("gender", S),
                ("divisionID", S),
            ),
            allowed={"gender": GENDERS},
            ranges={"age": (5, 20)},
        ),
        TableSpec(
            "nominations",
            (
                ("nominationInstanceID", S),
                ("dateNominated", S),
                ("racemeetEventInstanceID", S),
                ("swimmerID", S),
                ("row_no", L),
            ),
            unique=(("swimmerID", "racemeetEventInstanceID"),),
        ),
        TableSpec(
            "races",
            (
                ("raceInstanceID", S),
                ("startTime", S),
                ("poolLocation", S),
                ("divisionID", S),
                ("racemeetEventInstanceID", S),
            ),
        ),
        TableSpec(
            "race_lanes",
            (
                ("raceLaneInstanceID", S),
                ("timeTakenToCompleteRace", D),
                ("raceInstanceID", S),
                ("laneTypeID", S),
                ("swimmerID", S),
                ("resultTypeID", S),
                ("row_no", L),
            ),
            nullable=("timeTakenToCompleteRace", "swimmerID", "resultTypeID"),
            unique=(("raceInstanceID", "swimmerID"), ("raceInstanceID", "laneTypeID")),
        ),
    ]
}

# The officiating tables, checked and published on their own.
OFFICIATING: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "officials",
            (("officialID", S), ("firstName", S), ("lastName", S), ("employeeStartDate", T), ("activeStatus", S)),
            allowed={"activeStatus": ("ACTIVE", "INACTIVE")},
            lookup=True,
        ),
        TableSpec(
            "role_types",
            (("roleTypeID", S), ("roleTitle", S), ("roleDescription", S), ("numberRequired", I)),
            nullable=("roleDescription",),
            ranges={"numberRequired": (1, None)},
            lookup=True,
        ),
        TableSpec(
            "official_racemeet_roles",
            (("officialID", S), ("racemeetInstanceID", S), ("roleTypeID", S)),
            keys=("officialID", "racemeetInstanceID"),
            lookup=True,
        ),
    ]
}

# Parents first, so a load or a check can walk the tables in this order.
TABLE_ORDER = list(SPECS)


def foreign_keys() -> list[tuple[str, str, str]]:
    """Every declared relation as (child table, child column, parent table).

    A column named after another table's first column refers to that table.
    """
    parents = {spec.key: spec.name for spec in SPECS.values()}
    out = []
    for spec in SPECS.values():
        for col in spec.column_names[1:]:
            parent = parents.get(col)
            if parent and parent != spec.name:
                out.append((spec.name, col, parent))
    return out
