"""Building small source tables by hand for semantics tests.

Each table is given as a list of dicts; missing columns are NULL and missing
tables are empty, always with the library's schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coachledger.schemas import SCHEMAS, TABLE_NAMES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    out = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, schema)
    unknown = set(rows) - set(TABLE_NAMES)
    assert not unknown, unknown
    return out


def live_season_world(**extra: list[dict]) -> dict[str, list[dict]]:
    """One organization with one program, one active tier and one live season (id 100).

    Names and values are invented for the tests.
    """
    base = {
        "organization": [{"OrgId": 1, "OrgName": "North Club", "orgStatus": "Active"}],
        "program": [{"id": 10, "orgId": 1, "name": "Soccer", "urlFriendlyName": "soccer", "includeBGCModule": False}],
        "program_subscription": [{"programId": 10, "levelOfServiceId": 3, "levelOfServiceName": "Plus", "isActive": True}],
        "season": [{"SeasonId": 100, "programId": 10, "SeasonShortName": "Fall", "DefaultEndDate": ts("2026-06-30 00:00:00")}],
        "division": [{"DivisionId": 500, "SeasonId": 100}, {"DivisionId": 501, "SeasonId": 100}],
    }
    for name, rows in extra.items():
        base[name] = base.get(name, []) + rows
    return base
