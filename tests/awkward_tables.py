"""Synthetic source tables covering every data quality issue allowed in the real ones.

They include nulls and NaN in every column, ids across the full 64-bit range, duplicate records, a
hot parcel with a third of the sales, unknown codes, invalid dates and CSV edge-case strings.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotline.sources.tables import (
    ALL_TABLES,
    HEATING,
    LAND_USE,
    LOOKUPS,
    PROPERTIES,
    SALES,
    Table,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
HOT_PARCEL = 5000
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "  padded  ",
        "None",
        "NULL",
        "NA",
        "NaN",
        "#note",
        '"',
        '""',
        'say "yes", or no',
    ],
    *[
        "back\\slash",
        "ends in \\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "old\rmac",
        "\n",
        "tab\t",
    ],
    *["café", "cafe\u0301", "区画", "\U0001f3e0", "${user.name}", "long, " * 2000],
]
BAD_DATES = [
    "",
    "2017-02-30",
    " 2017-08-21",
    "2017-5-9",
    "06/14/2017",
    "0000-01-01",
    "2017-03-01\n",
]
# Values for the hot parcel, which has a third of the sales and must pass the cleaning filters.
_SMALL_HOUSE = {
    "propertylandusetypeid": 261,
    "bathroomcnt": 1.0,
    "bedroomcnt": 1.0,
    "yearbuilt": 1955.0,
    "calculatedfinishedsquarefeet": 1100.0,
    "taxvaluedollarcnt": 150000.0,
    "landtaxvaluedollarcnt": 70000.0,
    "taxamount": 1800.0,
}
# Columns that can be null without failing any filter except the sparse-row filter.
_UNFILTERED_COLUMNS = [
    *[
        "calculatedbathnbr",
        "fullbathcnt",
        "roomcnt",
        "finishedsquarefeet12",
        "lotsizesquarefeet",
        "fips",
    ],
    *[
        "regionidcounty",
        "regionidcity",
        "regionidzip",
        "censustractandblock",
        "assessmentyear",
    ],
]


def build_tables() -> dict[Table, list[dict]]:
    rng = random.Random(7)
    properties = [_random_property(rng, HOT_PARCEL + i) for i in range(700)]
    for row in properties[1:]:
        _inject_missing_values(
            rng, row, PROPERTIES, rate=rng.choice([0.01] * 9 + [0.15])
        )
    for row in properties[1::8]:
        row |= dict.fromkeys(
            rng.sample(_UNFILTERED_COLUMNS, rng.randint(5, len(_UNFILTERED_COLUMNS)))
        )
    properties[0] |= _SMALL_HOUSE
    properties += [dict(row) for row in rng.sample(properties, 25)]
    properties += [row | {"taxamount": 4321.5} for row in rng.sample(properties, 10)]

    sales = [_random_sale(rng, i) for i in range(900)]
    for row in sales:
        _inject_missing_values(rng, row, SALES, rate=0.02)
    sales += [dict(row) for row in rng.sample(sales, 40)]

    for rows in (properties, sales):
        ids = [*range(-50, len(rows) - 53), -(2**63), 2**63 - 1, 2**53 + 1]
        rng.shuffle(ids)
        for row, row_id in zip(rows, ids, strict=True):
            row["id"] = row_id

    default_entries = {1: "One", 2: 'Two, "quoted"', 3: "None", 4: "Unused"}
    entries = dict.fromkeys(LOOKUPS, default_entries) | {
        HEATING: {
            1: "Gas",
            2: "gas",
            3: "Gas ",
            4: None,
            5: "",
            6: "Poêle v2.`x`",
            7: "Gas",
        },
        LAND_USE: {261: "House", 266: "Flat", 246: "Duplex", 279: "Unused"},
    }
    lookups = {
        t: [dict(zip(t.columns, entry)) for entry in entries[t].items()]
        for t in LOOKUPS
    }
    return {PROPERTIES: properties, SALES: sales, **lookups}


def write(folder: Path, tables: dict[Table, list[dict]]) -> str:
    """Write all nine source tables. Any not in ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table, []))
    return str(folder)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _random_property(rng: random.Random, parcel_id: int) -> dict:
    county = rng.choice([0, 0, 0, 1, 1, 2])
    area = float(round(rng.lognormvariate(7.4, 0.4)))
    tax_value = (
        float(round(area * rng.lognormvariate(5.3, 0.5)))
        if rng.random() < 0.98
        else 0.0
    )
    bathrooms = rng.choice([1.0, 1.0, 1.5, 2.0, 2.5, 3.0, 3.0, 4.0, 7.0])
    return {
        **{lookup.key: rng.choice([None] * 12 + [1, 2, 3, 999]) for lookup in LOOKUPS},
        HEATING.key: rng.choice([None, None, 1, 2, 3, 4, 5, 6, 7, 999]),
        LAND_USE.key: rng.choice([261] * 8 + [266, 266, 260, 246]),
        "parcelid": parcel_id,
        "bathroomcnt": bathrooms,
        "calculatedbathnbr": bathrooms,
        "fullbathcnt": float(math.floor(bathrooms)),
        "bedroomcnt": rng.choice([1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 4.0, 5.0, 8.0]),
        "roomcnt": 0.0,
        "unitcnt": rng.choice([None, 1.0, 2.0]),
        "buildingqualitytypeid": rng.choice([None, 4, 8]),
        "calculatedfinishedsquarefeet": area if rng.random() < 0.99 else 0.0,
        "finishedsquarefeet12": area,
        "lotsizesquarefeet": rng.choice(
            [None, 5000.0, area * 3, area * 4.25, area * 5]
        ),
        "yearbuilt": float(rng.choice([1920, 1970, 2000, *range(1915, 2017, 3)])),
        "latitude": float(round(rng.gauss([34.1e6, 33.7e6, 34.3e6][county], 1e5))),
        "longitude": float(round(rng.gauss([-118.2e6, -117.8e6, -119e6][county], 1e5))),
        "fips": [6037, 6059, rng.choice([6111, 9999])][county],
        "regionidcounty": 7300 + county,
        "regionidcity": rng.choice([400, 400 + rng.randrange(40)]),
        "regionidzip": 500 + rng.randrange(30),
        "censustractandblock": 60370000000000 + rng.randrange(400),
        "rawcensustractandblock": 60370000 + rng.randrange(400) / 1e6,
        "taxvaluedollarcnt": tax_value,
        "landtaxvaluedollarcnt": float(round(tax_value * rng.uniform(0.3, 0.7))),
        "structuretaxvaluedollarcnt": float(round(tax_value * rng.uniform(0.3, 0.7))),
        "taxamount": round(tax_value * rng.uniform(0.01, 0.015), 2),
        "assessmentyear": 2016,
        "propertycountylandusecode": rng.choice(["0100", "010D", "01E3", "012F", ""]),
        "propertyzoningdesc": rng.choice([None] * 5 + EDGE_CASE_TEXTS),
    }


def _random_sale(rng: random.Random, index: int) -> dict:
    sale_date = f"2017-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    return {
        "parcelid": HOT_PARCEL + (rng.randrange(720) if index % 3 else 0),
        "logerror": rng.gauss(0.01, 0.05 if rng.random() < 0.95 else 0.8),
        "transactiondate": sale_date if rng.random() < 0.93 else rng.choice(BAD_DATES),
    }


def _inject_missing_values(
    rng: random.Random, row: dict, table: Table, rate: float
) -> None:
    for name in row:
        if rng.random() < rate:
            row[name] = (
                rng.choice([None, math.nan])
                if table.columns[name] == "double"
                else None
            )
