"""Edge-case rows to append to the smallest tables. All rows, including the malformed ones, are synthetic."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a,"b"\\',
    "two\nlines",
    "#hash",
    "Ünï 😀",
    "～",
    "null",
    '"',
    "\\N",
    "a\r\nb",
]
NUMBERS = "1, 2, 3, 4, 5, 6, 0.5"
BASE_UNIT = {
    "age": 30,
    "educ": 9,
    "black": 0,
    "hispan": 0,
    "married": 0,
    "nodegree": 1,
    "re75": 0.0,
    "re78": 5.0,
}
BASE_SITE = {
    "station": "ODD",
    "latitude": -0.5,
    "longitude": 180.0,
    "elevation": -999.9,
    "tmax": 1.0,
}

# Each entry specifies only the columns to override in a copy of the table's first row.
EDGE_CASE_OVERRIDES = {
    "tmax_readings": [
        *[
            BASE_SITE | {"obs_date": date(year, 12, 31), "tmax": year / 100}
            for year in (1976, 1996, 2017)
        ],
        *[
            BASE_SITE | {"obs_date": date(year, 1, 1), "tmax": year - 1990.0}
            for year in (1977, 1997, 2018)
        ],
        *[
            {name: value}
            for name in ("latitude", "longitude", "elevation", "tmax")
            for value in (nan, -inf, None)
        ],
        *[
            {"station": text, "obs_date": date(year, 6, 1)}
            for text in EDGE_CASE_TEXTS
            for year in (1980, 2000)
        ],
        {"station": None},
        {"obs_date": None},
        {"latitude": 1e30},
    ],
    "property_tax": [
        *[{"legal_description": text, "street_name": text} for text in EDGE_CASE_TEXTS],
        {"current_land_value": 2**55, "year_built": -5},
        {
            "legal_type": "LAND",
            "property_postal_code": "V6A",
            "year_built": 1900,
            "current_land_value": -7,
        },
        {
            "legal_type": None,
            "year_built": None,
            "current_land_value": None,
            "previous_land_value": None,
        },
    ],
    "listings": [
        *[
            {"shop": shop, "title": "Twin lamp", "manufacturer": None, "price": nan}
            for shop in "aabbc"
        ],
        *[
            {"shop": shop, "title": title, "manufacturer": "NaN"}
            for shop in "ab"
            for title in (None, "", "nan !")
        ],
        {"shop": "a", "title": "lamp", "manufacturer": "", "same_as": [None, "nobody"]},
        {
            "shop": "b",
            "title": "𝒜 ½ É_x 😀",
            "manufacturer": None,
            "same_as": ["odd0", "odd0", "odd5"],
        },
        {"shop": "a", "title": "é_X-½", "manufacturer": "𝒜", "price": inf},
    ],
    "search_log": [
        {"json_line": line}
        for line in [
            None,
            "null",
            '[{"search_ui": "A", "search_count": 1}]',
            '{"search_ui": "A", "search_count": 1} trailing',
            '{"search_ui": "A", "search_count": 1}{"uid": 2}',
            '{"search_ui": "A", "search_count": 1.0, "uid": "7", "course": 12}',
            '{"search_ui": "B", "search_count": 9223372036854775808, "is_instructor": "true"}',
            ' {"search_ui": "\\u0042", "search_count": 4000000000, "extra": {"uid": 3}, "is_instructor": 1} ',
            '{"Search_UI": "A", "search_count": 1, "uid": [1], "course": ""}',
        ]
    ],
    "job_training": [
        *[
            BASE_UNIT | {"treat": treat, "re74": re74}
            for treat in (0, 1, 1, 2)
            for re74 in (nan, None, inf, -0.0)
        ],
        *[
            BASE_UNIT | {"treat": treat, "re74": 900_000.0 + offset}
            for treat, offset in ((0, 0), (1, 1000), (1, -1000), (0, 2001))
        ],
        BASE_UNIT | {"treat": 0, "re74": 0.0},
        BASE_UNIT | {"treat": 0, "re78": nan},
    ],
    "connection_logs": [
        {"features": text}
        for text in [
            None,
            "",
            "[]",
            *[
                f"['HTTP', '', {NUMBERS}, {last_value}]"
                for last_value in (
                    "'+1e-3'",
                    ".5",
                    "5.",
                    "1e999",
                    "1d",
                    "0x10",
                    "inf",
                    "1, 2",
                    "1\n",
                )
            ],
            f"['we\"ird,', ' tcp', {NUMBERS}, -0]",
        ]
    ],
    "graph_edges": [
        *[
            {"network": name, "src": -1, "dst": 2**62 + 1}
            for name in ("", "01", "a/b=c", "Power", "power", "friends")
        ],
        *[
            {"network": "power", "src": src, "dst": dst}
            for src, dst in ((None, 1), (None, None), (7, 7), (2**62 + 1, -1))
        ],
    ],
    "forest_cover": [
        {"cover_type": 2},
        {"cover_type": None},
        {"slope": None},
        {"soil_type_40": None},
        {"slope": -400},
    ],
    "order_products": [
        {
            "user_id": -1,
            "order_id": 1,
            "product_name": None,
            "aisle_id": None,
            "department": None,
            "reordered": None,
        },
        *[
            {"user_id": -2, "order_id": 1, "product_name": name, "aisle_id": aisle}
            for name, aisle in (("😀", 10), ("～", 9))
        ],
        *[
            {"user_id": -3, "order_id": order, "product_name": ""}
            for order in (1, 2, 3)
        ],
        {
            "user_id": -3,
            "order_id": 4,
            "product_name": "Banana",
            "order_time": datetime(2019, 12, 29),
        },
        {
            "user_id": -2,
            "order_id": 5,
            "product_name": "Banana",
            "order_time": datetime(2019, 12, 1),
        },
    ],
    "city_features": [
        *[
            {"birth_place_count": value, "population": value}
            for value in (nan, inf, None)
        ],
        {"city_name": "tab\tand\nbreak", "elevation": -inf},
    ],
    "embeddings": [
        {"embedding": vector}
        for vector in (
            None,
            [],
            [nan, None],
            [inf, 0.25, -1.0, 0.25],
            [0.0] * 30 + [1.0],
        )
    ],
    "faculty_pages": [
        {"html": html}
        for html in (None, "", "<![broken <h1", "</div></p><div class=faculty-list")
    ],
    "customer": [{}],
    "orders": [
        {"o_custkey": None},
        {"o_totalprice": nan, "o_orderdate": None},
        {"o_custkey": -9},
    ],
    "lineitem": [
        {},
        {"l_orderkey": -99},
        {"l_quantity": inf, "l_partkey": None},
        {"l_partkey": -3, "l_linenumber": -1},
    ],
    "documents": [{"text": text} for text in (None, *EDGE_CASE_TEXTS)] + [{}],
    "benchmark": [],
    "part": [],
    "nation": [],
    "elevation_grid": [],
}
TABLES_WITHOUT_KEY = {"tmax_readings", "property_tax", "graph_edges", "lineitem"}


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    """Copy tables from ``source_dir`` to ``target_dir``, appending edge-case rows (with new IDs in keyed tables)."""
    for name, overrides in EDGE_CASE_OVERRIDES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [table.slice(0, 1).to_pylist()[0] | override for override in overrides]
        for i, row in enumerate(rows if name not in TABLES_WITHOUT_KEY else []):
            row[table.column_names[0]] = f"odd{i}" if name == "listings" else -1 - i
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows, table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")
