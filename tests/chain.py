"""Test data for a fictional retail chain. All stores, amounts and malformed files are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_FRIDAY = date(2020, 10, 2)
WEEKS = 135
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MEASURES = ("temperature", "fuel_price", "cpi", "unemployment", "promo_spend")

ID = pa.int64()
NUMBER = pa.float64()
TEXT = pa.string()
MOMENT = pa.timestamp("us")
SCHEMAS = {
    "dept_sales": pa.schema(
        dict.fromkeys(["sale_id", "store_id", "dept_id"], ID)
        | {"week_date": pa.date32(), "weekly_sales": NUMBER}
        | {"is_holiday": pa.bool_(), "received_at": MOMENT}
    ),
    "store_covariates": pa.schema(
        {"reading_id": ID, "store_id": ID, "week_date": pa.date32()}
        | dict.fromkeys(MEASURES, NUMBER)
        | {"is_holiday": pa.bool_(), "received_at": MOMENT}
    ),
    "stores": pa.schema(
        {"store_id": ID, "store_name": TEXT, "store_format": TEXT, "floor_area": ID}
    ),
    "csv_files": pa.schema(
        {
            "file_id": ID,
            "drop_id": ID,
            "file_name": TEXT,
            "received_at": MOMENT,
            "content": TEXT,
        }
    ),
}


def friday_of_week(week):
    return FIRST_FRIDAY + timedelta(weeks=week)


def as_table(name, rows):
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_tables(output_dir, tables):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else as_table(name, rows)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _random_received_at(rng, week):
    delay_days = rng.choice([1, 2, 2, 3, 3, 3, 8, 29, 60, -2])
    return datetime.combine(
        friday_of_week(week), time(rng.choice([0, 2, 23]), 30)
    ) + timedelta(delay_days)


def make_sale(rng, store, dept, week):
    base_sales = 400 * store + 900 * dept
    seasonality = 1 + 0.3 * math.sin(2 * math.pi * (week + 9 * dept) / 52)
    is_holiday = week % 52 in (8, 12)
    amount = round(
        base_sales * seasonality * (1.4 if is_holiday else 1) * rng.gauss(1, 0.1), 2
    )
    row = {
        "store_id": store,
        "dept_id": dept,
        "week_date": friday_of_week(week),
        "weekly_sales": amount,
    }
    return row | {
        "is_holiday": is_holiday,
        "received_at": _random_received_at(rng, week),
    }


def make_reading(rng, store, week):
    row = {
        "store_id": store,
        "week_date": friday_of_week(week),
        "is_holiday": week % 52 in (8, 13),
    }
    values = {name: round(rng.uniform(1, 99), 2) for name in MEASURES}
    return row | values | {"received_at": _random_received_at(rng, week)}


def _shuffle_and_inject_nulls(rng, rows, id_column, null_fraction, columns):
    """Shuffle rows, assign ids, and set one column to null or NaN in about `null_fraction` of them."""
    rng.shuffle(rows)
    for row_id, row in enumerate(rows, start=1):
        row[id_column] = row_id
        if rng.random() < null_fraction:
            column = rng.choice(columns)
            row[column] = (
                rng.choice([None, math.nan]) if isinstance(row[column], float) else None
            )
    return rows


def _generate_sales(rng):
    series_weeks = {
        (store, dept): range(WEEKS) for store in (1, 2, 3, 4, 5) for dept in (1, 2)
    }
    series_weeks |= {
        (2, 3): range(52),
        (2, 4): range(80, 133),
        (3, 5): range(103),
        (3, 6): range(9, 113),
    }
    series_weeks |= {
        (1, 7): [*range(60), *range(75, WEEKS)],
        (6, 1): range(WEEKS),
        (1, 9): [7],
    }
    series_weeks |= {(3, 10): range(40, WEEKS), (3, 11): range(70, WEEKS)}
    rows = [
        make_sale(rng, *series, week)
        for series, weeks in series_weeks.items()
        for week in weeks
    ]
    rows += [
        make_sale(rng, 2, 8, week) | {"weekly_sales": 1234.1} for week in range(WEEKS)
    ]
    rows += [
        make_sale(rng, 1, 1, rng.choice([70, rng.randrange(WEEKS)])) for _ in range(700)
    ]
    rows += [
        make_sale(rng, 2, 1, 90) | {"store_id": None, "dept_id": None}
        for _ in range(60)
    ]
    rows += [dict(row) for row in rng.sample(rows, 20)]
    for row in rng.sample(rows[:1000], 12):
        row["week_date"] += timedelta(rng.randrange(1, 6))
        row["weekly_sales"] *= rng.choice([0, -0.5, 6])
    rows += [make_sale(rng, 3, 1, 5) | {"week_date": None} for _ in range(3)]
    return _shuffle_and_inject_nulls(
        rng, rows, "sale_id", 0.015, SCHEMAS["dept_sales"].names[1:6]
    )


def _generate_readings(rng):
    rows = [
        make_reading(rng, store, week)
        for store in (1, 2, 3, 4, 5, 7)
        for week in range(WEEKS + 6)
    ]
    rows = rng.sample(rows, len(rows) - 10)
    rows += [make_reading(rng, 2, 100) for _ in range(90)]
    rows += [make_reading(rng, 1, week) for week in (70, WEEKS - 1, WEEKS, WEEKS + 2)]
    rows += [
        make_reading(rng, 3, 5) | {"week_date": None},
        make_reading(rng, 1, 90) | {"store_id": None},
    ]
    return _shuffle_and_inject_nulls(
        rng, rows, "reading_id", 0.1, [*MEASURES, "is_holiday"]
    )


STORES = [
    (1, 'Web "shop", Ålesund', "web", 10),
    (2, "x" * 5000, " Market", 900),
    (3, "", "", 0),
    (4, "No area", "market", None),
    (6, "No readings", "kiosk", 20),
    (8, "No sales", "hyper", 9000),
]

SALES_HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"
# Synthetic CSV lines: valid ones first, then a range of deliberately malformed ones.
MALFORMED_SALES_LINES = [
    *("1,1,2023-05-05,10.5,TRUE", "1,1,2023-05-05,10.5,TRUE", "1,1,2023-05-05,NA,yes"),
    *(
        '"+1","02","2023-05-12","-.5E+2"," yes"',
        "1,2,2023-05-19,7.,Y",
        ",N/A,null,NULL,NaN",
    ),
    *(
        "1,1,2023-05",
        "1,1,2023-05-05,1,1,1",
        '1,1,2023-05-05,1,"a"b',
        '1,1,2023-05-05,1,a"',
        " ",
    ),
    *("1.0,1,2023-05-05,1,1", " 1,1,bad,bad,1", "9223372036854775808,1,2023-05-05,1,1"),
    *(
        "\N{ARABIC-INDIC DIGIT ONE},1,2023-05-05,1,1",
        "-9223372036854775808,1,2023-05-05,1,1",
    ),
    *(
        "1,1,2023-02-29,x,1",
        "1,1,2023-5-5,1,1",
        "1,1,2023-05-05 00:00,1,1",
        "1,1,0000-01-01,1,1",
    ),
    *("1,1,2023-05-05,1d,1", "1,1,2023-05-05,Infinity,1", '1,1,2023-05-05,"1,000",1'),
    *(
        "1,1,2023-05-05,.,1",
        "1,1,2023-05-05,nan,1",
        "1,1,2023-05-05,1\r,1",
        "",
        SALES_HEADER,
    ),
]


def _generate_raw_files(rng):
    def make_sales_csv(store):
        rows = (
            make_sale(rng, store, dept, week)
            for dept in range(1, 9)
            for week in range(WEEKS)
        )
        return "".join(
            map("\n{week_date},{weekly_sales},{dept_id},{store_id}".format_map, rows)
        )

    def make_covariates_csv(store):
        rows = (make_reading(rng, store, week) for week in range(WEEKS + 2))
        return "".join(
            map("\r\n{store_id},{week_date},{cpi},{promo_spend}".format_map, rows)
        )

    long_name = '"' + 'a, ""b"" ' * 4000 + '"'
    files_by_drop = {
        1: [
            ("train.csv", "Date,weekly_sales,Dept,Store" + make_sales_csv(20)),
            (
                "features.csv",
                f"{BYTE_ORDER_MARK}Store,Date,CPI,Promo_Spend"
                + make_covariates_csv(20)
                + "\r\n",
            ),
            (
                "stores.csv",
                f'"Store","Name","Format","Area"\n20,{long_name},web,5\n20,b,web,4\n',
            ),
        ],
        2: [
            (
                "train.csv",
                "\r\n".join(
                    [BYTE_ORDER_MARK, "", SALES_HEADER, *MALFORMED_SALES_LINES]
                ),
            ),
            (
                "features.csv",
                "Date,Store,CPI,CPI,Dept\n2022-02-04,1,1,2,x\n2022-02-04,1,,3,\n,,,,",
            ),
            (
                "stores.csv",
                'Area,Store,Name\n7,1, pad \n7,1,é\nNA,1,z\n1,,x\n1e3,2,x\n"",3,"NA"',
            ),
            ("notes.txt", "Store\n1"),
        ],
        3: [
            (
                "train.csv",
                "weekly_sales,Store,Dept,Date,Weekly_Sales\nx,1,1,2020-10-09,\n",
            ),
            ("features.csv", None),
            ("Stores.csv", "Store\n5"),
        ],
        4: [
            ("train.csv", "Store,Dept,Date\n1,1,2023-05-05"),
            ("features.csv", f"{BYTE_ORDER_MARK}\r\n\n"),
        ],
        5: [
            ("train.csv", SALES_HEADER),
            ("features.csv", "Store,Date"),
            ("stores.csv", 'Store,"'),
        ],
        6: [
            ("stores.csv", "Store,Area\n9,1"),
            ("stores.csv", ""),
            ("features.csv", "Store, Date"),
        ],
    }
    file_entries = [
        (drop_id, *file) for drop_id, files in files_by_drop.items() for file in files
    ]
    rows = [
        dict(
            zip(
                SCHEMAS["csv_files"].names,
                (file_id, drop_id, name, datetime(2024, 4, 9 - drop_id), content),
            )
        )
        for file_id, (drop_id, name, content) in enumerate(file_entries, start=1)
    ]
    return rows + [rows[0], rows[3], rows[3]]


def make_edge_case_tables():
    """Build input tables that cover edge cases.

    Includes null keys, NaN, duplicates, gaps, short and constant series, hot keys and malformed
    files.
    """
    rng = random.Random(7)
    return {
        "dept_sales": _generate_sales(rng),
        "store_covariates": _generate_readings(rng),
        "stores": [dict(zip(SCHEMAS["stores"].names, store)) for store in STORES],
        "csv_files": _generate_raw_files(rng),
    }
