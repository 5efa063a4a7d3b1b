"""Small input tables that cover edge cases.

All names and values, including the deliberately malformed lines and predicates, are synthetic test data.
"""

from datetime import date

from tests.support import at
from tillhouse.operators.delivery import SALE_HEADER

FACT = "core.fact_sales"
STAGED = "staging.sales"
SUMMARY = "serving.sales_summary"
JAN = date(2024, 1, 31)
MAR = date(2024, 3, 2)
APR = date(2024, 4, 1)
JUN = date(2024, 6, 30)
TRICKY_REGION = "Cal d'Or\\vei ${env:HOME}"

SALES = [
    (1, MAR, "Velmarca", "Tools", "Drill", 2, 100.0, 0, "Inés"),
    (1, MAR, "Velmarca", "Tools", "Drill", 2, 100.0, 0, "Inés"),
    (1, APR, "Velmarca", "Tools", "Drill", 30, 100.0, 5, "Inés"),
    (2, MAR, "Velmarca", "Tools", 'Saw, "XL"', 1, 2.01, 50, "Inés"),
    (3, JAN, "Velmarca", "Paint", "Primer", 3, 10.0, 100, "Omar"),
    (4, JAN, "South", "Tools", "Drill", -1, 2.01, 50, "Zoë"),
    (5, MAR, "South", "Tools", "Drill", 4, 25.0, None, "Zoë"),
    (6, None, "velmarca ", "Paint", "Primer", 1, 50.0, 0, "Omar"),
    (7, JUN, None, "Paint", "Primer", 1, 1.005, -5, "Omar"),
    (8, JUN, "", "Paint", "Roller", 1, None, 0, ""),
    (9, JUN, "Añurel", "Décor", "Vase 🌿", 12, 0.0, 110, None),
    (10, JUN, "An\N{COMBINING TILDE}urel", "Décor", "Vase 🌿", 1, -0.0, 0, " Omar"),
    (11, APR, "AÑUREL", None, "Vase 🌿", 7, -3.5, 20, "Omar"),
    (12, APR, TRICKY_REGION, "Tools", "Drill", 1, 10000.0, 0, "Zoë"),
    (13, APR, "South", "Garden", "Rake", 1, float("nan"), 0, "Zoë"),
    (14, APR, "South", "Garden", "Rake", 1, float("inf"), 0, "Omar"),
    (15, APR, "South", "Garden", "Rake", 1, 1e17, 0, "Inés"),
    (16, date(1970, 1, 1), "South", "Bulk", "Sand", 2**62, 1000.0, 0, "Inés"),
    (17, date(1970, 1, 1), "East", "Bulk", "Sand", 10**12, 9999.99, 3, "Inés"),
    (18, JAN, "East", "Tools", "Drill", 1, 100.0, 0, "Omar"),
    (19, date(2024, 2, 29), "Even", "Tools", "Drill", 1, 100.0, 0, "Omar"),
    (20, date(2024, 2, 29), "Even", "Tools", "Drill", -1, 100.0, 0, "Zoë"),
    (21, date(2024, 6, 5), "East", "Tools", None, 1, 7.0, 0, "Omar"),
    (None, MAR, "Velmarca", "Tools", "Drill", 1, 5.0, 0, None),
    (None,) * 9,
    (None,) * 9,
]

_GOOD = "1,2024-03-02,Velmarca,Tools,Drill,2,100.00,0,Inés"
FILES = {
    1: [
        SALE_HEADER,
        _GOOD,
        "",
        '2,2024-03-02,"Velmarca",Tools,"Saw, ""XL""","1",2.01,50,Inés',
        '30,2024-06-30, Velmarca,"","""",-3,007,-5,',
        f"31,2024-06-01,{TRICKY_REGION},Tools,Drill,1,99999999999999999999,0,Zoë",
        ",,,,,,,,",
    ],
    2: ["\N{BYTE ORDER MARK}" + SALE_HEADER, _GOOD, _GOOD],
    3: [SALE_HEADER],
    4: [_GOOD, _GOOD],
    5: [
        SALE_HEADER,
        "32,2024-06-02,South,Tools,Drill,1,1.5,0,Zoë",
        SALE_HEADER,
        "1,2024-02-30,South,Tools,Drill,1,1,0,Zoë",
        "1,0000-01-01,South,Tools,Drill,1,1,0,Zoë",
        "1,2024-3-2,South,Tools,Drill,two,1,0,Zoë",
        "1,2024-03-02,South,Tools,Drill,2.5,1,0,Zoë",
        "1,2024-03-02,South,Tools,Drill, 2,1,0,Zoë",
        "1,2024-03-02,South,Tools,Drill,٢,1,0,Zoë",
        "9223372036854775808,2024-03-02,South,Tools,Drill,1,1,0,Zoë",
        "-9223372036854775808,2024-03-02,South,Tools,Drill,1,1,0,Zoë",
        "1,2024-03-02,South,Tools,Drill,1,1e3,0,Zoë",
        "1,2024-03-02,South,Tools,Drill,1,.5,0,Zoë",
        "1,2024-03-02,South,Tools,Drill,1,1,10%,Zoë",
        '1,2024-03-02,South,Tools,5" nail,1,1,0,Zoë',
        '1,2024-03-02,South,Tools,"Drill"s,1,1,0,Zoë',
        "1,2024-03-02,South,Tools,Drill,1,1,0",
        "1,2024-03-02,South,Tools,Drill,1,1,0,Zoë,",
        '1,2024-03-02,South,Tools,Drill,1,1,0,"Zoë',
    ],
    6: [
        'seller,"sale_id",note,note,,quantity',
        "Omar,40,a,b,,3",
        "Omar,x,a,b,,3",
        "Omar,41",
    ],
    7: ["sale_id,region,region", "1,a,b"],
    8: [SALE_HEADER.replace(",", ";"), _GOOD.replace(",", ";")],
    9: ["", _GOOD],
    10: ['sale_id,"region', "1,a"],
}
LINES = [
    (file_id, line_number, text)
    for file_id, lines in FILES.items()
    for line_number, text in enumerate(lines, 1)
]
LINES.append((11, 2, _GOOD))

_NOTHING = (None,) * 8
CORRECTIONS = [
    (1, at("07-02 00:00"), "delete", 3, *_NOTHING),
    (
        2,
        at("07-01 00:00"),
        "upsert",
        1,
        JUN,
        "South",
        "Tools",
        "Drill",
        1,
        9.99,
        0,
        "Zoë",
    ),
    (
        3,
        at("07-01 00:00"),
        "upsert",
        1,
        None,
        "West",
        "Tools",
        "Drill",
        1,
        8.88,
        0,
        "Zoë",
    ),
    (
        3,
        at("07-01 00:00"),
        "upsert",
        1,
        None,
        "West",
        "Tools",
        "Drill",
        1,
        8.88,
        0,
        "Zoë",
    ),
    (4, at("07-01 00:00"), "delete", 999, *_NOTHING),
    (
        5,
        at("07-01 00:00"),
        "upsert",
        50,
        date(2024, 7, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    (6, at("07-09 00:00"), "Delete", 2, *_NOTHING),
    (7, at("07-09 00:00"), None, 2, *_NOTHING),
    (8, at("07-09 00:00"), "delete", None, *_NOTHING),
    (
        9,
        at("07-01 00:00"),
        "upsert",
        18,
        JAN,
        "East",
        "Tools",
        "Drill",
        1,
        100.0,
        0,
        "Omar",
    ),
    (
        10,
        at("07-01 00:00"),
        "upsert",
        4,
        JAN,
        "South",
        "Tools",
        "Drill",
        -1,
        None,
        50,
        "Zoë",
    ),
    (
        11,
        at("07-01 00:00"),
        "upsert",
        3,
        JAN,
        "Velmarca",
        "Paint",
        "Primer",
        9,
        10.0,
        0,
        "Omar",
    ),
]

ACCOUNTS = [
    ("analyst", "Analyst", "analyst", "Velmarca"),
    ("quoted", None, "analyst", TRICKY_REGION),
    ("homeless", None, "analyst", None),
    ("blank", None, "analyst", ""),
    ("engineer", "Engineer", "engineer", None),
    ("loader", None, "engineer", "South"),
    ("intern", None, "intern", "South"),
    ("shouting", None, "ANALYST", "South"),
    ("unknown", None, None, None),
]

_HELD = {
    "analyst": "*:JOB_USER core:READER serving:READER",
    "quoted": "*:JOB_USER serving:WRITER",
    "engineer": "*:JOB_USER core:READER staging:WRITER staging:READER",
    "loader": "*:JOB_USER staging:WRITER",
    "intern": "*:JOB_USER core:READER",
    "dormant": "core:READER core:READER",
    "manager": "*:JOB_USER core:WRITER serving:READER",
    "dashboard": "*:JOB_USER core:READER serving:READER staging:READER",
    "misgranted": "*:JOB_USER *:READER core:JOB_USER core:reader",
}
GRANTS = [
    (principal, *grant.split(":"))
    for principal, grants in _HELD.items()
    for grant in grants.split()
]

GRANT_REQUESTS = [
    (1, at("03-02 10:00"), "intern", "serving", "READER"),
    (1, at("03-02 10:00"), "intern", "serving", "READER"),
    (2, at("03-01 10:00"), "analyst", "core", "READER"),
    (3, at("03-01 10:00"), "", "core", "READER"),
    (4, at("03-01 10:00"), None, "core", "READER"),
    (5, at("03-01 10:00"), "intern", "*", "READER"),
    (6, at("03-01 10:00"), "intern", "archive", "READER"),
    (7, at("03-01 10:00"), "intern", "core", None),
    (8, at("03-02 10:00:00.000001"), "dormant", "*", "JOB_USER"),
    (9, at("03-01 10:30"), "intern", "serving", "READER"),
]

CATALOG = [
    (STAGED, "staging", "table", []),
    (FACT, "core", "table", None),
    (SUMMARY, "serving", "view", [FACT, FACT, None]),
    ("core.listing", "core", "table", ["core.dropped"]),
    ("serving.constant", "serving", "view", None),
    ("serving.diamond", "serving", "view", [SUMMARY, FACT, "serving.chain_0"]),
    ("serving.chain_0", "serving", "view", [STAGED]),
    *[
        (f"serving.chain_{n}", "serving", "view", [f"serving.chain_{n - 1}"])
        for n in range(1, 6)
    ],
    ("serving.orphan", "serving", "view", ["core.dropped"]),
    ("serving.mirror", "serving", "view", ["serving.mirror"]),
    ("serving.ping", "serving", "view", ["core.pong"]),
    ("core.pong", "core", "view", ["serving.ping", FACT]),
    ("serving.above_cycle", "serving", "view", ["serving.ping"]),
    ("serving.both", "serving", "view", ["serving.mirror", "serving.orphan"]),
]

READS = [
    (1, at("03-01 10:00"), "intern", SUMMARY, "allowed"),
    (1, at("03-01 10:00"), "intern", SUMMARY, "allowed"),
    (2, at("03-01 11:00"), "intern", FACT, None),
    (3, at("03-01 11:30:00.000001"), "intern", None, "denied"),
    (4, at("03-01 10:00"), "dormant", FACT, "allowed"),
    (5, at("03-01 23:59:59.999999"), "analyst", FACT, "allowed"),
    (6, at("03-02 00:00"), "analyst", FACT, "allowed"),
    (7, at("03-02 00:00"), "analyst", "serving.diamond", "allowed"),
    (8, at("03-03 09:00"), "analyst", "serving.above_cycle", "allowed"),
    (9, at("03-03 09:00"), "analyst", "serving.both", "allowed"),
    (10, at("03-03 09:00"), "Analyst", "serving.chain_5", "allowed"),
    (11, at("03-03 09:00"), None, FACT, "allowed"),
    (12, at("03-03 09:00"), "misgranted", FACT, "allowed"),
    (13, at("01-01 00:00"), "manager", FACT, None),
    (14, at("06-30 00:00"), "manager", FACT, None),
    (15, at("06-30 00:00"), "engineer", FACT, None),
    (16, at("06-30 00:00"), "engineer", "core.listing", "denied"),
    (17, at("06-30 00:00"), "dashboard", "serving.chain_5", "allowed"),
    (18, at("06-30 00:00"), "dashboard", "core.missing", "allowed"),
    (19, at("06-30 00:00"), "quoted", "serving.ping", "allowed"),
    (20, at("03-01 10:30"), "intern", SUMMARY, "allowed"),
]

POLICIES = [
    (FACT, "one_region", ["analyst", None, "analyst"], "region = 'Velmarca'"),
    (FACT, "all_rows", ["engineer", "ghost"], "TRUE"),
    (
        FACT,
        "large_or_decor",
        ["manager", "dashboard"],
        "category = 'Décor' OR total >= 1000",
    ),
    (
        FACT,
        "tools",
        ["manager", "dormant", "loader"],
        "Category in ('Tools') and NOT (region like 'Cal d''Or%')",
    ),
    (FACT, "broken", ["intern", "analyst"], "territory = 'South'"),
    (FACT, "nobody", None, "region IS NULL"),
    (FACT, "no_one", [], "region IS NULL"),
    (
        FACT,
        "nulls",
        [None],
        "sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'",
    ),
    (STAGED, "all_rows", ["engineer"], "total > 5"),
]

INVALID_PREDICATES = [
    "",
    "region =",
    "quantity + 1",
    "rand() < 0.5",
    "SUM(total) > 100",
    "territory = 'Velmarca'",
    "region = 'Velmarca') OR (TRUE",
    "region IN (SELECT region FROM core.missing)",
]
POLICY_CHANGES = [
    (
        1,
        at("07-03 00:00"),
        FACT,
        "one_region",
        ["analyst", "intern"],
        "region = 'South'",
    ),
    (
        2,
        at("07-03 00:00"),
        FACT,
        "one_region",
        ["intern", None, "analyst"],
        "category = 'Tools'",
    ),
    (
        2,
        at("07-03 00:00"),
        FACT,
        "one_region",
        ["intern", None, "analyst"],
        "category = 'Tools'",
    ),
    (3, at("07-01 00:00"), FACT, "tools", None, "FALSE"),
    (4, at("07-01 00:00"), "core.listing", "tools", [], "TRUE"),
    (5, at("07-01 00:00"), SUMMARY, "on_view", ["analyst"], "TRUE"),
    (6, at("07-01 00:00"), "core.missing", "nowhere", ["analyst"], "region ="),
    (7, at("07-01 00:00"), None, "no_table", ["analyst"], "TRUE"),
    (8, at("07-01 00:00"), FACT, None, ["analyst"], "TRUE"),
    (9, at("07-09 00:00"), FACT, "all_rows", ["analyst"], None),
    *[
        (10 + n, at("07-09 00:00"), FACT, "all_rows", [], predicate)
        for n, predicate in enumerate(INVALID_PREDICATES)
    ],
    (30, at("07-02 00:00"), FACT, "one_region", ["analyst"], "TRUE"),
]

TABLES = {
    "staged_sales": SALES,
    "csv_lines": LINES,
    "sale_corrections": CORRECTIONS,
    "service_accounts": ACCOUNTS,
    "layer_grants": GRANTS,
    "grant_requests": GRANT_REQUESTS,
    "catalog_objects": CATALOG,
    "read_requests": READS,
    "row_policies": POLICIES,
    "policy_changes": POLICY_CHANGES,
}
