"""Small test tables built from random combinations of edge-case values. All data is synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import INF, NAN

NAMES = [
    None,
    "",
    " ",
    "Ann Lee",
    "ann lee",
    "LEE, Ann",
    "Straße",
    "Zoë",
    "Zoë",
    "a\nb",
    "🌿",
]
EMAILS = [
    *(
        None,
        "",
        "none",
        "@",
        "a@",
        "a@x.test",
        "A@X.TEST",
        " a@x.test",
        "b@x.test",
        "ab@x.test",
    ),
    *(
        "ba@x.test",
        "aab@x.test",
        "É@x.test",
        "é@x.test",
        "🌿@x.test",
        "a@x.tes",
        "a@x.tesst",
    ),
    *(f"user{n}@y.test" for n in range(40)),
]
DATES = [
    *(
        None,
        "",
        "soon",
        "2021-04-09",
        "2021-4-9",
        "2021-13-45",
        "2021-02-29",
        "2020-02-29",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "12021-01-01",
        " 2021-04-09\n",
    ),
    *(
        "05-06-2021",
        "05/06/2021",
        "5/5/2021",
        "05/5/2021",
        "1/11/2021",
        "11/1/2021",
        "13/06/2021",
    ),
    *("06/13/2021", "31/04/2021", "01/02/0000", "012/1/2021", "04-11-21", "2021/06/17"),
    *(
        "Jun 7 2021",
        "jUNE\t 07  2021",
        "Jun 7, 2021",
        "Sept 7 2021",
        "7 may 2021",
        "7 Mai 2021",
    ),
    *(
        "20210409",
        "2021049",
        "20211301",
        "٢٠٢١-٠٤-٠٩",
        " 2021-04-09",
        "\x0b7 Dec 0987\x0c",
    ),
]
PHONES = [
    *(
        None,
        "",
        "no phone",
        "12-345",
        "0000000000",
        "111-111-1111",
        "5550100123",
        "5550100123\n",
    ),
    *("+99 (555) 010-0123", "555-010-0123 ext. 12", "٥٥٥٠١٠٠١٢٣", "12222222222"),
    *(f"55501002{n:02d}" for n in range(90)),
]
PRICES = [
    *(
        None,
        "",
        "free",
        "t.b.d.",
        ".",
        "-",
        "$1,234.50",
        "-$5.00",
        "$-5",
        "5-",
        "-0.00",
        "Rs.45",
    ),
    *(
        "Rs. 4.50",
        "Rs.12.50",
        "$.50",
        "$7.",
        "1.2.3",
        "2 for $9",
        "98,16 €",
        "($9.50)",
        "1e3",
    ),
    *(
        "10.10",
        "10.10",
        "10.20",
        "10.20",
        "10.50",
        "10.51",
        "9.80",
        "9.79",
        "a-\n7",
        " 3 ",
        "٤٢",
    ),
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        " ",
        "41",
        "41.0",
        "4.1e1",
        "+7",
        "07.",
        ".5",
        "-.5",
        "1E3",
        "12.7",
        "-2.7",
    ),
    "\t8\n",
    *(
        "1,200",
        "7d",
        "1f",
        "NaN",
        "Infinity",
        "0x10",
        "1e999",
        "1e30",
        "-",
        ".",
        "1e",
        "٤٢",
        "1_0",
    ),
]
AGES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.5,
    -5.0,
    30.0,
    31.0,
    44.9,
    120.0,
    120.5,
    999.0,
    1e19,
    2.0**63,
]
BALANCES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -7.125,
    2.675,
    0.005,
    1.25,
    8500.0,
    9000.0,
    9000.004,
    1e15,
]
CURRENCIES = [None, "", "USD", "USD", "INR", "EUR", "GBP", "JPY", "usd", "USD "]
COUNTRIES = [None, "", "US", "IN", "us"]
SCORES = [None, NAN, 0.0, -0.0, 0.5, 0.75]


def build_tables(seed=7):
    """Return a mapping of table names to generated rows."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_ids(n):
        return rng.sample([*range(-10, n - 12), 2**40, 2**40 + 1], n)

    def random_timestamp(days=40):
        return datetime(2024, 12, 23) + timedelta(hours=12 * rng.randrange(2 * days))

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    def random_foreign_key(keys):
        return pick([None, 777_777, *keys])

    contact_variants = [
        tuple(map(pick, (NAMES, EMAILS, DATES, PHONES))) for _ in range(160)
    ]
    contacts = [
        (key, *pick(contact_variants), pick(SCORES), random_timestamp())
        for key in random_ids(300)
    ]
    contact_ids = [row[0] for row in contacts]
    customer_ids = random_ids(80)
    buyer_ids = [*customer_ids[:20], *range(500, 512)]
    update_choices = (NAMES, NUMBER_TEXTS, COUNTRIES, CURRENCIES, NUMBER_TEXTS)

    def make_person(key):
        department = pick(
            [None, "", "Sales", "Sales", "Sales", "Sales", "sales", "Unpaid"]
        )
        salary = pick(
            [None, NAN, INF, 0.0, -5.0, *(rng.uniform(2e4, 9e4) for _ in range(9)), 9e5]
        )
        age = pick([None, NAN, INF, *map(float, range(20, 30))])
        city = pick([None, "", "N/A", "Åre", "Zug", "🌿", "￮"])
        if department == "Unpaid":
            salary, city = pick([None, NAN]), None
        return (key, pick(NAMES), age, salary, department, city, pick(SCORES))

    def make_order(key):
        ordered_at = pick(
            [None, *(random_timestamp(12) for _ in range(8)), random_timestamp(60)]
        )
        received_at = (ordered_at or random_timestamp()) + timedelta(
            hours=pick([0, 12, 24, 36, 100])
        )
        price = pick([pick(PRICES), "10.10", "10.20"])
        item = (
            pick([None, "", "lamp", "Lamp", "tent"]),
            price,
            pick([None, -1, 0, 1, 2, 99, 100]),
        )
        return (key, random_foreign_key(buyer_ids), *item, ordered_at, received_at)

    def make_typed_order(key):
        price = pick([None, NAN, INF, 0.0, -0.004, -0.005, 2.675, 1234567.891, 1e21])
        order_date = pick(
            [
                None,
                datetime(987, 3, 4),
                datetime(2020, 2, 29, 23, 59),
                random_timestamp(),
                random_timestamp(),
            ]
        )
        return (
            key,
            random_foreign_key(range(5)),
            pick([None, "O"]),
            price,
            order_date,
            pick([None, "1-URGENT"]),
        )

    return {
        "people": [make_person(key) for key in random_ids(200)],
        "contacts": contacts,
        "merge_requests": [
            (
                k,
                random_foreign_key(contact_ids[:70]),
                random_foreign_key(contact_ids[:70]),
            )
            for k in random_ids(120)
        ],
        "pair_reviews": [
            (
                k,
                pick(contact_ids),
                pick([777_777, *contact_ids[:20]]),
                pick([None, True, False]),
            )
            for k in random_ids(80)
        ],
        "shop_customers": [
            (k, *map(pick, (NAMES, AGES, COUNTRIES, CURRENCIES, BALANCES)))
            for k in customer_ids
        ],
        "shop_orders": with_duplicates([make_order(key) for key in random_ids(500)]),
        "customer_updates": with_duplicates(
            [
                (
                    k,
                    pick(buyer_ids[:-3]),
                    *map(pick, update_choices),
                    random_timestamp(2),
                    random_timestamp(),
                )
                for k in random_ids(150)
            ]
        ),
        "customer_fixes": [
            (
                k,
                random_foreign_key(customer_ids[:15]),
                pick([None, "Age", *["age", "balance"] * 3]),
                pick(AGES),
            )
            for k in random_ids(100)
        ],
        "action_messages": with_duplicates(
            [
                (k, pick([None, "", "{}", '{"action_type": "done"}']))
                for k in random_ids(20)
            ]
        ),
        "recipe_steps": [],
        "customer": [
            (k, pick(NAMES), pick([None, 3]), pick(BALANCES), None)
            for k in random_ids(60)
        ],
        "orders": [make_typed_order(key) for key in random_ids(250)],
        "lineitem": [
            (
                pick(range(20)),
                pick([None, 1, 2]),
                pick([None, NAN, 1.0]),
                2.0,
                0.0,
                None,
            )
            for _ in range(90)
        ],
    }
