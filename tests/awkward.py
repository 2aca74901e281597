"""Synthetic test data for a small retail chain, covering the edge cases that the schemas allow.

Amounts and days are sampled from short lists so that ties, zero totals and rounding midpoints are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tillwise.models.features import CHURN_FEATURES
from tillwise.models.requests import REQUEST_FIELD_NAMES
from tillwise.sources.schemas import CLASSIFICATIONS

SKEWED_HOUSEHOLD_KEY = 7
DEPARTMENTS = ["GROCERY", "GROCERY ", "A/B", "A B", "UNKNOWN", "CAFÉ", "", None]
COMMODITIES = [
    "MILK",
    "milk",
    "TEA",
    'JAM, "FINE"',
    "ÉCLAIR",
    "OATS\nROLLED",
    "Coupon/x",
    "misc",
    " ",
    None,
]
LEVELS = [
    "Level1",
    "Level2",
    "Level10",
    "Level5",
    "Level 5",
    "Level_5",
    "Unknown",
    "",
    None,
]
CODES = [
    "11",
    "011",
    " 12 ",
    "12.0",
    "13.5",
    "14",
    "1" * 19,
    "-11",
    "1e2",
    "",
    "n/a",
    None,
]


def make_request_features(**overrides: object) -> dict:
    """Build a complete, valid feature record and apply any overrides."""
    record = {
        REQUEST_FIELD_NAMES.get(name, name): "Level1" if name in CLASSIFICATIONS else 2
        for name in CHURN_FEATURES
    }
    return record | overrides


def make_price_payload(*observations: tuple[str, object]) -> str:
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in observations]}
    )


def make_weather_payload(days: list, temperatures: list, precipitation: list) -> str:
    return json.dumps(
        {
            "daily": {
                "time": days,
                "temperature_2m_max": temperatures,
                "precipitation_sum": precipitation,
            }
        }
    )


def generate_edge_case_tables(seed: int, n_baskets: int = 1500) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    households = [*range(-1, 62), None]
    campaigns = [*range(1, 12), 99, None]
    products = [*range(1, 41), 999, None]
    return {
        "fact_transactions": _generate_line_items(rng, n_baskets, products),
        "dim_households": [(key,) for key in range(-1, 58)],
        "dim_demographics": [
            (key, *[choice(LEVELS) for _ in range(6)], None) for key in range(3, 61)
        ],
        "dim_products": [
            (
                key,
                1,
                1,
                choice(DEPARTMENTS),
                None,
                choice(COMMODITIES),
                choice(["S", "s", None]),
                None,
            )
            for key in range(1, 41)
        ],
        "dim_stores": [
            (367, "Home", "007", 33.11, -96.66),
            (1, None, None, 33.11, -96.66),
            (2, "Near", "", 33.15, -96.7),
            (3, "Far", None, 0.0, 0.0),
            (4, "Unplaced", None, None, -96.67),
        ],
        "household_labels": [
            (
                rng.randrange(62),
                choice(["Price Sensitive", "price sensitive", "Other", "常客"]),
            )
            for _ in range(70)
        ],
        "campaign_desc": [
            (20, 1, "TypeC", 1, 700),
            (1, 1, "TypeA", 150, 200),
            (2, 2, "TypeB", 180, 240),
            (3, 3, "TypeC", 360, 380),
            (4, 4, None, 400, 440),
            (5, 5, "typeb ", 690, 760),
            (6, 6, "TypeA", 500, 450),
            (7, 7, "TypeB", 600, None),
            (8, 8, "TypeC", None, 300),
            (9, 9, "TypeA", 10, 40),
            (10, 10, "", 800, 2_000_000_000),
            (11, 11, "TypeB", 620, 620),
            (12, None, "TypeA", 1, 2),
        ],
        "campaign_table": [(choice(households), choice(campaigns)) for _ in range(170)]
        + [(SKEWED_HOUSEHOLD_KEY, campaign) for campaign in campaigns],
        "coupon": [
            (choice(campaigns), choice(CODES), choice(products)) for _ in range(150)
        ],
        "coupon_redempt": [
            (
                choice(households),
                choice([-3, 160, 161, 900, None]),
                choice(CODES),
                choice(campaigns),
            )
            for _ in range(120)
        ]
        * 2,
        "feed_payloads": _generate_payloads(rng),
        "scoring_requests": _generate_requests(rng, households),
    }


def _generate_line_items(
    rng: random.Random, n_baskets: int, products: list
) -> list[tuple]:
    def sample_amount(*choices: str | None) -> Decimal | None:
        choice = rng.choice(choices)
        return choice and Decimal(choice)

    line_items = []
    for basket in range(n_baskets):
        household = (
            SKEWED_HOUSEHOLD_KEY
            if basket % 3 == 0
            else rng.choice([*range(-1, 50), 60, None])
        )
        last_day = 712 if household is None or household % 3 else 640
        day = rng.choice(
            [
                rng.randint(0, last_day),
                rng.randint(0, last_day),
                rng.choice([121, 149, 200, 365]),
            ]
        )
        for _ in range(rng.randint(1, 4)):
            values = (
                household if rng.random() > 0.03 else 8,
                basket,
                rng.choice(products),
                rng.choice([367, 1, 2, 2, 3, 4, 5, None]),
                rng.choice([day] * 8 + [day + 1, day - 30, None]),
                rng.choice([1, 1, 2, 4, 0, -1, None]),
                sample_amount(
                    "0.25", "1.00", "1.00", "2.05", "500.00", "0.00", "-1.00", None
                ),
                sample_amount("0.00", "-0.50", None),
                sample_amount("0.00", "0.00", "-1.00", "1.00", None),
                sample_amount("0.00", None),
            )
            line_items += [values] * rng.choice([1] * 9 + [2])
    rare_cases = [
        (50, None, "5.00"),
        (51, 140, None),
        (52, 140, "-9.00"),
        (53, 0, "0.00"),
    ]
    line_items += [
        (key, -key, 1, 1, day, 1, amount and Decimal(amount), None, None, None)
        for key, day, amount in rare_cases
    ]
    return [(line_id, *values) for line_id, values in enumerate(line_items)]


def _generate_payloads(rng: random.Random) -> list[tuple]:
    months = [
        f"{year}-{month:02d}-01"
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ][10:]

    def generate_cpi_payload(missing_rate: float) -> str:
        values = [
            f"{200 + index * 0.5 + rng.choice([0, 0.0001, 0.25]):.4f}"
            for index in range(len(months))
        ]
        observations = [
            (month, "." if rng.random() < missing_rate else value)
            for month, value in zip(months, values)
        ]
        return make_price_payload(
            *observations,
            ("2023-01-20", "200"),
            ("2023-02-30", "1"),
            ("2023-3-01", "1"),
        )

    def generate_weather_payload(start_day: int, end_day: int) -> str:
        days = [
            str(date(2022, 12, 31) + timedelta(day))
            for day in range(start_day, end_day)
            if day % 50
        ]
        temperatures = [
            rng.choice([31.96, 32, 70.25, 71, 95, 95.04, -0.05, None]) for _ in days
        ]
        return make_weather_payload(
            days, temperatures, [rng.choice([0, 0, 2.5, 2.54, 9, None]) for _ in days]
        )

    payloads = [
        ("cpi_all", "api", generate_cpi_payload(0.2)),
        (
            "cpi_all",
            "api",
            make_price_payload(("2023-06-01", "."), ("2024-02-01", None)),
        ),
        ("cpi_all", "api", generate_cpi_payload(0)[:-30]),
        ("cpi_all", "fallback", generate_cpi_payload(0)),
        ("cpi_food", "api", generate_cpi_payload(0.3)),
        ("cpi_core", "api", '{"error": true}'),
        ("cpi_core", "api", None),
        ("cpi_core", "fallback", generate_cpi_payload(0.1)),
        ("cpi_apparel", "api", make_price_payload()),
        ("cpi_apparel", "fallback", generate_cpi_payload(0)),
        ("weather", "api", generate_weather_payload(-5, 720)),
        ("weather", "api", generate_weather_payload(300, 400)),
        ("weather", "api", make_weather_payload(["2023-06-01"], [50, 60], [0])),
        ("weather", "api", make_weather_payload(["2023-06-02"], ["50"], [0])),
        ("weather", "api", "<html>Bad gateway</html>"),
    ]
    return [
        (payload_id, feed, origin, None, body)
        for payload_id, (feed, origin, body) in enumerate(payloads)
    ]


def _generate_requests(rng: random.Random, households: list) -> list[tuple]:
    def generate_features_json() -> str | None:
        valid = make_request_features(
            total_trips=rng.randint(1, 40), lifetime_spend=rng.randint(0, 9000)
        )
        invalid = [json.dumps(valid | {"F": "high"}), "{}", '{"F": 1', None]
        with_trailing_data = [
            json.dumps(valid) + suffix for suffix in ("}", "} junk", ',"x":1')
        ]
        return rng.choice([json.dumps(valid)] * 9 + invalid + with_trailing_data)

    timestamps = [None, *[datetime(2024, 12, day, tzinfo=UTC) for day in (1, 2, 3)]]
    requests = [
        (
            i,
            rng.choice(timestamps),
            rng.choice(households[-20:]),
            generate_features_json(),
        )
        for i in range(80)
    ]
    return requests + rng.sample(requests, 20)
