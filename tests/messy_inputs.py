"""Generate small, random input tables with as much dirty data as the schemas allow.

All values, including the corrupted text, are synthetic. They are sampled from narrow ranges so
that duplicates, ties and conflicts are common.
"""

import datetime as dt
import random

from screenledger.plans.shared_sql import EXTRACTED_ON

# The last two sort differently by code point than by UTF-16 code unit.
TAGS = [
    "T-1",
    "t-1",
    " T-1",
    "T-2",
    "T-12",
    "T-21",
    "T–2",
    "T-é",
    "T-É",
    "",
    "  ",
    "T-ｚ",
    "T-😀",
]
MISTYPED_TAGS = [
    "T-",
    "T-3",
    "T2",
    "t-122 ",
    " T-2",
    "T-😁",
    'the 55" one, left',
    "x" * 300,
]
IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 2**40]
SITES = [-1, 0, 10, 11, 12, 13, 2**35]
FEED_TYPES = ["LMP", "LMP", "AMP", "AMP", "OTHER", "lmp", ""]
STATUSES = ["Installed"] * 6 + ["Removed", "In Stock", "installed", ""]
PRODUCTS = ["Waiting Room Screen"] * 8 + ["Guest Router", "waiting room screen"]
KINDS = [
    "LinuxMediaPlayer",
    "AndroidMediaPlayer",
    "MediaPlayer",
    "MediaPlayerDock",
    "Tablet",
]
CSV_DATES = [
    "12/3/2020",
    "11/05/2020",
    "2/29/2020",
    "2/29/2021",
    "0/1/2020",
    "1/1/20",
    " 1/1/2020",
]
CSV_NUMBERS = ["1", "002", "3", "4", "", "7.0E+07", "-1", "9" * 18, "9" * 19, "٣"]


def generate_messy_tables(seed, days=75):
    """Generate rows for every input table, covering the last `days` days and a few future ones."""
    rng = random.Random(seed)
    dates = [EXTRACTED_ON - dt.timedelta(days=offset) for offset in range(days, -4, -1)]

    def choice_or_null(values, null_rate=0.1):
        return None if rng.random() < null_rate else rng.choice(values)

    def random_timestamp(day):
        times = [
            dt.time.min,
            dt.time(6),
            dt.time(6, 59, 59, 999999),
            dt.time(7),
            dt.time.max,
        ]
        return day and dt.datetime.combine(day, rng.choice(times))

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def mutate_states(states, choices, rate):
        for state in states:
            for index, values in enumerate(choices):
                if rng.random() < rate:
                    state[index] = choice_or_null(values)
        return states

    feed = []
    feed_choices = (TAGS, IDS, SITES, FEED_TYPES)
    device_states = mutate_states([[None] * 4 for _ in range(16)], feed_choices, 1)
    offline_indices = set()
    for day in dates:
        offline_indices ^= {
            index for index in range(len(device_states)) if rng.random() < 0.25
        }
        mutate_states(device_states, feed_choices, 0.03)
        if rng.random() < 0.08:
            continue
        for index in sorted(offline_indices):
            delay = dt.timedelta(days=rng.choice([0] * 12 + [-2, -1, 1, 3, 4, 30]))
            feed.append(
                (
                    choice_or_null([day], 0.02),
                    *device_states[index],
                    random_timestamp(day + delay),
                )
            )

    history = []
    history_choices = (SITES, TAGS, STATUSES, PRODUCTS)
    ams_ids = [*IDS, *rng.sample(IDS, 2), None]
    asset_states = mutate_states([[None] * 4 for _ in ams_ids], history_choices, 1)
    start_dates = [rng.choice([dates[0], rng.choice(dates)]) for _ in ams_ids]
    for day in dates:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            exported_at = random_timestamp(day)
            mutate_states(asset_states, history_choices, 0.03)
            history += [
                (exported_at, ams_id, *state)
                for ams_id, state, start_date in zip(ams_ids, asset_states, start_dates)
                if day >= start_date and rng.random() < 0.95
            ]

    def random_csv_line():
        fields = [
            rng.choice(TAGS[:4] + MISTYPED_TAGS[-2:] + [""]),
            rng.choice(CSV_DATES),
        ]
        fields += rng.choices(CSV_NUMBERS, k=rng.choice([1] * 8 + [0, 2]))
        quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
        return rng.choice([",".join(fields), ",".join(quoted)] * 10 + ["", '"'])

    return {
        "issue_daily": add_duplicates(feed),
        "assets_history": add_duplicates(history),
        "assets": add_duplicates(
            [(choice_or_null(IDS + [99]), choice_or_null(STATUSES)) for _ in range(18)]
        ),
        "accounts": add_duplicates(
            [
                (
                    choice_or_null(SITES),
                    choice_or_null([0, 1, 4, 5, 10, 99]),
                    choice_or_null(SITES + [99]),
                )
                for _ in range(12)
            ]
        ),
        "asset_registry": add_duplicates(
            [(choice_or_null(TAGS), choice_or_null(range(7))) for _ in range(18)]
        ),
        "sku": [(0, 1), (1, 2), (2, 2), (3, 3), (4, 9), (5, None)],
        "sku_type": [(1, "LINUX_MEDIA_PLAYER"), (2, "ANDROID_MEDIA_PLAYER"), (3, None)],
        "cases": [
            (
                case_number,
                choice_or_null(SITES + [99]),
                random_timestamp(rng.choice(dates)),
                random_timestamp(choice_or_null(dates, 0.3)),
                choice_or_null(["no picture", "CABLE loose", "", "señal perdida"]),
                choice_or_null(["power", "network", ""], 0.2),
            )
            for case_number in range(40)
        ],
        "closed_case_export": add_duplicates(
            [
                (
                    choice_or_null(TAGS + MISTYPED_TAGS),
                    choice_or_null(dates),
                    choice_or_null(range(44)),
                )
                for _ in range(200)
            ]
        ),
        "export_lines": [
            (f"desk{desk}.csv", line_no, dates[-desk // 2], random_csv_line())
            for desk in range(1, 5)
            for line_no in range(1, 60)
        ],
        "clinics": [(clinic_id, choice_or_null(SITES)) for clinic_id in range(9)],
        "devices": [
            (
                device_id,
                choice_or_null("abcdefghij"),
                choice_or_null(TAGS + MISTYPED_TAGS),
                choice_or_null(KINDS),
                choice_or_null(range(11)),
            )
            for device_id in range(25)
        ],
    }
