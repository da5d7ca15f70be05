"""Small input tables in which most rows are edge cases.

All data is synthetic, and much of the text is deliberately corrupted.
"""

import csv
import io
import math
import random
from datetime import datetime

from branchvoice import schemas
from tests import markup_samples as markup
from tests.tables import (
    RUNS,
    WORD_LISTS,
    make_listing,
    make_lookup,
    make_page,
    make_review,
)

BANKS = (
    ["Bank A"] * 12
    + ["BZ Bank"] * 6
    + ["Épargne", "bank a", "Bank A ", "", None, "b" * 256, "😀" * 255, "￮"]
)
BRANCH_NAMES = ["Centre"] * 14 + ['Gare "Nord", 2', "", None, "n" * 256]
URLS = ["u1"] * 8 + ["u2"] * 4 + ["u3", "u4", "u5", "u6", "U1", "", None]
ADDRESSES = [
    "1 Rue Atlas",
    "12 Bd Anfa, CASABLANCA 20250",
    "Rue du Professeur, Agadir",
    "BP 1234567, MEKNÈS",
    "\u00a012 bd anfa, casablanca 20250\n",
    "Address not found",
    " ",
    "",
    None,
]
PHONES = ["+999 1-1", "99911", "(999) 22", "999 33", "n/a", "٣٣", "", None, None, None]
REVIEWERS = [
    *(f"Person {n}" for n in range(25)),
    "person 1",
    "Anonymous",
    "More",
    "NA",
    "",
    None,
    "r" * 256,
]
RATINGS = (
    [1.0] * 8 + [5.0] * 3 + [2.0, 3.0, 4.0, 0.0, 4.25, 1.005, 7.0, -1.0, math.nan, None]
)
RELATIVE_DATES = [
    "today",
    " Yesterday\n",
    "yesterday at noon",
    "an hour ago",
    "45 minutes ago",
    "3\u00a0days ago",
    "2 WEEKS AGO",
    "a month ago",
    "11  months",
    "a year ago",
    "2 years ago",
    "3 years ago",
    "4 years ago",
    "13 years ago",
    "500 years ago",
    "2024 years ago",
    "99999 years ago",
    "99999999999999999999 days ago",
    "0007 weekdays",
    "2 daysyear",
    "9 seconds ago",
    "2days ago",
    "Edited 2 years ago",
    "il y a 2 ans",
    "",
    None,
    "1 day " + "x" * 95,
]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9),
    datetime(2025, 3, 8, 23, 59, 59, 999999),
    datetime(2025, 3, 31, 0, 30, 0, 1),
    datetime(2025, 3, 12, 10),
    datetime(2024, 2, 29, 12),
    None,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \u2003\n",
    "!!! ___",
    "👍👍👍",
    "été",
    "ok 12345",
    "خدمة سيئة",
    "None",
    "null",
    "a b c",
    "Very bad",
    'She said "no", twice\\',
    "line one\r\nline two\rline three\n",
    "  padded on both sides  ",
    "# not a comment",
    "nul \x00 bell \x07 and separator \u2028 inside",
    '"',
    '\\"',
    "\ufeffstarts with a byte order mark",
    "x" * 50 + " first ending",
    "x" * 50 + " second ending",
    "😀" * 49 + "abc",
    "a-" * 3000 + "a",
    "slow queues " * 2000 + "great",
]
VOCABULARY = (
    "good great bad slow fine fair plain well-run GÉNIAL pretty very slightly barely not isn't isn’t queues queue fees "
    "mens ones those this pour très l'agence guichet counter staff card x-ray 2024 can't--stop cafe\u0301 خدمة"
).split()
CSV_VALUES = {
    "rating": ["4.0", " +3 ", "4,2", "abc", "1e1", ".5", "5.", "N/A", "", "-0.25"],
    "review_count": [
        "12.0",
        "12.7",
        "-3.9",
        "1,234",
        "2147483647.9",
        "2147483648",
        "nan",
        "",
    ],
    "helpful_count": ["0", "2.0", "x", "99999999999", ""],
    "scraped_at": [
        "2025-02-16T06:26:01.904168",
        "2025-03-09 02:30:00",
        "2025-02-30T00:00:00",
        "2025-02-16T24:00:00",
        "2025-02-16T06:26:60",
        "2025-02-16T06:26:01.1234567",
        "0000-01-01T00:00:00",
        "2025-02-16",
        "unknown",
        "",
    ],
}
MALFORMED_RECORDS = [
    None,
    "",
    "a,b",
    'a,b,c,d,e,"cut off',
    'a,b"b,c,d,e,f',
    '"a"x,b,c,d,e,f',
    "a,b,c,d,e,f\n",
    "," * 11,
]
EXPORT_FILES = {
    "final_bank_branches_20250202_000020.csv": "branches",
    "final_bank_reviews_20250202_000020.csv": "reviews",
    "final_bank_branches_20250216_000454.csv": "branches",
    "final_bank_reviews_20250216_000454.csv": "reviews",
    "final_bank_branches_20250223_000031.csv": "branches",
    "progress_bank_reviews_20250223_000031.csv": "reviews",
    "Branches_With_Reviews.csv": "branches",
    "REVIEWS copy.csv": "reviews",
    "reviews.CSV": "reviews",
    "phones.csv": "branches",
}

rng = random.Random(7)
random_choice = rng.choice


def _random_ids(count: int) -> list[int]:
    """Return unique ids in random order, including negative, nearby and 64-bit values."""
    ids = [
        -(2**62),
        -5,
        0,
        2**62,
        *rng.sample(range(3_000_000_000, 3_009_000_000), count - 4),
    ]
    rng.shuffle(ids)
    return ids


def _random_text() -> str | None:
    words = rng.choices(VOCABULARY, k=rng.randint(1, 12))
    return (
        random_choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.2
        else "".join(word + random_choice([" ", ", ", "\n", "! "]) for word in words)
    )


def _random_branch() -> dict:
    return {
        "run_id": random_choice(RUNS),
        "bank_name": random_choice(BANKS),
        "branch_name": random_choice(BRANCH_NAMES),
        "branch_url": random_choice(URLS),
    }


def _random_listing(listing_id: int) -> dict:
    metrics = {
        "rating": random_choice([4.2, 4.2, 1.005, math.nan, None]),
        "review_count": random_choice([3, 3, 50, 0, None]),
    }
    return make_listing(
        listing_id, **_random_branch(), address=random_choice(ADDRESSES), **metrics
    )


def _random_review(review_id: int) -> dict:
    content = {
        "reviewer_name": random_choice(REVIEWERS),
        "rating": random_choice(RATINGS),
        "review_text": _random_text(),
    }
    metadata = {
        "branch_address": random_choice(ADDRESSES),
        "review_date": random_choice(RELATIVE_DATES),
        "scraped_at": random_choice(TIMESTAMPS),
    }
    return make_review(
        review_id,
        **_random_branch(),
        **content,
        **metadata,
        helpful_count=random_choice([0, 0, 3, None]),
    )


def _random_lookup(lookup_id: int) -> dict:
    url = random_choice([*URLS[6:], *(f"v{n}" for n in range(20))])
    if rng.random() < 0.15:
        return make_lookup(
            lookup_id, url=url, address=None, scraped_at=None, error="timed out"
        )
    return make_lookup(
        lookup_id,
        url=url,
        address=random_choice(ADDRESSES),
        phone=random_choice(PHONES),
        scraped_at=random_choice(TIMESTAMPS),
    )


def _random_page(page_id: int) -> dict:
    kind = random_choice(["search", "reviews", "reviews", "place"])
    fragments_by_kind = {
        "search": [
            markup.render_card(
                random_choice(URLS) or "", random_choice(BRANCH_NAMES) or ""
            )
            for _ in range(4)
        ],
        "reviews": [
            random_choice(markup.REVIEW_LAYOUTS)(
                f"P{n}", random_choice([0, 1, 5]), _random_text() or "", "a year ago"
            )
            for n in range(4)
        ],
        "place": [markup.render_place(random_choice(ADDRESSES) or "")],
    }
    full_html = markup.render_document(*fragments_by_kind[kind])
    html = random_choice(
        [full_html] * 6 + [full_html[: rng.randrange(len(full_html))], "", None]
    )
    metadata = {
        "bank_name": random_choice(BANKS),
        "city": random_choice(["Rabat", None]),
        "url": random_choice(URLS) or "",
    }
    return make_page(
        page_id,
        kind,
        html,
        run_id=random_choice(RUNS[:2]),
        scraped_at=random_choice(TIMESTAMPS),
        **metadata,
    )


def _to_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=random_choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    ).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _random_export(dataset: str) -> list[str | None]:
    fields, make_row = (
        (schemas.BRANCH_FIELDS, _random_listing)
        if dataset == "branches"
        else (schemas.REVIEW_FIELDS, _random_review)
    )
    rows = [
        {
            **make_row(0),
            **{name: random_choice(values) for name, values in CSV_VALUES.items()},
        }
        for _ in range(25)
    ]
    return [
        *map(
            _to_csv_record,
            [list(fields), *([row[name] for name in fields] for row in rows)],
        ),
        *MALFORMED_RECORDS,
    ]


def _with_duplicates(rows: list[dict], id_column: str | None = None) -> list[dict]:
    """Return ``rows`` plus duplicates of a 10% sample. The duplicates get new ids if ``id_column`` is given."""
    duplicates = rng.sample(rows, len(rows) // 10)
    return rows + [
        {**row, id_column: 100 + n} if id_column else row
        for n, row in enumerate(duplicates)
    ]


def _declining_branch_reviews() -> list[dict]:
    """Return reviews whose mean rating drops from 10/3 to 7/3: exactly one star, but not in floating point."""
    ratings_by_date = {
        "3 years ago": (3, 3, 4, 3, 3, 4),
        "a day ago": (2, 2, 3, 2, 2, 3),
    }
    dated_ratings = [
        (review_date, float(rating))
        for review_date, ratings in ratings_by_date.items()
        for rating in ratings
    ]
    return [
        make_review(900 + n, branch_url="u9", review_date=review_date, rating=rating)
        for n, (review_date, rating) in enumerate(dated_ratings)
    ]


def _low_rated_branch_reviews() -> list[dict]:
    """Return exactly ten reviews, exactly 80% of them low-rated, for a bank that has no listing."""
    return [
        make_review(
            950 + n, bank_name="Unlisted", branch_url="u8", rating=2.0 if n < 8 else 3.0
        )
        for n in range(10)
    ]


TABLES = {
    "raw_branches": [
        *_with_duplicates([_random_listing(n) for n in _random_ids(70)], "listing_id"),
        make_listing(1, run_id="by hand/1"),
    ],
    "raw_reviews": [
        *_with_duplicates([_random_review(n) for n in _random_ids(700)], "review_id"),
        *_declining_branch_reviews(),
        *_low_rated_branch_reviews(),
        *(
            make_review(990 + n, run_id=run_id)
            for n, run_id in enumerate(["", "007", "1 a/b=c%20"])
        ),
    ],
    "place_details": _with_duplicates([_random_lookup(n) for n in _random_ids(60)]),
    "saved_pages": _with_duplicates([_random_page(n) for n in _random_ids(80)]),
    "export_records": [
        {"record_id": 1000 * file_no + line_no, "file_name": name, "csv_text": text}
        for file_no, (name, dataset) in enumerate(EXPORT_FILES.items())
        for line_no, text in enumerate(_random_export(dataset))
    ],
    "banks": [
        {"bank_no": bank_no, "bank_name": name}
        for bank_no, name in [(9, "Bank A"), (2, "BZ Bank"), (40, "Bank A")]
    ],
    "cities": [
        {"city_no": city_no, "city": name}
        for city_no, name in [(5, "Fès"), (-1, "Rabat")]
    ],
    **WORD_LISTS,
}
