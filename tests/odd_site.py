"""A small, fully synthetic review dataset with hot keys, duplicates, nulls and edge-case texts."""

import random

from tests.support import make_timestamp

TOPIC_WORDS = {
    "['Pizza', 'Restaurants']": "pizza pizzas crust slice dough oven basil mozzarella",
    "['Restaurants', 'Coffee & Tea']": "coffee latte lattes espresso roast mug barista café",
    "['Sushi Bars', 'Pubs', 'Restaurants']": "beer beers pint tap stout lager brewery hops",
    "['Arts & Entertainment', 'Pop-Up Restaurants']": "entertainment music band stage singer ticket piano encore",
    "Desserts, Restaurants": "gelato waffles cone scoop sprinkles fudge sundae gluten-free",
    "Restaurants": "soup salad bread plate gluten free spoon napkin",
}
FILLER_WORDS = "the a was and it very good place we won't won".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u3000",
    "N/A",
    ' She said "hi", \\ left\\"\r\nand came\rback\n ',
    '""',
    "#1 spot @cook :-) ;P https://example.org/a?b=c,d 3.5/5 at 7:30... ok..",
    "CAFÉ cafe\u0301 phở 很好吃 Очень ½ 🍕🍕 don’t rock'n'roll --x-- a_b",
    "\ufeffnull\x00byte\u2028line",
]
MALFORMED_DATES = [
    None,
    "",
    "2015-02-30",
    "2016-7-4",
    "03/14/2016",
    "0000-01-01",
    "2014-01-01\n",
    " 2014-01-01",
]
BOUNDARY_DATES = [
    "2014-12-31",
    "2015-01-01",
    "2015-12-31",
    "2016-01-01",
    "2016-02-29",
    "1500-03-01",
]
CITIES = ["Charlotte", "Pittsburgh", "Scottsdale", "charlotte", "Pittsburgh ", "", None]
USERS = [f"{'uU_-'[n % 4]}{n}" for n in range(34)]
STOP_LISTS = {"profile": "the was and it the", "topic": "the a was and it won't the"}
LEMMAS = {
    "pizzas": "pizza",
    "lattes": "latte",
    "beers": "beer",
    "was": "wa",
    "wa": "w",
    "hops": "hops",
    "½": "/",
}
REQUESTS = [
    ("entertainment", "show"),
    ("Pizza", "pizza_italian"),
    ("CAFÉ", "beverage"),
    ("beer", "beer"),
    ("beer", None),
    ("pizzas", "sweet"),
    ("the", "show"),
    ("ice cream", "sweet"),
    (None, "beer"),
    (":-)", "sweet"),
    ("soup", "other"),
]


def make_tables() -> dict[str, list[dict]]:
    """Build the input tables as lists of rows, keyed by table name."""
    rng = random.Random(7)
    businesses = _make_businesses()
    reviewers = [
        {"user_id": user, "user_name": [" Zoë ", None][n % 2], "friends": "['a', 'b']"}
        for n, user in enumerate(USERS)
    ]
    reviews = _make_reviews(rng, businesses)
    updates = _make_updates(reviews)
    reviews += rng.sample(reviews, 20) + [reviews[10]] * 200
    rng.shuffle(reviews)
    return {
        "reviews": reviews,
        "businesses": businesses
        + businesses[:2]
        + businesses[:1]
        + businesses[15:16]
        + businesses[-1:],
        "reviewers": reviewers + reviewers[:3],
        "review_updates": updates + updates[:1],
        "stop_words": [
            {"word": word, "stop_list": name}
            for name in STOP_LISTS
            for word in STOP_LISTS[name].split()
        ],
        "lemmas": [{"form": form, "lemma": lemma} for form, lemma in LEMMAS.items()],
        "topic_requests": [
            {"request_id": n, "word": word, "label": label}
            for n, (word, label) in enumerate(REQUESTS)
        ],
        "embeddings": [
            {"vec_id": n, "embedding": vector}
            for n, vector in enumerate(_make_embeddings(rng))
        ],
    }


def _make_businesses() -> list[dict]:
    return [
        {
            "business_id": f"{'bB'[n % 2]}{city_index}-{n}",
            "business_name": ['Joe\'s, "Place"', "", None][n % 3],
            "city": city,
            "categories": categories,
            "stars": [3.5, None][n % 2],
            "review_count": n,
        }
        for city_index, city in enumerate(CITIES)
        for n, categories in enumerate(
            [*TOPIC_WORDS, *TOPIC_WORDS, "['restaurants', 'Barbers']", "[]", None]
        )
    ]


def _make_reviews(rng: random.Random, businesses: list[dict]) -> list[dict]:
    def make_review(user: str | None, business: dict | None) -> dict:
        words = (
            TOPIC_WORDS.get(
                business and business["categories"], "haircut shave"
            ).split()
            + FILLER_WORDS
        )
        date = f"{rng.choice([2012, 2013, 2014, 2014, 2015, 2016, 2017])}-0{rng.randint(1, 3)}-01"
        return {
            "user_id": user,
            "business_id": business and business["business_id"],
            "stars": (
                rng.choice([None, -1, 0, 10])
                if rng.random() < 0.04
                else rng.randint(1, 5)
            ),
            "review_date": (
                rng.choice(MALFORMED_DATES + BOUNDARY_DATES)
                if rng.random() < 0.1
                else date
            ),
            "text": (
                rng.choice(EDGE_CASE_TEXTS)
                if rng.random() < 0.1
                else " ".join(rng.choices(words, k=rng.choice([5, 49, 50, 51, 70])))
                + rng.choice(EDGE_CASE_TEXTS[1:])
            ),
            "useful": rng.choice([None, -1, 3]),
            "loaded_at": make_timestamp(rng.randrange(300)),
        }

    def filter_by_city(city: str | None) -> list[dict]:
        return [business for business in businesses if business["city"] == city]

    # Two high-volume users, one just below the activity threshold, one exactly at it, and the rest typical.
    reviews = []
    for n, user in enumerate(USERS[:30]):
        restaurants = filter_by_city(CITIES[n % 2] if n < 26 else "Scottsdale")[:12]
        favourites = [restaurants[0], *rng.sample(restaurants, 2)]
        reviews += [
            make_review(user, rng.choice(favourites))
            for _ in range([150, 150, 19, 20][n] if n < 4 else 26)
        ]

    two_city_user, null_text_user, new_user, any_city_user = USERS[0], *USERS[30:33]
    charlotte = filter_by_city("Charlotte")
    unmatched = [None, {"business_id": "gone", "categories": None}]
    reviews += [
        make_review(two_city_user, rng.choice(filter_by_city("Pittsburgh")))
        for _ in range(40)
    ]
    reviews += [
        {**make_review(null_text_user, charlotte[0]), "text": None} for _ in range(22)
    ]
    reviews += [
        {**make_review(new_user, charlotte[n % 12]), "review_date": "2016-05-05"}
        for n in range(22)
    ]
    reviews += [make_review(user, charlotte[0]) for user in [None, "stranger"] * 22]
    reviews += [
        make_review(any_city_user, rng.choice(businesses + unmatched))
        for _ in range(60)
    ]
    reviews += [make_review(any_city_user, business) for business in unmatched]
    return [{"review_id": index - 5, **row} for index, row in enumerate(reviews)]


def _make_updates(reviews: list[dict]) -> list[dict]:
    below_threshold, at_threshold = (
        next(row for row in reviews if row["user_id"] == user) for user in USERS[2:4]
    )
    later_load = {"loaded_at": make_timestamp(900)}
    versions = [
        {**below_threshold, **later_load, "review_id": 9001},
        {**at_threshold, **later_load, "business_id": None},
        {**reviews[400], **later_load, "stars": 5, "text": None},
        {**reviews[401], "stars": 1},
        {**reviews[401], "stars": 2},
        {**reviews[402], "stars": 1, "loaded_at": make_timestamp(-5)},
        {**reviews[500], **later_load, "user_id": USERS[5]},
    ]
    return [{"update_id": index - 4, **row} for index, row in enumerate(versions)]


def _make_embeddings(rng: random.Random) -> list[list | None]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(7)]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("-inf")] * 64,
    ]
    return [
        *invalid,
        *vectors,
        [0.0] * 64,
        [4 * x for x in vectors[0]],
        vectors[1],
        [-x for x in vectors[0]],
    ]
