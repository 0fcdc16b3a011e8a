"""Small tables full of ties, boundaries, nulls, cycles and damage. All of it is made up for the tests.

Values are drawn from very few choices, so that equal times, repeated keys and exact thresholds are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tagtide.sources.tables import SCHEMAS, table_path
from tests.helpers import make_arrow_table, make_timestamp, to_epoch_millis

TAGS = [
    "tide",
    "Tide",
    "TIDES",
    "reef",
    "kelp",
    "Écume",
    "波",
    "a_1",
    "tyde",
    "rip",
    "kelps",
]
WORDS = [
    "big data",
    "Big Data",
    "big database",
    "Artificial Intelligence",
    "x !& y",
    "a\nb",
    '"q" \\',
    "🌊",
    "#",
    "null",
]
LANGUAGES = ["en", "en", "en", "EN", "en-gb", " de -x", "fr", "", "-", None]
CLIENTS = [
    '<a href="x"> Tide &amp; Co </a>',
    "<a></a>",
    " web ",
    "a>b",
    "<b",
    ">x<y>z<",
    "",
    None,
]
NUMBERS = [0, 100, 101, 5000, -3, 2**31 - 1, None]
WRONG_TYPE_VALUES = [2**31, 2**63, "101", "", 1.5, True, [1], {"a": 1}]
DATES = [
    "Wed Jan 02 08:05:09 CET 2019",
    "Mon Dec 31 23:59:59 PDT 2018",
    "Fri Jan 01 00:30:00 +0530 2019",
    "Sat Feb 29 12:00:00 -0330 2020",
    "Sun Mar 10 02:30:00 UTC 2019",
    "Sun Jul 01 01:00:00 CEST 2018",
    "Fri Feb 29 12:00:00 GMT 2019",
    "Tue Jan 01 00:00:00 EST 2019",
    "Tue Jan 01 25:00:00 JST 2019",
    "yesterday",
    "null",
    "",
]
COORDINATES = [
    (-0.5, 0.5),
    (-0.25, 0.75),
    (0.0, 0.0),
    (90.0, -180.0),
    (90.5, 10.0),
    (12.5, -3.0),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t",
    "null",
    "7",
    '"#tide"',
    "{}",
    "[]",
    '{"delete":{"id":4}}',
    "[1,{}]",
    "[null]",
    "big data {",
]


def write(data_dir, **tables):
    """Write each table to ``data_dir`` as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(data_dir, name))
        path.mkdir()
        rows = tables.get(name, [])
        for part in range(3):
            pq.write_table(
                make_arrow_table(rows[part::3], schema), path / f"part-{part}.parquet"
            )
    return str(data_dir)


def generate_tables(seed=7):
    """Generate rows for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "statuses": generator.statuses() + _EdgeCaseGenerator(seed).campaign(),
        "json_messages": generator.topic(generator.json_payload, 900),
        "delimited_messages": generator.topic(generator.record_payload, 400),
        "feed_lines": generator.feed_lines(),
        "keyword_lines": [
            ("sea.txt", 1, "Tide, reef ,,\tÉCUME\t, tide"),
            ("sea.txt", 2, "ri\np, two words, #kelp"),
            ("007", 1, "波,tide\rkalp"),
            ("odd name/é+%20.txt", 1, "reef, a_1, tiedes"),
            ("blank.txt", 1, " \t"),
        ],
        "feed_notices": generator.notices(),
        "indexed_posts": generator.indexed_posts(),
        "account_labels": [(user_id, user_id % 2) for user_id in range(3, 40)],
        "topic_notices": [
            *generator.notices(),
            (9, make_timestamp(), "scrub_geo", 101, 70, None, None),
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, probability, choices, default):
        return self.choice(choices) if self.random() < probability else default

    def time(self):
        """Return a timestamp near one of five midnights (not all consecutive), usually on a whole minute."""
        minute = self.choice([-7, -1, 0, 0, 1, 3, 7, 14, 21, 51, 82, 180])
        return make_timestamp(
            self.choice([-2, -1, 0, 1, 4]) * 1440 + minute,
            self.sometimes(0.3, [1e-6, 0.999, 2.999999, 3, 59.5], 0),
        )

    def delay(self):
        return timedelta(
            minutes=self.sometimes(0.4, [-1, 1, 7, 8, 60, 1440, 1447, 2880, 4320], 0)
        )

    def user(self):
        return self.sometimes(0.6, range(-2, 30), 1)

    def text(self):
        tokens = self.choices(WORDS, k=self.randrange(3)) + [
            f"#{tag}" for tag in self.choices(TAGS, k=self.randrange(4))
        ]
        return self.sometimes(
            0.06,
            [None, "#tide !&", "w " * 3000 + "#reef"],
            self.choice([" ", "", ", "]).join(tokens),
        )

    def profile(self):
        text_fields = {
            name: self.sometimes(0.07, [None, "", "null", "b"], "a")
            for name in ("name", "description", "url", "location")
        }
        counts = {
            f"{name}_count": self.choice(NUMBERS)
            for name in ("followers", "friends", "favourites", "statuses")
        }
        created_at = self.sometimes(0.1, [None], make_timestamp(-500_000, 0.7))
        return {
            **text_fields,
            **counts,
            "created_at": created_at,
            "lang": self.sometimes(0.3, LANGUAGES, "en"),
        }

    def status(self, status_id, parent_id):
        received_at = self.time()
        return {
            "status_id": status_id,
            "received_at": received_at,
            "created_at": received_at - self.delay(),
            "user_id": self.user(),
            "text": self.text(),
            "hashtags": self.sometimes(
                0.05, [None], self.choices([*TAGS, "", None], k=self.randrange(4))
            ),
            "lang": self.choice(LANGUAGES),
            "client": self.choice(CLIENTS),
            "favorite_count": self.choice(NUMBERS),
            "retweet_count": self.choice(NUMBERS),
            "in_reply_to_status_id": parent_id,
            "in_reply_to_user_id": self.sometimes(0.25, range(40), None),
            "geo": self.sometimes(0.4, [*COORDINATES, (None, 1.0)], None),
            "place": self.sometimes(0.3, [("Cove", "XC"), (None, None)], None),
            "author": self.sometimes(0.05, [None, {}], self.profile()),
        }

    def statuses(self):
        parent_ids = {
            status_id: self.sometimes(0.5, [1, 1, -1, 9999, self.randrange(500)], None)
            for status_id in range(500)
        }
        parent_ids |= {status_id: status_id - 1 for status_id in range(501, 640)} | {
            1: None,
            700: 700,
            701: 702,
            702: 701,
            703: 701,
        }
        rows = [
            self.status(status_id, parent_id)
            for status_id, parent_id in parent_ids.items()
        ]
        rows += [
            self.status(800 + i, None)
            | {"user_id": 100 + i, "in_reply_to_user_id": 100 + (i ^ 1)}
            for i in range(4)
        ]
        updated_rows = [
            self.status(row["status_id"], row["in_reply_to_status_id"])
            | {"received_at": row["received_at"] + timedelta(seconds=1)}
            for row in self.sample(rows, 80)
        ]
        rows += updated_rows + self.sample(rows, 60)
        self.shuffle(rows)
        return rows

    def campaign(self):
        """Generate near-duplicate posts with gaps at and just over 7 minutes, and ambiguous place names."""
        texts = [
            "Vote  NOW http://a.example/1",
            " vote\nnow",
            "vote HTTPS://b.example now",
            "RT @a: vote now",
        ]
        places = [("Cove", "XA"), ("cove", "XC"), None, None, None]
        profile_locations = [" COVE ", "cove, xa", "Côve", ""]
        timestamps = [
            make_timestamp(0),
            make_timestamp(0),
            make_timestamp(7),
            make_timestamp(8),
            make_timestamp(14, 1e-6),
            make_timestamp(15),
            make_timestamp(22),
            make_timestamp(23),
            make_timestamp(29),
            make_timestamp(60),
        ]
        return [
            self.status(900 + i, None)
            | {
                "user_id": 3 + i % 6,
                "created_at": created_at,
                "text": texts[i % 4],
                "place": places[i % 5],
                "author": self.profile() | {"location": profile_locations[i % 4]},
            }
            for i, created_at in enumerate(timestamps)
        ]

    def topic(self, make_payload, num_messages):
        offsets = {0: -5, 3: 2**40, 9: 0}
        rows = [(12, 0, make_timestamp(-3000), None)]
        for _ in range(num_messages):
            partition = self.choice([0, 0, 3, 9])
            logged_at = self.time()
            offsets[partition] += self.choice([1, 1, 1, 2, 9])
            text = make_payload(logged_at)
            payload = self.sometimes(
                0.1,
                [row[3] for row in rows[-20:]],
                None if text is None else text.encode(),
            )
            rows.append((partition, offsets[partition], logged_at, payload))
        self.shuffle(rows)
        return rows

    def json_payload(self, logged_at, ids=range(300)):
        millis = to_epoch_millis(logged_at - self.delay())
        engagement_fields = ("reply_count", "retweet_count", "favorite_count")
        counts = {
            name: self.sometimes(0.1, WRONG_TYPE_VALUES, self.choice(NUMBERS))
            for name in ("followers_count", "friends_count", *engagement_fields)
        }
        user = {
            "id": self.sometimes(0.05, WRONG_TYPE_VALUES, self.user()),
            "name": self.text(),
            "description": self.text(),
            **counts,
        }
        entities = [
            {"text": "Tide", "indices": [1, 5]},
            {"text": "é", "indices": [2]},
            {"text": None},
            {},
            "Reef",
            "{}",
            4,
            None,
            [1],
        ]
        post = {
            "created_at": self.choice(DATES),
            "id": self.sometimes(0.07, [None, *WRONG_TYPE_VALUES], self.choice(ids)),
            "text": self.sometimes(0.02, [12, True], self.text()),
            "source": self.choice(CLIENTS),
            "timestamp_ms": self.sometimes(
                0.1,
                [
                    millis,
                    None,
                    "",
                    f"{millis}0",
                    f" {millis}",
                    f"{millis}\n",
                    "-5",
                    "0",
                ],
                str(millis),
            ),
            "user": self.sometimes(
                0.05, [None, "ann", [user]], user | {"lang": self.choice(LANGUAGES)}
            ),
            "entities": self.sometimes(
                0.1,
                [None, 3, {"hashtags": "x"}, {"urls": []}],
                {"hashtags": self.choices(entities, k=2)},
            ),
            **{name: self.choice([None, 3, 3, "3"]) for name in engagement_fields},
        }
        fields = self.sample(list(post.items()), len(post) - self.randrange(2))
        text = json.dumps(dict(fields), ensure_ascii=self.random() < 0.5)
        escaped = text.replace("big data", "big\\u0020data").replace("#", "\\u0023")
        variants = [
            text[:-9],
            f"{text} x",
            text + text,
            f"[{text},{text}]",
            f" {text}\t",
            text.replace('"', "'"),
            escaped,
            escaped,
        ]
        return self.sometimes(0.15, [*MALFORMED_PAYLOADS, *variants, *variants], text)

    def record_payload(self, logged_at):
        def make_numeric_field():
            return str(
                self.sometimes(
                    0.04,
                    ["null", "", "+1", " 1", "1.0", 2**63, -(2**63), "-0", 2**31],
                    self.choice([0, 101, -1]),
                )
            )

        def make_text_field():
            return self.sometimes(
                0.2, [str(self.text())], self.choice(["", " a ", "null"])
            )

        geo_locations = [
            f"GeoLocation{{latitude={latitude}, longitude={longitude}}}"
            for latitude, longitude in [*COORDINATES, ("1e1", 5), (7, 8)]
        ]
        post_fields = [
            self.sometimes(0.05, ["null", "x"], str(self.randrange(150))),
            make_text_field(),
            make_numeric_field(),
            make_numeric_field(),
            self.choice([*geo_locations, "null"]),
        ]
        post_fields += [
            self.choice(["en", "fr", "null"]),
            self.choice(DATES),
            make_numeric_field(),
            make_numeric_field(),
        ]
        user_fields = [
            make_numeric_field(),
            make_text_field(),
            make_text_field(),
            "null",
            "Cove",
            make_numeric_field(),
            make_numeric_field(),
            make_numeric_field(),
            make_numeric_field(),
            self.choice(DATES),
        ]
        return self.sometimes(
            0.05,
            [None, "", " !& ".join(post_fields), "{}"],
            " !& ".join(post_fields + user_fields),
        )

    def feed_lines(self):
        lines = [
            self.json_payload(self.time(), range(250, 400)) or "" for _ in range(300)
        ] + ['{"id":1,\n"text":"#tide"}']
        return [
            (self.choice(["b.jsonl", "B.jsonl", "é.jsonl"]), line_number, line)
            for line_number, line in enumerate(lines, 1)
        ]

    def notices(self):
        rows = [
            {
                "connection_id": self.randrange(3),
                "received_at": self.time() + self.delay(),
                "kind": self.choice(
                    ["delete", "Delete", "scrub_geo", "limit", "limit", "stall"]
                ),
                "user_id": self.sometimes(0.1, [None], self.user()),
                "status_id": self.sometimes(0.1, [None], self.randrange(500)),
                "withheld_total": self.sometimes(0.2, [None, -4], self.randrange(1000)),
            }
            for _ in range(150)
        ]
        return rows + rows[:20]

    def indexed_posts(self):
        return [
            self.status(None, self.choice([None, -1, 5]))
            | {
                "doc_key": f"{self.choice('aZé')}{i}",
                "indexed_at": self.time(),
                "tweet_id": self.randrange(100, 200),
                "user_id": self.sometimes(0.1, [None], self.user()),
                "created_at": self.sometimes(0.1, [None], self.time()),
            }
            for i in range(250)
        ]
