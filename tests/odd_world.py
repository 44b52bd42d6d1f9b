"""Seeded generator for a small dataset with a high proportion of edge-case values.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from
small pools so that ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import datetime, timedelta

from channelmill import schemas
from tests import samples

CHANNEL_IDS = [f"UC{n}" for n in range(22)] + [
    "uc1",
    "UC1 ",
    "UC-_",
    "UCé",
    "UC\U0001f600",
    "UC\uffee",
]
PLAYLIST_IDS = [f"UU{n}" for n in range(20)] + ["uu1", ""]
VIDEO_IDS = [f"v{n}" for n in range(110)] + ["V1", "v1 ", "", "v'1"]
COMMENT_IDS = [f"c{n}" for n in range(900)] + ["C1", "c1 ", ""]
AUTHORS = [f"@user{n}" for n in range(90)] + ["@User1", "@user1 ", "@ü", " "]
NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "Café",
    "Cafe\u0301",
    "",
    "x" * 255,
    "\U0001f600" * 255,
    "y" * 256,
]
WORDS = "bread Recipe breads guitar CHORD easy garden laptop battery sensor Ünï हिन्दी 42 a_b don't".split()
SPECIAL_TOKENS = [
    "#Tag",
    "#tag",
    "\t#tag_2",
    "\n#é",
    "no#tag",
    "#",
    "##x",
    "\u00a0#far",
    '"quoted"',
    "back\\slash",
    "\r\n",
]
INVALID_COUNTERS = ["", "1,204", "-1", " 1", "1\n", "1.0", "٣", "1" * 19]
COUNTERS = ["0", "007", "5", "5", "1200", "99000", "2147483647", "2147483648", "9" * 18]
DURATIONS = ["PT1H2M3S", "PT90M", "PT100H", "PT", "PT1.5S", "PT5S3M", "PT007S"]
INVALID_TIMESTAMPS = [
    "",
    "0000-00-00T00:00:00Z",
    "2023-02-30T10:00:00Z",
    "2023-05-01T24:00:00Z",
    "2023-05-01T10:00:60Z",
    "2023-05-01T10:00:00Z\n",
    "2023-05-01T10:00:00",
    "2023-05-01 10:00:00Z",
    "2023-05-01T10:00:00.1234567Z",
    "2023-05-01",
]
# Near a year boundary, a leap day, the Unix epoch and both DST transitions in Los Angeles.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2022, 11, 6, 0, 30),
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 2, 5, 12),
    datetime(2023, 3, 12, 1, 30),
    datetime(2024, 2, 28, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 5, 31, 23, 30),
]
OFFSET_SECONDS = [
    0,
    0.5,
    1799,
    1800,
    1800.000001,
    3600,
    5400,
    9000,
    86_400,
    6 * 86_400,
    7 * 86_400,
]
BODY_CORRUPTIONS = [
    lambda body: body[:-1],
    lambda body: body[: len(body) // 2],
    lambda body: body + " tail",
    lambda body: body + body,
    lambda body: f"[{body}]",
    lambda body: body.replace('"', "'"),
    lambda body: body.replace('"items"', '"Items"'),
    lambda body: '{"items": {}}',
    lambda body: "",
    lambda body: None,
]


class EdgeCaseGenerator(random.Random):
    def pick(self, values, edge_cases=(), odd_share=0.1):
        return (
            self.choice([*edge_cases, None])
            if self.random() < odd_share
            else self.choice(values)
        )

    def hot(self, values):
        """Sample with skew, returning a single hot key about a third of the time."""
        return values[1] if self.random() < 1 / 3 else self.pick(values, ["unknown"])

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def time_text(self):
        return self.pick(
            [self.moment().isoformat().replace(".500000", ".5") + "Z"],
            INVALID_TIMESTAMPS,
        )

    def counter(self):
        return self.pick(COUNTERS, INVALID_COUNTERS, 0.06)

    def number(self):
        return self.pick(
            [0, 0, 1, 51, 239, 240, 1200, 1201, 3_000_000_000, 2**53 + 1], [-7]
        )

    def text(self):
        links = [
            f"/channel/{self.choice(CHANNEL_IDS)}",
            f"/channel/channel/{self.choice(CHANNEL_IDS)}?x",
        ]
        return self.pick(
            [
                " ".join(
                    self.choices(WORDS + SPECIAL_TOKENS + links, k=self.randrange(14))
                )
            ],
            ["é" * 33_000],
            0.05,
        )

    def comment_text(self):
        spam_text = f"Claim the prize number {self.randrange(70):07d}"
        variants = [
            spam_text,
            f" {spam_text.upper()}\n",
            spam_text.replace(" ", " \t"),
            spam_text[1:],
        ]
        return self.choice(variants + [self.text()] * 20)

    def worn(self, item, corruption_rate=0.004):
        """Return the item with random values dropped, set to null or replaced with another type."""
        if self.random() < corruption_rate:
            return self.choice(
                [None, None, 7, []] if isinstance(item, dict) else [None, 7]
            )
        if isinstance(item, dict):
            return {
                key: self.worn(value, corruption_rate)
                for key, value in item.items()
                if self.random() >= corruption_rate
            }
        return item

    def attempts(
        self, harvest_id, request_key, page_no, make_items, more=False
    ) -> list[dict]:
        """Generate responses for zero or more attempts at one request. Successful bodies may differ."""
        rows = []
        num_attempts = self.choices([0, 1, 2, 3], [1, 30, 8, 4])[0]
        for attempt, offset_seconds in enumerate(
            self.sample([0, 1, 599, 600, 600.000001, 1200], num_attempts)
        ):
            payload = {"items": [self.worn(item) for item in make_items()]}
            payload["nextPageToken"] = self.choice(["", "next"]) if more else None
            body = json.dumps(
                payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
            )
            row = samples.make_response(harvest_id, request_key, body, page_no)
            row["fetched_at"] = BASE_TIMESTAMPS[
                harvest_id % len(BASE_TIMESTAMPS)
            ] + timedelta(minutes=harvest_id, seconds=offset_seconds)
            if self.random() < (0.6 if attempt else 0.01):
                error = self.choice(
                    ["timeout", "403 quotaExceeded", "403 QUOTAEXCEEDED", ""]
                )
                row |= self.choice(
                    [{"error": error}, {"body": self.choice(BODY_CORRUPTIONS)(body)}]
                )
            rows += [row] * self.choice([1, 1, 1, 2])
        return rows

    def listing(self, harvest_id, request_key, make_items) -> list[dict]:
        num_pages = self.choice([1, 1, 2, 4])
        out_of_range_pages = self.choice([[], [], [-1], [num_pages], [num_pages + 2]])
        page_numbers = [*range(num_pages), *out_of_range_pages]
        return [
            row
            for n in page_numbers
            for row in self.attempts(
                harvest_id, request_key, n, make_items, more=n != num_pages - 1
            )
        ]

    def harvest(self, harvest_id) -> dict[str, list[dict]]:
        playlist_id = self.choice(PLAYLIST_IDS)
        video_ids = self.choices(VIDEO_IDS, k=self.randrange(5))
        playlist_video_ids = self.choice(
            [video_ids] * 6 + [(video_ids * 50)[:50] + ["beyond"]]
        )

        def make_video_items():
            duration = self.pick(DURATIONS, ["P1DT2H", "pt5s", ""], 0.03)
            counters = {
                name: self.counter()
                for name in self.sample(["viewCount", "likeCount", "commentCount"], 2)
            }
            return [
                samples.make_video_item(self.choice(NAMES), duration, **counters)
            ] * self.choice([0, 1, 1, 1, 2])

        def make_comment_items():
            comment_ids = self.choices(COMMENT_IDS, k=self.randrange(5))
            return [
                samples.comment_item(comment_id, self.choice(NAMES[:6]))
                for comment_id in comment_ids
            ]

        channel_ids = self.sample(CHANNEL_IDS, self.choice([1, 1, 1, 2]))
        return {
            "channel_responses": [
                row
                for key in channel_ids
                for row in self.attempts(
                    harvest_id, key, 0, lambda: [samples.make_channel_item(playlist_id)]
                )
            ],
            "playlist_responses": self.listing(
                harvest_id,
                playlist_id,
                lambda: map(samples.playlist_item, playlist_video_ids),
            ),
            "video_responses": [
                row
                for key in sorted({*video_ids, "stray"})
                for row in self.listing(harvest_id, key, make_video_items)
            ],
            "comment_responses": [
                row
                for key in sorted({*video_ids, "stray"})
                for row in self.listing(harvest_id, key, make_comment_items)
            ],
        }

    def children(self, make_child):
        return self.pick(
            [
                [
                    self.pick([make_child()], odd_share=0.03)
                    for _ in range(self.randrange(7))
                ]
            ],
            [[]],
        )

    def lake_comment(self) -> dict:
        values = (
            self.pick(VIDEO_IDS),
            self.hot(COMMENT_IDS),
            self.pick(NAMES),
            self.pick(AUTHORS),
            self.time_text(),
        )
        return dict(zip(schemas.COMMENT_FIELDS.values(), values))

    def lake_video(self) -> dict:
        return {
            "Video_Id": self.hot(VIDEO_IDS),
            "Video_Name": self.pick(NAMES),
            "Video_Description": self.text(),
            "Published_At": self.time_text(),
            "Total_Time": self.number(),
            "comments": self.children(self.lake_comment),
            **{
                schemas.VIDEO_FIELDS[name]: self.counter()
                for name in schemas.VIDEOS.counters
            },
        }

    def document(self, harvest_id) -> dict:
        channel = {
            "Channel_Id": self.hot(CHANNEL_IDS),
            "Channel_Name": self.pick(["Alpha"], NAMES, 0.3),
            "Channel_Description": self.pick([""]),
            "channel_Playlist_Id": self.pick(["UU1"], [*PLAYLIST_IDS, "UUnew"], 0.3),
            **{
                schemas.CHANNEL_FIELDS[name]: self.counter()
                for name in schemas.CHANNELS.counters
            },
        }
        return dict(
            zip(
                schemas.LAKE.names,
                (harvest_id, channel, self.children(self.lake_video), self.moment()),
            )
        )

    def stored(self, spec: schemas.TableSpec, ids, **column_factories) -> list[dict]:
        numeric_factories = {
            field.name: self.number
            for field in spec.schema
            if field.dataType == schemas.LONG
        }
        return [
            {
                spec.key: key,
                **{
                    name: factory()
                    for name, factory in (numeric_factories | column_factories).items()
                },
            }
            for key in ids
            if key == ids[1] or self.random() < 0.8
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    documents = [generator.document(harvest_id) for harvest_id in range(-2, 60)]
    tables = {
        **samples.concat_tables(*map(generator.harvest, range(55, 115))),
        "lake_documents": documents + generator.choices(documents, k=10),
        "stored_channels": generator.stored(
            schemas.CHANNELS,
            CHANNEL_IDS,
            channel_name=lambda: generator.pick(NAMES),
            playlist_id=lambda: generator.pick(PLAYLIST_IDS + ["UU1"] * 2),
        ),
        "stored_playlists": generator.stored(
            schemas.PLAYLISTS,
            PLAYLIST_IDS,
            channel_id=lambda: generator.pick(CHANNEL_IDS),
        ),
        "stored_videos": generator.stored(
            schemas.VIDEOS,
            VIDEO_IDS,
            playlist_id=lambda: generator.hot(PLAYLIST_IDS),
            video_name=generator.text,
            video_description=generator.text,
            published_at=generator.time_text,
            caption_status=lambda: generator.pick(["true", "false"], ["True"]),
        ),
        "stored_comments": generator.stored(
            schemas.COMMENTS,
            COMMENT_IDS,
            video_id=lambda: generator.hot(VIDEO_IDS),
            comment_text=generator.comment_text,
            comment_author=lambda: generator.pick(AUTHORS, ["", AUTHORS[0]], 0.2),
            comment_published_date=generator.time_text,
        ),
        "comment_labels": [
            {"comment_id": key, "is_spam": generator.pick([True, False])}
            for key in generator.choices(COMMENT_IDS, k=500)
        ],
    }
    return {
        name: generator.sample(rows, len(rows)) for name, rows in sorted(tables.items())
    }
