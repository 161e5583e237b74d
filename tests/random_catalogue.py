"""Generate small random test catalogues. Low cardinality yields many nulls, ties and duplicates."""

import json
import random
from datetime import timedelta

from filmloom.operators.polling import STATE_KEYS
from filmloom.operators.requests import SCORED_KINDS
from filmloom.schemas import ENTITY_TABLES, LINK_TABLES, NAME_FIELD, TEXT_FIELDS
from tests.small_catalogue import LOG_START, at, search_request

_WORDS = "camp Camps cmap lamp star stars the и войны война N/A 3.14 it's actor".split()
_NAMES = [
    "Ann Camp",
    "ann  camp",
    "Ann Cmap",
    "Anna Camp",
    "Star Lamp",
    "Войны",
    "N/A",
    "",
    "The",
]
_ROLES = ["actor", "actor", "director", "director", "writer", "Actor", "star", ""]
_ID_COUNTS = {"film_work": 24, "person": 14, "genre": 5}


class _RandomDataGenerator(random.Random):
    def maybe(self, options):
        return None if self.random() < 0.1 else self.choice(options)

    def text(self):
        return self.maybe(
            [" ".join(self.choices(_WORDS, k=self.choice([0, 1, 2, 3, 11])))]
        )

    def ids(self, table):
        return [f"k{i}" for i in range(_ID_COUNTS[table])]

    def entity(self, entity_id, max_day_offset):
        return {
            "id": entity_id,
            "title": self.maybe(_NAMES),
            "description": self.text(),
            "rating": self.maybe([0.0, 5.5, 5.5, 10.0, 11.0]),
            "full_name": self.maybe(_NAMES),
            "name": self.maybe(_NAMES[3:7]),
            "modified": self.maybe(
                [LOG_START + timedelta(max_day_offset - days) for days in range(4)]
            ),
        }

    def link(self):
        foreign_keys = {
            f"{table}_id": self.maybe(self.ids(table)) for table in ENTITY_TABLES
        }
        return foreign_keys | {"role": self.maybe(_ROLES)}

    def log(self, changes):
        """Assign IDs and commit timestamps to changes, then add duplicates and randomize order."""
        events = [
            change | {"change_id": 3 * i, "committed_at": at(5 * self.randrange(40))}
            for i, change in enumerate(changes)
        ]
        events += self.sample(events, len(events) // 5)
        return self.sample(events, len(events))

    def entity_change(self):
        table = self.choice(ENTITY_TABLES)
        op = self.choice(["upsert"] * 4 + ["delete", "insert"])
        return self.entity(self.choice(self.ids(table)), 1) | {
            "table_name": table,
            "op": op,
        }

    def link_change(self, links):
        link = self.choice([self.link(), *self.sample(links[:20], 2)])
        op = self.choice(["insert", "insert", "delete", "delete", "upsert"])
        return link | {"table_name": self.choice(list(LINK_TABLES)), "op": op}

    def message(self, seq_no):
        index_name = self.choice(list(NAME_FIELD))
        doc_id = self.maybe(self.ids("genre"))
        name = self.maybe(["x", "y", 1])
        document = {"id": doc_id, NAME_FIELD[index_name]: name}
        return seq_no, at(0), index_name, self.maybe([json.dumps(document)])

    def search(self, request_id):
        kind = self.choice([*SCORED_KINDS, "term"])
        index_name = self.choice(list(TEXT_FIELDS))
        keyword_fields = ["id", f"{NAME_FIELD[index_name]}.raw"]
        fields = keyword_fields if kind == "term" else TEXT_FIELDS[index_name]
        must = [(self.maybe(fields), self.text()) for _ in range(self.randrange(3))]
        query_text = self.choice([self.text(), self.choice(_NAMES), "k1"])
        return search_request(
            request_id, kind, query_text, self.maybe(fields), index_name, must
        )


def random_tables(seed: int) -> dict[str, list]:
    """Generate rows for all input tables. Film, person and genre IDs intentionally overlap."""
    rng = _RandomDataGenerator(seed)
    links = [rng.link() for _ in range(220)]
    entities = {
        t: [rng.entity(entity_id, -1) for entity_id in rng.ids(t)[:-1]]
        for t in ENTITY_TABLES
    }
    watermarks = [LOG_START - timedelta(days) for days in (1, 2, 3)]
    return entities | {
        "person_film_work": links + links[:10],
        "genre_film_work": links[:50],
        "entity_changes": rng.log([rng.entity_change() for _ in range(45)]),
        "link_changes": rng.log([rng.link_change(links) for _ in range(60)]),
        "load_queue": [rng.message(seq_no) for seq_no in range(40)] * 2,
        "sync_state": [
            (key, rng.maybe(watermarks))
            for key in rng.sample([*STATE_KEYS.values()], 4)
        ],
        "search_requests": [rng.search(request_id) for request_id in range(120)],
        "stop_words": [
            ("the", "en"),
            ("a", "en"),
            ("и", "ru"),
            ("lamp", "ru"),
            ("star", "de"),
        ],
    }
