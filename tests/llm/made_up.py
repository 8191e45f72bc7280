"""Generators for small test corpora. All texts, URLs and insults are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "labels": {"doc_id": _LONG, "toxic": pa.int32()},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "id row rank digest winner place found score label tag bytes size shard slot serial ticket"
    " fingerprint host path rule word vector held_out scan token_ids kept start tokens a.b"
).split()

SYLLABLES = {
    "en": "th he in er an re on at ing ly".split(),
    "de": "sch ein ung keit ver ch ü ß tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
TOXIC_WORDS = ("blockhead", "numbskull", "dunderpate", "nincompoop")


def prose(random: Random, words: int, language: str = "en") -> str:
    """Generate random text whose words each have one to three syllables from ``language``."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(words)
    )


def abusive(random: Random, words: int, insults: tuple[str, ...] = TOXIC_WORDS) -> str:
    """Generate random text with an insult after every twenty words."""
    return " ".join(
        f"{prose(random, 20)} {random.choice(insults)}." for _ in range(words // 20)
    )


def write_corpus(
    corpus_dir: Path, extra_columns: Iterable[str] = (), **tables: list[tuple]
) -> str:
    """Write all four tables as Parquet with ``extra_columns`` added. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        for column in extra_columns:
            table = table.append_column(column, pa.array(["own"] * len(rows), _TEXT))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with unique ids, nulls, ties, and duplicate, empty, long and unusual texts."""
    random = Random(3)
    duplicate = prose(random, 400)
    texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "12 34 !?",
            "one",
            "One  two",
            "a\0b \x1c c\u00a0d \u2581e",
        ],
        *[
            "İSTANBUL ÉCOLE \N{KELVIN SIGN} 😀 漢字",
            "CC BY cc_by\nall RIGHTS, reserved écc by",
        ],
        *[
            duplicate,
            duplicate,
            f" {duplicate}\n",
            duplicate.replace(" ", "\t"),
            f"{duplicate} more",
        ],
        prose(random, 70_000) + " General Public License",
    ]
    texts = [(text, None if i % 3 else "en") for i, text in enumerate(texts)]
    texts += [(prose(random, 60, language), language) for language in [*SYLLABLES] * 12]
    num_non_toxic = len(texts)
    texts += [(abusive(random, 100), "en") for _ in range(20)]
    sources = [None, "hot", "hot", "other"]
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "HTTP://Example.ORG/es/",
        "x://ÉÜ.com/de/?a=b://c",
    ]
    urls += [
        "http://a.org",
        "http://a.org:80/",
        "http://org/#x",
        "http://" + "ab" * 400 + ".com/",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    vectors += [[float(i % 4), 1.0] for i in range(40)]
    return {
        "documents": [(n, *text, sources[n % 4]) for n, text in enumerate(texts)],
        "labels": [
            (n, None if n == 20 else int(n >= num_non_toxic)) for n in range(len(texts))
        ],
        "pages": [
            (n, url, None if n % 2 else "<p>a b</p>") for n, url in enumerate(urls)
        ],
        "embeddings": list(enumerate(vectors)),
    }


def add_invalid_ids(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Extend each table with duplicate rows, rows with null ids and a row that reuses an id."""
    return {
        name: [
            *rows,
            *[rows[9]] * 3,
            *[(None, *rows[8][1:])] * 2,
            (rows[4][0], *rows[7][1:]),
        ]
        for name, rows in tables.items()
    }
