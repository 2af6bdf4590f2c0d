"""Small test corpora. All texts and URLs are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparing import collect_tuples

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Syllables used to generate synthetic text for each language label.
SYLLABLES = {
    "en": "th er on an re he in ed ing wh".split(),
    "de": "sch ung ei ü ch ge keit zu lich ß".split(),
    "es": "ción ñ que os ado ll í mente ja rr".split(),
    "ru": "ст но то на ен ов ни ра ко щи".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row_key document digest salt _salt _copy count kept keep_id fingerprint least cell key size draw rank copies "
    "target weight verdict score partial row pieces length id lot file place first text_hash host path token terms"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int) -> str:
    """Return ``text`` with one randomly chosen word replaced."""
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def _make_edge_case_documents() -> list[tuple]:
    languages = list(SYLLABLES)
    base_rows = [
        (
            n,
            generate_text(n, 5 + 37 * n % 900, languages[n % 4]),
            languages[n % 4],
            f"s{n % 3}",
        )
        for n in range(60)
    ]
    long_text = generate_text(100, 120_000)
    return [
        *base_rows,
        *[(100 + n, base_rows[20][1], "en", "s0") for n in range(35)],
        *[
            (200 + n, make_near_duplicate(base_rows[20][1], n), "en", "s1")
            for n in range(8)
        ],
        *[base_rows[7]] * 2,
        (7, generate_text(101, 40), "en", "s1"),
        (None, generate_text(102, 30), "en", "s0"),
        (None, generate_text(103, 30, "de"), None, None),
        (None, base_rows[3][1], "ru", "s2"),
        (None, None, None, None),
        (300, None, "en", "s0"),
        (301, "", "de", "s1"),
        (302, " \t\n\x0b\x0c\r", "es", "only blanks"),
        (303, "123 ... 4,5", "en", "S0"),
        (304, "One", "en", "é"),
        (305, "ONE", None, "𝒜"),
        (
            306,
            " ÜBER\u00a0über\u2003x \x1c\x00 𝒜𝒜 漢字  \n\n it's  <|endoftext|> ▁ \u0085 \n",
            "de",
            "\uff21",
        ),
        (307, long_text, "en", None),
        (308, long_text + " tail", "en", "s2"),
        (309, "x" * 70_000, "en", "s2"),
        (-(2**63), generate_text(104, 3), "en", ""),
        (2**63 - 1, generate_text(104, 3), "en", ""),
    ]


EDGE_CASE_DOCUMENTS = _make_edge_case_documents()

EDGE_CASE_PAGES = [
    (1, "https://example.org/es/page"),
    (1, "https://example.org/es/page"),
    (1, "HTTP://WWW.Example.ORG/en/12?x=/es/#y"),
    (None, "http://a.example.org/EN/1"),
    (3, "http://badexample.org/es/"),
    (4, "http://example.org"),
    (5, "http://example.org?/es/"),
    (6, "http://example.org:80/es/"),
    (7, "example.com/de/"),
    (8, None),
    (9, ""),
    (10, "a://b://shop.com/de/"),
    (11, "://com/de/\n" + "long/" * 20_000),
    (12, "ftp://ÄB.com/fr/#"),
    (13, "http://shop.com/de"),
]


def _make_edge_case_embeddings() -> list[tuple]:
    rng = random.Random(0)
    base_rows = [(n, [rng.gauss(0, 0.3) for _ in range(8)]) for n in range(120)]
    invalid_vectors = [
        None,
        [None] * 8,
        [1.0, float("nan")],
        [float("inf")],
        [float("-inf"), 0.5],
    ]
    return [
        *base_rows,
        *[(200 + n, base_rows[50][1]) for n in range(60)],
        *[
            (50 * (10 + n), vector)
            for n, vector in enumerate(
                [*invalid_vectors, [], [0.0] * 8, [2.0], [-1e-9] * 20]
            )
        ],
        *[base_rows[100]] * 2,
        (None, base_rows[0][1]),
        (-50, base_rows[1][1]),
    ]


EDGE_CASE_EMBEDDINGS = _make_edge_case_embeddings()


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table with the schema of table ``name``. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_NAMES} | {"odd.name": lit(1)}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_tuples(df, *columns or ["*"]))
