"""Small corpora shared by the corpus operator tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", "int64"),
        ("text", "string"),
        ("lang", "string"),
        ("source", "string"),
        ("n_chars", "int64"),
    ]
)

SYLLABLES = {
    "fi": ["kaa", "lo", "mi", "nen", "ssa", "tä", "vuo", "ja"],
    "pl": ["prze", "szcz", "ow", "ył", "ego", "rzy", "nie", "ka"],
    "ru": ["про", "сто", "ни", "ва", "ло", "жи", "ка", "тель"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 ... !!!",
    "a",
    "two words",
    "two \t words",
    "TWO\vWORDS\r\n",
    "no break and\u0085more   white　 space  ",
    "İstanbul straße ǅ ́ é 😀 漢字 \x00\x1f\x7f",
    "it's they'll 'd   spaced\n\n\nlines \n <|endoftext|> end",
    "x" * 5000,
    "same line\nsame line\n \n \nsame line",
]


def generate_text(language: str, num_words: int, seed: object = 0) -> str:
    """Generate deterministic pseudo-words from the syllables of a language."""
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text, language) rows covering prose, all edge-case texts, a very long text, duplicates and nulls."""
    rows = [
        (i, generate_text(language, 80, i), language)
        for i, language in enumerate([*SYLLABLES] * 12)
    ]
    rows += [(100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, generate_text("fi", 30_000), "fi"),
        (-5, rows[1][1], None),
        rows[2],
        rows[2],
    ]
    rows += [(300 + i, rows[0][1].replace(" ", "\n ", i % 3), "fi") for i in range(25)]
    return [
        *rows,
        (None, generate_text("ru", 70, "nameless"), "ru"),
        (None, generate_text("pl", 70, "nameless"), "pl"),
        (None,) * 3,
    ]


def write_documents(corpus_dir, rows: list[tuple]) -> str:
    """Write (id, text, language) rows as the ``documents`` table, split across three Parquet files."""
    (corpus_dir / "documents.parquet").mkdir()
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, (*row, "made-up", row[1] and len(row[1]) or 0))
        )
        for row in rows
    ]
    for part in range(3):
        table = pa.Table.from_pylist(records[part::3], DOCUMENTS_SCHEMA)
        pq.write_table(table, corpus_dir / "documents.parquet" / f"{part}.parquet")
    return str(corpus_dir)
