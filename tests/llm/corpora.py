"""Small test corpora. All texts, addresses and insults are synthetic."""

import random

import pyarrow as pa

DOC_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "block",
    "offset",
    "count",
    "cell",
    "tokens",
    "copy",
    "kept",
    "words",
    "group",
]

_SYLLABLES = "ka lo mi ru se ta vo ne pi du ré ño gü ba zen for".split()


def generate_text(seed, num_words, words_per_line=40):
    """Generate text from random three-syllable words, so different seeds share no word sequences."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def doc(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_rows():
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        doc(9001, None),
        doc(9002, ""),
        doc(9003, " \t\n\x0b\x0c\r"),
        doc(None, generate_text("no id", 60)),
        doc(9004, generate_text("no origin", 60), lang=None, source=None),
        doc(9005, generate_text("long", 20_000)),
        doc(9006, generate_text("twice", 90)),
        doc(9006, generate_text("twice", 90)),
        doc(9007, generate_text("one id", 60)),
        doc(9007, generate_text("two texts", 60)),
        doc(-(2**62), "ÉCOLE Straße İstanbul 日本語 🙂\x00 é <|endoftext|> don't  "),
    ]


def create_df(spark, rows, schema=DOC_SCHEMA):
    """Create a multi-partition DataFrame from the rows, with ``CONFLICTING_COLUMNS`` added."""
    table = pa.Table.from_pylist(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(rows):
    return [row | {name: name for name in CONFLICTING_COLUMNS} for row in rows]


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
