"""Small synthetic corpora for the tests."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

SYLLABLES = {
    "en": "the of and ing th ea wh sh ly ou ed st".split(),
    "de": "der die und sch ung keit ü ä ach pf ver ein".split(),
    "ru": "по ст ова ний же ры ть ск мы да не ий".split(),
}

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_NAMES = (
    "key row ticket copies found copy kept keep_id size score fingerprint signature node count "
    "serial language lot votes target taken _salt _start col a.b c`d"
).split()


def generate_prose(seed: int, lang: str = "en", words: int = 120) -> str:
    """Generate sentences of random words built from a language's syllables."""
    rng = random.Random(f"{seed} {lang}")
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def make_documents(count: int = 90) -> list[dict]:
    """Generate distinct documents in three languages, half of them from one source."""
    languages = list(SYLLABLES)
    sources = ["web", "books", "web", "Zines", "web", "éditions"]
    return [
        document(
            n,
            generate_prose(n, languages[n % 3], 60 + n % 200),
            languages[n % 3],
            sources[n // 3 % 6],
        )
        for n in range(count)
    ]


def edge_case_documents() -> list[dict]:
    """Return regular documents plus nulls, blanks, very long texts, ties, and duplicate rows and IDs."""
    long_text = generate_prose(1000, words=30_000)
    return [
        *make_documents(),
        document(100, None),
        document(101, ""),
        document(102, " \t\r\n\x0b\x0c"),
        document(103, "12 + 34 = 46"),
        document(104, generate_prose(1001), lang=None),
        document(105, generate_prose(1002), source=None),
        document(None, generate_prose(1003)),
        document(None, generate_prose(3, "en", 63)),
        document(None, None, None, None),
        document(106, long_text),
        document(107, long_text + " more"),
        document(108, "x" * 50_000),
        *[document(109, generate_prose(1004))] * 3,
        document(109, generate_prose(1004), source="books"),
        document(110, generate_prose(1005)),
        document(110, generate_prose(1006)),
        document(112, generate_prose(1007) + " "),
        document(111, " " + generate_prose(1007)),
        document(-5, generate_prose(1007)),
        document(113, generate_prose(1008).upper()),
        document(114, generate_prose(1008)),
        document(115, "one"),
        document(116, "two words or\x1cone \x00 ▁ É 😀 é 雲"),
        document(
            2**63 - 1,
            "Under the MIT License, the mit-license and the Apache Licence. MIT",
        ),
        document(
            -(2**63), "License: GNU General\nPublic  License. All rights reserved."
        ),
    ]


def edge_case_pages() -> list[dict]:
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        *(
            (n, f"https://example.org/{n}", f"<p>{generate_prose(n % 7)}</p>")
            for n in range(20)
        ),
        (20, None, None),
        (21, "", ""),
        (22, "https://example.org/a b\r\nWARC-Type: revisit/é", fake_record),
        (None, "https://example.org/unnamed", fake_record),
        (None, None, "<p>only without an id</p>"),
        *[(23, "https://example.org/twice", "<p>😀</p>")] * 2,
        *[(-(2**63), "https://example.org/again", "<p>😀</p>")] * 2,
        (2**63 - 1, "https://example.org/long", generate_prose(0, words=300_000)),
    ]
    return [dict(zip(PAGE_SCHEMA.names, row)) for row in rows]


def write_corpus(data_dir: Path, documents: list[dict], pages: list[dict]) -> str:
    """Write each table as three Parquet files and return the data directory."""
    tables = {"documents": (documents, DOCUMENT_SCHEMA), "pages": (pages, PAGE_SCHEMA)}
    for name, (rows, schema) in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_dataframe(
    spark: SparkSession, documents: list[dict], num_partitions: int = 3
) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pylist(documents, DOCUMENT_SCHEMA))
    return df.repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CLASHING_NAMES]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("content"))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower_ascii(text))


def held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 0
