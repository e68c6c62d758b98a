"""Small test corpora. All texts, pages and vectors are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cartloom.definitions import resolve_definition
from cartloom.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "fi": "ka ssa llä yö uu ki tä ai va jo mä pu".split(),
    "ru": "по ст но ра ко то ли же вы ет".split(),
}
# Extra columns added to every test table, named to collide with the operators' output and temporary columns.
CLASHING = (
    "score kept n_words fingerprint component_id ids start length offset shard block bucket first count words "
    "lang_pred is_trusted text_key _text_key _doc_id _doc_id_key _spans _language _dedup _hash dedup vector "
    "payload content original pivot rank a.b"
).split()


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts):
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def edge_case_tables():
    passage = generate_text("passage", 60)
    original = generate_text("original", 900)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "two words",
            "12345 !!! 678",
            "a b c\x85d\x1fe\x00f",
        ),
        "It's we'll 'S ''re  x\n\n y's'd 😀👍🏽 é é ٣٤ 漢字 <|endoftext|> end  ",
        "Same line\n\nSame line\n \nSame line\r\n \n#a* $b% &c| <d>",
        original,
        original,
        original.upper(),
        original.replace(" ", "\n", 5) + " appended",
        f"{generate_text(1, 80)}\n{passage}\n{generate_text(2, 80)}",
        f"{passage}  {generate_text(3, 200)}",
        f"{generate_text(4, 200)}\t{passage}\n",
        "spam and eggs " * 50,
        generate_text("long", 60_000),
        "ab" * 20_000,
    ]
    labelled = [(text, "en") for text in texts]
    labelled += [
        (generate_text(seed, 120, lang), lang)
        for lang in SYLLABLES
        for seed in range(10, 16)
    ]
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(labelled)
    ]
    unlabelled = [
        (-5, generate_text(20, 90, "fi")),
        (1 << 60, passage),
        (None, generate_text(21, 70)),
        (None, generate_text(22, 70)),
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*unlabelled, (14, generate_text(23, 50)), (None, None)]
    ]
    rows += [rows[20], rows[20], rows[15]]

    pages = [
        (7, "https://a.example/x", "<p>same</p>"),
        (3, "https://b.example/ü ñ?q=1\r\nWARC-Type: forged", "<p>same</p>"),
        (None, "https://c.example/", "<p>same</p>"),
        (4, None, None),
        (5, "", ""),
        (
            6,
            "https://d.example/",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00",
        ),
        (8, "https://e.example/", generate_text("page", 300_000)),
        *[(9, "https://f.example/", "<p>twice</p>")] * 2,
    ]
    rng = random.Random(5)
    vectors = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(70)]
    vectors += [vectors[20]] * 30 + [
        [0.0] * 6,
        None,
        [],
        [0.5, -0.25],
        [1.0, None],
        [float("nan")] * 6,
        [float("inf")],
    ]
    embeddings = [*enumerate(vectors), (40, vectors[40]), (-20, vectors[3])]
    embeddings += [(None, vectors[4]), (200, None), (220, [1e30])]
    labels = [(doc_id, 1, 0) for doc_id in range(19, 37, 2)]
    labels += [(16, 0, 0), (19, 1, None), (None, 1, 0), (9, None, None), (999, 1, 0)]
    return {
        "documents": rows,
        "pages": pages,
        "embeddings": embeddings,
        "labels": labels,
    }


def write_corpus(folder, **tables):
    """Write every corpus table (empty unless provided) with the ``CLASHING`` columns and return the directory."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for extra_column in CLASHING:
            table = table.append_column(extra_column, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder, table_name, *columns):
    """Read the given columns of a table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb(folder, sql):
    """Run a DuckDB query against the corpus tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            schema_columns = ", ".join(field.split()[0] for field in schema.split(", "))
            connection.read_parquet(f"{folder}/{name}.parquet").select(
                schema_columns
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder, query_name):
    return run_duckdb(folder, resolve_definition(query_name))
