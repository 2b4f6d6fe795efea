"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """document row rows text_hash digest recipe chunk route start length content spans found
earlier stays kept keep_id class_id n_words n_removed score rejected statistics label ids offset
sequence_id host path rule verdict payload block date record_id content_key original draw""".split()


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    word_lengths = rng.choices(range(2, 8), k=n_words)
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in word_lengths)


def make_edge_case_rows():
    """Return rows with null, blank, Unicode and long text, null and reused ids, and duplicates."""
    passage = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, passage),
        (4, passage),
        (5, passage.replace(" ", " \n")),
        (None, passage),
        (None, generate_text(2, 50)),
        (None, None),
        (6, generate_text(3, 50)),
        (6, f"{generate_text(4, 20)} {generate_text(3, 50)}"),
        (-7, "größe naïve 漢字 😀 \x00 " * 30),
        (2**40, f"{generate_text(5, 200_000)} {passage} {generate_text(6, 30)}"),
        (8, "two words"),
        (9, "two  words "),
    ]


def documents(spark, rows, n_partitions=3, clashing=True):
    """Create a DataFrame of (doc_id, text) rows, optionally adding ``CONFLICTING_COLUMNS``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    for name in CONFLICTING_COLUMNS if clashing else []:
        columns[name] = pa.array(["extra"] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def read_documents(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
