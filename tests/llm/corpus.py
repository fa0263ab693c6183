"""Small synthetic test corpora and brute-force reference implementations."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size position key row word bits _range _digest tile component first group hash count kept "
    "payload segment run"
).split()


def table(spark, rows, schema, n_partitions=3):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(
        n_partitions
    )


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def write_corpus(folder, **rows_by_table) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), name),
            folder / f"{name}.parquet",
        )
    return str(folder)


def query_documents(data_dir, query):
    """Run a DuckDB query on the documents table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.sql(query).fetchall())


def generate_text(seed, n_words, vocabulary=3000):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    tokens = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(token + "." * (rng.random() < 0.1) for token in tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def near_duplicate_components(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(a, b):
        n_shared = len(a & b)
        return n_shared and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)

    return connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
