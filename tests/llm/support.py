"""Builders for test DataFrames with conflicting column names, and reference implementations of several operators."""

import re
from functools import cache

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from featureloom.llm.tokenizing import get_tokenizer_path
from featureloom.runtime import create_local_df
from tests.support import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id ids key node row found shard chunk vector score rank spans span start length copies rate host path
    template posterior domain features whole stop n_turns x""".split()


def table(spark, rows, schema):
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a test DataFrame from (``doc_id``, ``text``) rows."""
    return table(spark, rows, "doc_id long, text string")


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_unchunked(name, text, end_id):
    """Encode ``text`` in a single tokenizer call and return its token ids followed by ``end_id``."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def reference_connected_components(ids, has_edge):
    """Return each row's degree and the minimum id in its connected component, by testing all pairs of row indices."""
    neighbours = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            visited, frontier = {start}, [start]
            while frontier:
                unvisited = set(neighbours[frontier.pop()]) - visited
                visited |= unvisited
                frontier += unvisited
            min_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [(len(adjacent), min_ids[i]) for i, adjacent in enumerate(neighbours)]


def uses_only_native_operators(df):
    """Return whether the physical plan is free of Python, pandas and Arrow operators."""
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
