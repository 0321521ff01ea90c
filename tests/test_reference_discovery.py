"""Discovered references against a plain count of every column in every key."""

from __future__ import annotations

import os

import pytest

from landfall.plans.reference_discovery import KEYED_TABLES, MASTER_TABLES, load_levels, master_reference_discovery
from landfall.tables import read_table
from tests.landed_reference import load_rule


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_references_of_the_master_tables(spark, data_root, size):
    folder = os.path.join(data_root, size)
    tables = {name: read_table(spark, folder, name) for name in MASTER_TABLES}
    columns = {(name, c): [v for r in df.select(c).collect() if r[0] is not None and (v := load_rule(r[0])) is not None]
               for name, df in tables.items() for c, kind in df.dtypes if kind == "string"}
    expected = {}
    for (name, column), values in columns.items():
        for other in KEYED_TABLES:
            key = (other, tables[other].columns[0])
            known = set(columns[key])
            matched = sum(v in known for v in values)
            if key != (name, column) and values and 5 * matched >= 4 * len(values):
                expected[name, column, other] = (len(values), matched)
    found = master_reference_discovery(spark, folder).collect()
    assert expected and {(r.table_name, r.column_name, r.ref_table): (r.n_values, r.n_matched) for r in found} == expected
    levels = load_levels({(name, other) for name, _, other in expected}, MASTER_TABLES)
    assert all(r.load_level == levels[r.table_name] for r in found)


def test_load_levels_follow_the_references():
    tables = ["a", "b", "c", "d", "loop1", "loop2", "after"]
    pairs = {("b", "a"), ("c", "b"), ("c", "a"), ("d", "d"), ("loop1", "loop2"), ("loop2", "loop1"), ("after", "loop1"), ("after", "a")}
    assert load_levels(pairs, tables) == {"a": 0, "b": 1, "c": 2, "d": 0, "loop1": None, "loop2": None, "after": None}
