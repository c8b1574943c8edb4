"""Links between sets, and the components that links make."""

from __future__ import annotations

import numpy as np

from sluice.llm import components, linking
from sluice.llm.scratch import saved


def test_sets_just_similar_enough_are_linked_and_outlines_rule_out_others(spark, monkeypatch):
    stored = {}

    def counted(df, label):
        table = saved(df, label)
        stored[label] = table.count()
        return table

    monkeypatch.setattr(linking, "saved", counted)
    random = np.random.default_rng(5)
    core = random.integers(-(2**62), 2**62, 68)  # in all sets
    rows = []
    for pair in range(12):
        common = [*core, *random.integers(-(2**62), 2**62, 12)]
        for node in (2 * pair, 2 * pair + 1):  # 80 of 100 items are in both, 68 of 112 in any other two
            rows.append((node, [int(item) for item in (*common, *random.integers(-(2**62), 2**62, 10))]))
    sets = spark.createDataFrame(rows, "node bigint, items array<bigint>")
    buckets = sets.selectExpr("7L as bucket", "node")
    found = {row.node: row.component for row in linking.linked_components(buckets, sets, 0.8).collect()}
    assert found == {node: node - node % 2 for node in range(24)}
    assert stored["pairs"] <= linking.PIVOTS


def test_links_that_need_no_hanging_are_written_once(spark, monkeypatch):
    labels = []
    monkeypatch.setattr(components, "saved", lambda df, label: labels.append(label) or saved(df, label))
    links = spark.createDataFrame([(5, 1), (1, 6), (9, 2), (9, 2), (3, 3), (4, None)], "a bigint, b bigint")
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {1: 1, 5: 1, 6: 1, 2: 2, 9: 2}
    assert labels == ["links"]
