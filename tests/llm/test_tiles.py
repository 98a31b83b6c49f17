"""Tests that lines compared across many tiles are shuffled and materialized only once."""

from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, random_text
from tests.support import plan_of, rows_of
from tillhouse.llm import linking
from tillhouse.llm.fuzzy_lines import remove_duplicate_lines
from tillhouse.session import copy_session
from tillhouse.sources.scratch import Scratch


def test_equal_length_lines_are_materialized_once_and_tiles_do_not_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_TILES_PER_CORE", 1, raising=False)
    lines = [
        random_text(seed, 30)[:99] + suffix for suffix in "aab" for seed in range(60)
    ]
    with patch.object(
        Scratch, "materialize", autospec=True, side_effect=Scratch.materialize
    ) as materialize_spy:
        deduplicated_df = remove_duplicate_lines(
            make_documents_df(spark, enumerate(lines)), block_bytes=3200
        )
    assert rows_of(deduplicated_df, "doc_id", "n_removed_lines") == list(
        enumerate([0] * 60 + [1] * 120)
    )
    materialized_dfs = [call.args[1] for call in materialize_spy.call_args_list]
    tile_plans = [plan for plan in map(plan_of, materialized_dfs) if "probing" in plan]
    assert tile_plans and not any("Exchange" in plan for plan in tile_plans)
    assert [df.count() for df in materialized_dfs if "text" in df.columns] == [120]


def test_each_tile_runs_as_a_separate_task(spark):
    session = copy_session(spark, linking.TASK_PER_TILE_CONF)
    tiles = (
        session.range(start, start + 3).select(F.col("id").alias("node"))
        for start in (0, 2, 10)
    )
    with Scratch(session) as scratch:
        components_df = linking.find_components_in_tiles(
            tiles, lambda rows: np.zeros(len(rows), int), scratch
        )
        assert rows_of(components_df, "node", "component") == [
            (1, 0),
            (2, 0),
            (3, 0),
            (4, 0),
            (11, 10),
            (12, 10),
        ]
