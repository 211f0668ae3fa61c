"""Shards of tables in which nearly all rows have copies."""

import numpy as np
import pytest

from sievecraft.llm import sharding
from tests.llm.test_operators import table


@pytest.mark.parametrize("texts, most_cut", [
    ([f"text {i // 10}" if i < 3600 else f"own {i}" for i in range(4000)], 10),
    ([f"text {i // 2}" for i in range(4000)], 10),
    (["same"] * 1300 + [f"text {i // 5}" if i < 2000 else f"own {i}" for i in range(2700)], 14),
], ids=["tens", "pairs", "one large group"])
def test_copies_stay_together_where_most_rows_have_some(spark, texts, most_cut):
    rows = sharding.shard_documents(table(spark, texts), shards=10).toPandas()
    assert (np.sort(rows["shard"] * 400 + rows["slot"]) == np.arange(4000)).all()
    shards = rows.groupby("text_crc32")["shard"].nunique()
    assert (shards - 1).sum() <= most_cut


def test_groups_of_half_a_shard_share_shards():
    places, taken = sharding.pack_groups([50, 30, 70, 50], np.array([100, 100, 100]))
    assert len(places) == 4 and sorted(taken) == [0, 100, 100]
