import os

import pytest

from labourcost.llm.components import connected_components
from labourcost.llm.stored import FREE_SHUFFLES, discard, stored
from labourcost.session import shared_dir


def test_only_stored_tables_are_removed(spark):
    before, setting = set(os.listdir(shared_dir(spark))), spark.conf.get(FREE_SHUFFLES)
    kept, gone = (stored(spark.range(10).groupBy("id").count(), "numbers") for _ in range(2))
    discard(gone)
    assert len(set(os.listdir(shared_dir(spark))) - before) == 1 and kept.count() == 10
    assert spark.conf.get(FREE_SHUFFLES) == setting
    with pytest.raises(KeyError):
        discard(spark.range(3))


def test_components_leave_their_result_alone(spark):
    before = set(os.listdir(shared_dir(spark)))
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a bigint, b bigint")
    found = connected_components(links)
    assert len(set(os.listdir(shared_dir(spark))) - before) == 1
    assert {r.component for r in found.collect()} == {0}
