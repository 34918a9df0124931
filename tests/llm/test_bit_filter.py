import numpy as np

from landfall.llm.bit_filter import filter_for, may_hold


def test_all_wanted_hashes_pass_and_few_others(spark):
    pick = np.random.default_rng(1)
    wanted, others = (pick.integers(-2**63, 2**63 - 1, 20_000) for _ in range(2))
    table = filter_for(spark.createDataFrame([(int(h),) for h in wanted], "h long")).value
    assert may_hold(table, wanted).all()
    assert may_hold(table, others.reshape(-1, 4)).mean() < 0.001


def test_nothing_passes_an_empty_filter(spark):
    table = filter_for(spark.createDataFrame([], "h long")).value
    assert not may_hold(table, np.array([0, -1, 5])).any()
