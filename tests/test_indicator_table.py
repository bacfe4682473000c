"""The indicator table agrees with the single-indicator operators on the same date-filtered bars."""

import os
from collections import Counter

import pandas as pd
import pytest

from marketpanel.functions.windows import series
from marketpanel.operators import indicators as ind
from marketpanel.operators import panel as pn
from marketpanel.operators.prepare import filter_date_range
from marketpanel.plans.indicators import INDICATOR_END, INDICATOR_START
from marketpanel.plans.inputs import Inputs

KEYS = ["date", "ticker"]


def pieces(bars, market):
    """Each block computed on its own, the way the single-indicator jobs compute it."""
    w = series()
    out = ind.simple_returns(bars, spec=w)
    out = ind.log_returns(out, spec=w)
    out = ind.bar_shape(out, spec=w)
    out = ind.volume_change(out, spec=w)
    out = ind.true_range(out, spec=w)
    out = ind.rolling_return_stats(out, spec=w)
    out = ind.average_true_range(out, spec=w)
    out = ind.volume_zscores(out, spec=w)
    out = ind.bollinger_bands(out, spec=w)
    out = out.join(market.select("date", "market_ret"), "date", "left")
    out = ind.market_beta(out, spec=w)
    recursive = ind.recursive_indicators(bars.select(*KEYS, "adj_close", "volume"))
    return out.join(recursive.drop("adj_close", "volume"), KEYS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indicator_table_matches_single_indicators(spark, data_root, folder):
    t = Inputs(spark, os.path.join(data_root, folder))
    bars = filter_date_range(t.clean_bars(), INDICATOR_START, INDICATOR_END)
    market = pn.index_returns(t.index_levels)
    table = ind.indicator_table(bars, market)
    assert len(table.columns) == 2 + len(ind.INDICATORS) + len(ind.MARKET_BLOCK)
    cols = ["ret_1", "ret_60", "logret_5", "oc_gap", "vol_chg", "tr", "vol_ret_20", "atr_14", "dvol_z_60",
            "bb_pos", "beta_60", "corr_60", "vol_ema_20", "rsi_14", "macd_signal", "macd_hist"]
    got = table.select(*KEYS, *cols).orderBy(*KEYS).toPandas()
    want = pieces(bars, market).select(*KEYS, *cols).orderBy(*KEYS).toPandas()
    assert len(got) == bars.count()
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-12, atol=1e-15)


def test_no_window_expression_is_computed_twice(spark, sf0001):
    t = Inputs(spark, sf0001)
    plan = ind.indicator_table(t.clean_bars(), pn.index_returns(t.index_levels))._jdf.queryExecution().optimizedPlan()
    found, nodes = Counter(), [plan]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            found.update(node.windowExpressions().apply(i).child().sql() for i in range(node.windowExpressions().size()))
    assert len(found) > 90 and max(found.values()) == 1, found.most_common(3)
