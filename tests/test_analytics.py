"""Test analytics jobs against hand-computed results."""

from firmledger import analytics
from tests.builders import day, make_register_row, make_finance_row
from tests.support import assert_rows_equal


def test_revenue_concentration_is_scale_invariant(spark, inputs):
    scales = {"tiny": 1e-200, "plain": 1.0, "huge": 1e200}
    revenues = {"a": 1, "b": 1, "c": 1, "d": 2, "e": 5}
    firms = [
        (code + name, code, revenue)
        for code in scales
        for name, revenue in revenues.items()
    ]
    data_dir = inputs(
        smb=[
            make_register_row(tin, "2020-1-1", "2020-6-1", activity_code_main=code)
            for tin, code, _ in firms
        ],
        revexp=[
            make_finance_row(tin, 2020, revenue * scales[code])
            for tin, code, revenue in firms
        ],
    )
    metrics_df = analytics.revenue_concentration(spark, data_dir).drop("revenue_sum")
    assert_rows_equal(metrics_df, [(2020, code, 5, 0.32, 0.9, 0.36) for code in scales])


def test_entries_and_exits_count_registration_gaps_but_not_relocations(spark, inputs):
    register_rows = [
        make_register_row("moves", "2020-01-01", "2020-01-31"),
        make_register_row("moves", "2020-02-01", "2099-12-31", region="South"),
        make_register_row("pauses", "2020-01-01", "2020-01-31"),
        make_register_row("pauses", "2020-03-01", "2020-03-31"),
    ]
    expected = [
        (day("2020-01-01"), "North", 1, 2, 2, 1),
        (day("2020-02-01"), "South", 1, 1, 0, 0),
        (day("2020-03-01"), "South", 1, 1, 0, 0),
        (day("2020-03-01"), "North", 1, 1, 1, 1),
    ]
    assert_rows_equal(
        analytics.monthly_stock_and_flow(spark, inputs(smb=register_rows)), expected
    )


def test_grid_cells_cluster_diagonally_but_not_across_antimeridian(spark, inputs):
    points = [("-0.01", "-0.01"), ("0.01", "0.01"), ("0", "180"), ("0.07", "-180")]
    register_rows = [
        make_register_row(lon, "2020-01-01", "2099-12-31", lat=lat, lon=lon)
        for lat, lon in points
    ]
    cells_df = analytics.business_agglomerations(
        spark, inputs(smb=register_rows), min_organizations=1
    )
    expected = [
        (-1, -1, -1, 2),
        (0, 0, -1, 2),
        (0, 2880, 2880, 1),
        (1, -2880, -2880, 1),
    ]
    assert_rows_equal(
        cells_df.select("cell_y", "cell_x", "cluster_x", "cluster_cells"), expected
    )
