"""Test the property queries that return approximate results."""

import numpy as np
import pytest

from statloom.plans import properties


def test_approximate_profile_is_within_error_bounds(run, table):
    profile = run(properties.property_profile_approx).set_index("column_name")
    for name, values in table("property_tax").items():
        assert profile.loc[name, "n"] == values.count()
        assert profile.loc[name, "approx_distinct"] == pytest.approx(
            values.nunique(), rel=0.03
        )
        if name in properties.MEASURES:
            median = profile.loc[name, "p50"]
            assert (values.dropna() < median).mean() <= 0.502 and (
                values.dropna() <= median
            ).mean() >= 0.498


def test_strata_median_uses_reverse_percentile_bootstrap_interval(run, table):
    strata = table("property_tax").query("legal_type == 'STRATA'")
    for _, row in run(properties.strata_median_bootstrap).iterrows():
        year = row["measure"].removesuffix("_price")
        prices = (
            strata[f"{year}_land_value"] + strata[f"{year}_improvement_value"]
        ).to_numpy() / 1e6
        medians = np.nanmedian(
            np.random.default_rng(0).choice(prices, (3000, len(prices))), axis=1
        )
        bounds = np.quantile(medians, [0.005, 0.05, 0.95, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert row["median_price"] == pytest.approx(np.nanmedian(prices))
        assert (
            bounds[0] <= row["boot_low"] <= bounds[1]
            and bounds[2] <= row["boot_high"] <= bounds[3]
        )
        assert row["ci_low"] == pytest.approx(
            2 * row["median_price"] - row["boot_high"], abs=1e-4
        )
