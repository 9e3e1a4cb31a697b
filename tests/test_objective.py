import pytest

from gridtally.operators.objective import cost_optimal_tau, cost_weights
from tests.support import make_df, collect_sorted

SCHEMA = "fit string, price_day_ahead double, price_long double, price_short double"


def test_tau_balances_long_and_short_penalties(spark):
    cases = {
        "symmetric": ([(80, 120)], 0.5),
        "short is dear": ([(90, 140)], 0.2),
        "long is dear": ([(40, 110)], 6 / 7),
        "windfalls don't offset": ([(90, 140)] * 380 + [(500, 140)] * 20, 0.191919),
        "clamped from below": ([(100, 200)], 0.05),
        "clamped from above": ([(0, 100)], 0.95),
        "half-priced rows don't count": ([(80, 120), (None, 900), (-900, None)], 0.5),
        "one dual row is enough": ([(90, 90)] * 499 + [(90, 500)], 0.925926),
        "no prices": ([(None, 140)], None),
        "single pricing": ([(250, 250), (10, 10)], None),
        "neither side loses": ([(110, 90)], None),
    }
    history_df = make_df(
        spark,
        SCHEMA,
        [
            (name, 100, *pair)
            for name, (price_pairs, _) in cases.items()
            for pair in price_pairs
        ],
    )
    fits = collect_sorted(
        cost_optimal_tau(history_df, ["fit"]), "fit", "tau", "objective"
    )
    assert {name: tau for name, tau, _ in fits} == pytest.approx(
        {name: tau for name, (_, tau) in cases.items()}, abs=1e-6
    )
    assert all(
        objective == ("mw" if tau is None else "euros") for _, tau, objective in fits
    )


@pytest.mark.parametrize("keys", [["fit"], []])
@pytest.mark.parametrize(
    ("long_prices", "weights"),
    [
        ([100] * 50 + [300] * 50, {100: 0.05, 300: 2.0}),
        ([110] * 199 + [50_000], {110: 1.0, 50_000: 1.0}),
        ([90, 90, 70, 70, None], {90: 0.5, 70: 1.5, None: 1.0}),
        ([100, 100], {100: None}),
        ([None], {None: None}),
    ],
)
def test_weights_scale_with_capped_price_spread(spark, keys, long_prices, weights):
    history_df = make_df(
        spark, SCHEMA, [("only", 100, price, None) for price in long_prices]
    )
    assert dict(
        collect_sorted(cost_weights(history_df, keys), "price_long", "weight")
    ) == pytest.approx(weights)
