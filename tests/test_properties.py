"""Property-based tests for invariants that hold for any league."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import groupby
from math import floor

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.helpers import NOON, create_df, collect_values
from touchline.operators import bands, history, standings

MATCHES_SCHEMA = (
    "match_id string, season string, league string, kickoff timestamp, turn int,"
    " team_1 string, team_2 string, goals_1 int, goals_2 int"
)

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


@st.composite
def leagues(draw) -> list[tuple]:
    teams_strategy = st.lists(
        st.sampled_from("ABCDEF"), min_size=2, max_size=2, unique=True
    )
    match_strategy = st.tuples(
        st.integers(0, 9),
        st.none() | st.integers(1, 3),
        teams_strategy,
        st.integers(0, 3),
        st.integers(0, 3),
    )
    matches = draw(st.lists(match_strategy, min_size=12, max_size=40))
    return [
        (
            f"m{n:02d}",
            "season",
            "league",
            NOON + timedelta(day),
            round_no,
            *teams,
            goals_1,
            goals_2,
        )
        for n, (day, round_no, teams, goals_1, goals_2) in enumerate(matches)
    ]


@few_examples
@given(leagues())
def test_rankings_match_reference_implementation(spark, matches):
    sorted_matches = sorted(matches, key=lambda match: (match[3], match[0]))
    points, expected = Counter(), []
    for _, group in groupby(sorted_matches, key=lambda match: match[4] or match[0]):
        round_matches = list(group)
        for *_, home, away, goals_1, goals_2 in round_matches:
            points[home] += 3 * (goals_1 > goals_2) + (goals_1 == goals_2)
            points[away] += 3 * (goals_1 < goals_2) + (goals_1 == goals_2)
        for match in round_matches:
            for side, team in enumerate(match[5:7], 1):
                expected.append(
                    (
                        match[0],
                        side,
                        1 + sum(total > points[team] for total in points.values()),
                    )
                )
    rankings = standings.league_rankings(create_df(spark, MATCHES_SCHEMA, matches))
    assert collect_values(rankings, "match_id", "side", "ranking") == sorted(expected)


@few_examples
@given(leagues(), st.integers(0, 9))
def test_pre_match_features_do_not_leak_current_or_future_results(spark, matches, day):
    cutoff = NOON + timedelta(day)
    perturbed_matches = [
        match if match[3] < cutoff else (*match[:7], 9, 9) for match in matches
    ]

    def collect_features_to_cutoff(rows):
        features_df = history.with_previous_match(
            create_df(spark, MATCHES_SCHEMA, rows), {"goals": "goals_{}"}, ["kickoff"]
        )
        return collect_values(
            features_df.filter(features_df.kickoff <= cutoff), *features_df.columns
        )

    assert collect_features_to_cutoff(perturbed_matches) == collect_features_to_cutoff(
        matches
    )


@few_examples
@given(
    st.lists(st.tuples(st.integers(100, 108), st.booleans()), min_size=10, max_size=60)
)
def test_best_odds_range_matches_brute_force_search(spark, bets):
    rows = sorted(
        (cents, f"m{n:02d}", cents - 100 if won else -100, "1")
        for n, (cents, won) in enumerate(bets)
    )
    window_size = len(rows) // 5
    windows = [
        rows[start : start + window_size]
        for start in range(len(rows) - window_size + 1)
    ]

    def mean_profit(window) -> float:
        return (
            floor(
                Fraction(sum(bet[2] for bet in window) * 10, window_size)
                + Fraction(1, 2)
            )
            / 1000
        )

    best_window = max(windows, key=mean_profit)
    result_df = bands.best_odds_range(
        create_df(
            spark,
            "cents bigint, match_id string, profit_cents bigint, market string",
            rows,
        )
    )
    assert collect_values(result_df, "mean_profit", "band_low", "band_high") == [
        (mean_profit(best_window), best_window[0][0] / 100, best_window[-1][0] / 100)
    ]
