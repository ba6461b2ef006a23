"""Unit tests for the column expressions, with hand-computed expected values."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, length, transform

from tests.helpers import create_df, collect_rows
from touchline.functions import expressions, lineups, markup, odds, outcomes, text


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(function, input_types: str, *cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        input_df = create_df(spark, schema, [case[:-1] for case in cases])
        result_df = input_df.select(
            function(*map(col, input_df.columns)).alias("result")
        )
        assert [row["result"] for row in collect_rows(result_df)] == [
            case[-1] for case in cases
        ]

    return assert_cases


def test_number_parsers_accept_only_plain_decimals(check):
    invalid_inputs = ("", "-", "1.", ".5", "1e3", "NaN", "1d", "1 2", "١", " 1", None)
    check(
        text.parse_number,
        "string",
        (" +1.50\r\n", 1.5),
        ("-3", -3.0),
        *((value, None) for value in invalid_inputs),
    )
    check(
        text.parse_whole_number,
        "string",
        ("2.0", 2),
        ("-2", -2),
        ("2.5", None),
        ("9999999999", None),
    )
    check(
        text.parse_percent,
        "string",
        (" 55% ", 55.0),
        ("50.5%", 50.5),
        ("55", 55.0),
        ("%", None),
    )


def test_parse_kickoff_requires_valid_timestamp_in_supported_format(check):
    invalid_inputs = (
        "29.02.2021 12:00",
        "01.03.2021 24:00",
        "1.03.2021 12:00",
        "01.03.2021",
        "01.03.2021 12:00\n",
        "2021-03-01 12:00",
        "2021-03-01 12:00:60",
        "2021-03-01T12:00:00",
        "01.01.0000 12:00",
        None,
    )
    check(
        text.parse_kickoff,
        "string",
        ("29.02.2020 13:30", datetime(2020, 2, 29, 13, 30)),
        ("2021-03-28 02:30:05", datetime(2021, 3, 28, 2, 30, 5)),
        *((value, None) for value in invalid_inputs),
    )


def test_competition_heading(check):
    check(
        lambda heading: array(
            *(part.cast("string") for part in text.split_competition(heading).values())
        ),
        "string",
        ("LAND: First League - Kolejka 7", ["LAND", "First League", "7"]),
        ("A: B: Pro-Liga - Grupa 1 - Kolejka 12", ["A: B", "Pro", "12"]),
        ("Liga 2", [None, "Liga 2", "2"]),
        (": Liga 2 - Finał 1/8", ["", "Liga 2", None]),
    )


def test_fold_label_strips_diacritics(check):
    check(
        text.fold_label,
        "string",
        ("Żółte kartki", "Zolte_kartki"),
        ("Strzały na bramkę", "Strzaly_na_bramke"),
    )


def test_entities_are_decoded_once(check):
    def extract_paragraph_text(html):
        return markup.text(
            markup.find_element(markup.normalize_html(html), markup.Selector(("p",)))
        )

    check(
        extract_paragraph_text,
        "string",
        ("<p>&amp;lt; &#38;gt; &lt;b&gt;</p>", "&lt; &gt; <b>"),
        (
            "<p>&#x1F600;&#322;&oacute;&amp &unknown; &#xD800; &</p>",
            "😀łó& &unknown; � &",
        ),
        ("<p>a<!-- </p> -->b<style>p {}</style>c</p>d", "abc"),
        ("<p></p>", ""),
        ("<pre>no paragraph</pre>", None),
    )


def test_find_element_matches_end_tag_regardless_of_length_or_depth(check):
    selector = markup.Selector(("div",), ("x",))
    deep_html = '<div class="x">' + "<div>a" * 3000 + "</div>" * 3000 + "b</div>c"
    long_html = '<div class="x">' + "<div>a</div>" * 50_000 + "</div>c"
    check(
        lambda html: length(
            markup.text(markup.find_element(markup.normalize_html(html), selector))
        ),
        "string",
        (deep_html, 3001),
        (long_html, 50_000),
        ('<div class="x">a</span><i title="<div>">b<br></DIV>c', 2),
        ('<section><div class="x">a<div>b</section>c', 2),
        ('<div class="x">&;&:', 4),
        ("", None),
        (None, None),
    )


def test_regex_tag_pairing_matches_fallback_scan(spark, monkeypatch):
    # Synthetic malformed HTML: unmatched, unclosed, misnested and quoted tags.
    malformed_fragments = [
        "<div>",
        "</div>",
        "</DIV >",
        "<p>",
        "</b>",
        "<br>",
        "<div/>",
        "&",
        "&;",
        "<",
        "1 > 0",
    ]
    malformed_fragments += [
        '<i title="<b>x</b>">',
        "<!-- </div> -->",
        "<a&b>",
        "</a&b>",
    ]
    rng = random.Random(7)

    def generate_html(depth: int) -> str:
        if rng.random() < 0.12:
            return rng.choice(malformed_fragments)
        if depth == 0:
            return f"w{rng.randrange(1000)}"
        tag = rng.choice(["div", "div", "p", "b"])
        inner_html = "".join(
            generate_html(rng.randrange(depth // 2, depth))
            for _ in range(rng.randrange(4))
        )
        return f'<{tag} class="c{depth}">{inner_html}</{tag}>'

    pages_df = create_df(
        spark,
        "id int, html string",
        [(n, generate_html(9) + generate_html(9)) for n in range(300)],
    )

    def collect_texts() -> list:
        elements = markup.elements(
            markup.normalize_html("html"), markup.Selector(("div", "p", "b", "i"))
        )
        return sorted(pages_df.select("id", transform(elements, markup.text)).collect())

    regex_results = collect_texts()
    monkeypatch.setattr(markup, "_PATTERN_PASSES", 0)
    assert regex_results == collect_texts()
    assert sum(len(texts) for _, texts in regex_results) > 3000


def test_formations_are_classified_into_three_groups(check):
    check(
        lineups.formation_group,
        "string",
        ("5-2-3", "defensive"),
        (" 4 - 3 - 3", "offensive"),
        ("3-5-2", "offensive"),
        ("4-2-3-1", "balanced"),
        *((invalid, None) for invalid in ("10", "4-4-3", "4 - 4 -", "?", None)),
    )


def test_outcomes(check):
    check(
        outcomes.match_outcome,
        "int int",
        (2, 1, 1),
        (1, 1, 0),
        (0, 1, 2),
        (None, 1, None),
    )
    check(
        outcomes.margin_label,
        "double double",
        (1.5, 1.0, 1),
        (1.4, 1.0, 0),
        (1.0, 1.4, 0),
        (1.0, 1.5, 2),
    )


def test_prices_round_half_up_and_must_be_positive(check):
    invalid_prices = (0.004, 0.0, -1.0, float("nan"), None)
    check(
        odds.offered_price,
        "double",
        (1.005, 1.01),
        (2.675, 2.68),
        (0.005, 0.01),
        *((p, None) for p in invalid_prices),
    )


def test_derived_prices(check):
    check(
        odds.pair_price,
        "double double",
        (2.0, 4.0, 1.33),
        (2.01, 2.01, 1.01),
        (2.0, None, None),
    )
    check(
        odds.single_price,
        "double double double",
        (1.25, 1.25, 2.5, 1.67),
        (1.25, 2.5, 1.25, 5.0),
        (4.0, 4.0, 1.25, None),
        (3.0, 1.5, 1.0, None),
    )


def test_bins_are_right_closed_with_exact_edges(check):
    def assign_bin(price):
        return odds.odds_bin(odds.to_cents(price), 100, 300, 20)

    check(
        assign_bin,
        "double",
        (0.99, None),
        (1.0, 0),
        (1.2, 0),
        (1.21, 1),
        (1.6, 2),
        (3.0, 9),
        (3.01, None),
    )


def test_bet_settlement(check):
    check(
        odds.result_bet_won,
        "string int",
        ("1x", 0, True),
        ("12", 0, False),
        ("x2", 2, True),
        ("1", 2, False),
    )
    check(
        odds.line_bet_edge,
        "string double int int",
        ("above", 2.0, 1, 1, 0.0),
        ("below", 2.5, 1, 1, 0.5),
        ("handicap_1", -1.0, 2, 1, 0.0),
        ("handicap_1", -0.5, 2, 1, 0.5),
        ("handicap_2", 1.5, 2, 1, 0.5),
    )


def test_rounded_quotient_rounds_ties_towards_positive_infinity(check):
    check(
        expressions.rounded_quotient,
        "bigint bigint",
        (5, 2, 3),
        (-5, 2, -2),
        (-7, 4, -2),
        (1, 3, 0),
    )


def test_lineup_expansion(check):
    def make_lineup(found_count, *players):
        return {"found_count": found_count, "players": list(players)}

    check(
        lambda formation, *lines: lineups.expand_lineup(formation, lines),
        "string string string string string",
        (
            "4-4-2",
            "6.5",
            "6.1-6.2-6.3",
            "7-7-7-7",
            "8-8",
            make_lineup(11, 6.5, 6.1, 0, 6.2, 6.3, 7, 7, 7, 7, 8, 8),
        ),
        (
            "4-4-2",
            "6.5",
            "6.1-6.2",
            "7-7-7-7",
            "8-8",
            make_lineup(10, 6.5, 6.1, 0, 6.2, 7, 7, 7, 7, 8, 8, 0),
        ),
        (
            "4 - 4 - 2",
            "b/o",
            None,
            "1-2-3-4-5",
            "8-9",
            make_lineup(12, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 8),
        ),
        (
            "1-999999999",
            "6",
            "b/o",
            None,
            "7",
            make_lineup(1_000_000_001, 6, *[0] * 10),
        ),
        ("4-4-2", None, "6", "7", "8", None),
        ("4 - 4 -", "6", "6", "7", "8", None),
    )
