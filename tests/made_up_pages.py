"""Synthetic match pages for tests, including edge cases and deliberately malformed HTML."""

import re

from tests.helpers import NOON

_FORMATION_CLASSES = (
    "wcl-cell_LDXJM extra wcl-overline_rOFfd wcl-scores-overline-02_n9EXm"
)


def make_fetch(page_id: int, match_id: str, tab: str, html: str | None) -> dict:
    url = f"https://example.test/{page_id}"
    row = (page_id, match_id, "1999-2000", tab, url, NOON, html)
    return dict(
        zip(("page_id", "match_id", "season", "tab", "url", "fetched_at", "html"), row)
    )


def make_stats_page(
    competition="LAND: League - Kolejka 7", home="Home", score=("2", "1"), rows=()
) -> str:
    return f"""<html><body><span class="tournamentHeader__country">{competition}</span>
    <div class="duelParticipant__startTime"><div> 01.02.2021 15:00 </div><div>late</div></div>
    <DIV id=h CLASS='x duelParticipant__home'><a class="participant__participantNameLink">no</a>
      <div><a href="/t?a>b" class=participant__participantName>{home}</a></div></DIV>
    <div class="detailScore__wrapper">
      <span>{score[0]}</span><span>-</span><span>{score[1]}</span></div>
    <div data-class="duelParticipant__away"><a class="participant__participantName">Decoy</a></div>
    <div class="duelParticipant__away"><a class="participant__participantName">Away<br></div>
    {"".join(rows)}<p>unclosed"""


def make_stat_row(label: str | None, *values: str) -> str:
    cells = [
        f'<div><strong data-testid="wcl-scores-simpleText-01">{value}</strong></div>'
        for value in values
    ]
    if label is not None:
        cells.insert(
            1, f'<div data-testid="wcl-statistics-category"><span>{label}</span></div>'
        )
    return f'<div class="wcl-row_OFViZ">{"".join(cells)}</div>'


def _make_player(rating: str | None) -> str:
    badge = (
        ""
        if rating is None
        else f'<div><span data-testid="wcl-scores-caption1">{rating}</div>'
    )
    return f'<div class="lf__player"><span>9</span>{badge}</div>'


def make_pitch(lines, away=False) -> str:
    rows = "".join(
        f'<div class="lf__line">{"".join(map(_make_player, line))}</div>'
        for line in lines
    )
    return f'<div class="{"lf__formationAway " * away}lf__formation">{rows}{_make_player("1.0")}</div>'


def make_lineups_page(
    *pitches: str, headings=("4 - 4 - 2", "Ustawienie", " 5-4-1 ")
) -> str:
    return "".join(
        f'<span class="{_FORMATION_CLASSES}">{text}</span>' for text in headings
    ) + "".join(pitches)


def make_odds_row(title: str | None, *prices: str, line: str | None = None) -> str:
    """Build the HTML for a bookmaker's odds row.

    The price ``span:1.5`` renders as a span instead of a link, and ``none:-`` as a no-odds cell.
    """
    cells = [] if line is None else [f'<span class="wcl-oddsValue_Fc9sZ">{line}</span>']
    for price in prices:
        cell_type, _, text = price.rpartition(":")
        tag = "span" if cell_type == "span" else "a"
        style = "noOddsCell" if cell_type == "none" else "odd"
        cells.append(
            f'<{tag} class="oddsCell__{style} hot"><span>{text}</span></{tag}>'
        )
    title_attr = "" if title is None else f" title='{title}'"
    bookmaker = f'<div><a data-title="x"{title_attr} class="prematchLink"></a></div>'
    return f'<div class="ui-table__row">{bookmaker}{"".join(cells)}</div>'


def make_deeply_nested_pages(depth: int) -> list[tuple]:
    """Build one match's pages with ``depth`` nested div/span pairs before each container's values."""
    nested_html = "<div><span>" * depth + "</span></div>" * depth
    odds_row = make_odds_row("Zentobet", "1.5", "2.5", "3.5", line="2.5")
    pages = {
        "stats": make_stats_page(rows=[make_stat_row("Faule", "1", "2")]),
        "lineups": make_lineups_page(make_pitch([["7"], ["6", "5"]])),
        **dict.fromkeys(("result", "double_chance", "totals", "handicap"), odds_row),
    }
    start_tag_pattern = (
        r"""(?:__home|row_OFViZ|lf__formation|lf__player|ui-table__row)["']>"""
    )
    return [
        (
            f"deep_{depth}",
            tab,
            re.sub(start_tag_pattern, lambda tag: tag[0] + nested_html, html),
        )
        for tab, html in pages.items()
    ]


def make_edge_case_fetches() -> list[dict]:
    hidden_row = make_stat_row("Ataki", "9", "9")
    rows = [
        make_stat_row("Posiadanie pi&lstrok;ki", " 55% ", "45 %"),
        make_stat_row("Faule", "1", "2"),
        make_stat_row(None, "1", "2"),
        make_stat_row("Spalone", "1"),
        f"<!-- {hidden_row} --><script>var row = '{hidden_row}';</script>",
        make_stat_row("Żółte kartki", "3", "skipped", "4"),
        make_stat_row("Faule", "-", "1e1"),
        make_stat_row("faule", "5", "6"),
        make_stat_row("Podania &lt;długie&gt; &amp;amp; R&D", "1 < 2", ""),
    ]
    bookmaker = "Nowy Zentobet &amp; Co"
    pages = [
        (
            "rich",
            "stats",
            make_stats_page(
                "A: B: Pro-Liga - Grupa 2 - Kolejka x1 07 8",
                "d&#x27;Or &#379;&nbsp;",
                rows=rows,
            ),
        ),
        (
            "rich",
            "lineups",
            make_lineups_page(
                make_pitch([["7"], [None], ["6", None, "b/o"]], away=True),
                make_pitch([["1"]] * 8),
            ),
        ),
        (
            "rich",
            "result",
            make_odds_row(bookmaker, "1", "2", "3")
            + make_odds_row(bookmaker, "4", "span:5", "x", "6", "7")
            + make_odds_row(bookmaker, "8"),
        ),
        (
            "rich",
            "double_chance",
            make_odds_row(bookmaker, "1", "2", "3")
            + make_odds_row(bookmaker, "span:1.1", "none:-"),
        ),
        (
            "rich",
            "totals",
            make_odds_row(bookmaker, "1", "2", line="2.5")
            + make_odds_row(None, "9", line="1")
            + make_odds_row(bookmaker, "3", line="2.5"),
        ),
        (
            "rich",
            "handicap",
            make_odds_row(bookmaker, "none:-", "2", "x", line="-")
            + make_odds_row("zentobet", "1", line="1")
            + make_odds_row(bookmaker),
        ),
        ("rich", "unheard_of", None),
        ("plain", "stats", make_stats_page("Liga 2")),
        ("plain", "lineups", make_lineups_page(headings=("4-4-2", "x"))),
        (
            "plain",
            "result",
            make_odds_row(bookmaker, "1", "2", "3") + make_odds_row(None, "1"),
        ),
        ("plain", "double_chance", ""),
        (
            "no_pitch",
            "stats",
            make_stats_page(rows=[make_stat_row("Nieznane", "1", "2")]),
        ),
        ("no_pitch", "lineups", make_lineups_page()),
        ("no_round", "stats", make_stats_page("LAND: Liga 2 - Finał")),
        ("no_score", "stats", make_stats_page(score=("2", "+1"), rows=rows)),
        ("spoiled", "stats", make_stats_page()),
        ("spoiled", "stats", "<html><body><h1>503"),
        ("null_page", "stats", None),
        ("no_stats", "result", "<p>nothing</p>"),
        *make_deeply_nested_pages(25),
        *make_deeply_nested_pages(200),
    ]
    fetches = [make_fetch(page_id, *page) for page_id, page in enumerate(pages)]
    return fetches + fetches[:1] * 30
