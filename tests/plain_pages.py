"""A simple, unoptimized parse-tree reference implementation for validating page extraction."""

import re
import unicodedata
from dataclasses import dataclass, field
from html.parser import HTMLParser

from touchline.schema import PAGE_STATS, DOUBLE_CHANCE_PRICES, SINGLE_PRICES, TABS
from touchline.site import BOOKMAKER, STAT_LABELS

WHITESPACE = " \t\r\n"


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return set((self.attributes.get("class") or "").split())

    @property
    def text(self) -> str:
        return self._all_text().strip(WHITESPACE)

    def _all_text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child._all_text()
            for child in self.children
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, tag: str, classes: str = "", test_ids: tuple = ()) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if node.tag == tag
            and node.classes >= set(classes.split())
            and (not test_ids or node.attributes.get("data-testid") in test_ids)
        ]

    def first(self, tag: str, classes: str = "", test_ids: tuple = ()) -> "Node | None":
        return next(iter(self.all(tag, classes, test_ids)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("page", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def parse_number(text: str | None) -> float | None:
    is_number = text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(WHITESPACE))
    return float(text) if is_number else None


def normalize_label(label: str) -> str:
    decomposed = unicodedata.normalize(
        "NFD", label.replace(" ", "_").replace("ł", "l").replace("Ł", "L")
    )
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def parse_competition(page: Node) -> str | None:
    heading = page.first("span", "tournamentHeader__country")
    return heading and heading.text


def header(page: Node) -> dict | None:
    try:
        country, colon, rest = parse_competition(page).rpartition(":")
        score = page.first("div", "detailScore__wrapper").all("span")
        goals_1, goals_2 = (
            int(re.fullmatch("[0-9]{1,9}", score[index].text).group())
            for index in (0, 2)
        )
        home, away = (
            page.first("div", f"duelParticipant__{side}") for side in ("home", "away")
        )
        return {
            "country": country.strip(WHITESPACE) if colon else None,
            "match_date": page.first("div", "duelParticipant__startTime")
            .first("div")
            .text,
            "league": rest.partition("-")[0].strip(WHITESPACE),
            "turn": [
                int(w)
                for w in rest.rpartition("-")[2].split()
                if re.fullmatch("[0-9]{1,9}", w)
            ][0],
            "team_1": home.first("a", "participant__participantName").text,
            "team_2": away.first("a", "participant__participantName").text,
            "goals_1": goals_1,
            "goals_2": goals_2,
            "winner": 0 if goals_1 == goals_2 else 1 + (goals_1 < goals_2),
        }
    except (AttributeError, IndexError):
        return None


def stat_rows(page: Node) -> list[dict]:
    stat_rows = []
    for row_no, row in enumerate(page.all("div", "wcl-row_OFViZ")):
        label = row.first("div", test_ids=("wcl-statistics-category",))
        values = row.all(
            "strong", test_ids=("wcl-scores-simpleText1", "wcl-scores-simpleText-01")
        )
        if label and len(values) in (2, 3):
            fields = {
                "stat_label": label.text,
                "home_value": values[0].text,
                "away_value": values[-1].text,
            }
            stat_rows.append({"row_no": row_no, **fields})
    return stat_rows


def parse_stats(page: Node) -> dict | None:
    rows = {
        STAT_LABELS.get(normalize_label(row["stat_label"])): row
        for row in stat_rows(page)
    }
    if not any(rows):
        return None
    return {
        f"{name}_{side}": (
            parse_number(rows[name][column].replace("%", "")) if name in rows else None
        )
        for name in PAGE_STATS
        for side, column in ((1, "home_value"), (2, "away_value"))
    }


def parse_lineups(page: Node) -> list[dict]:
    headings = page.all(
        "span", "wcl-overline_rOFfd wcl-scores-overline-02_n9EXm wcl-cell_LDXJM"
    )
    lineups = []
    for side in (1, 2) if len(headings) >= 3 else ():
        pitches = [
            p
            for p in page.all("div", "lf__formation")
            if ("lf__formationAway" in p.classes) == (side == 2)
        ]
        lines = []
        for line in pitches[0].all("div", "lf__line") if pitches else ():
            rating_test_ids = ("wcl-scores-caption-03", "wcl-scores-caption1")
            ratings = [
                player.first("span", test_ids=rating_test_ids)
                for player in line.all("div", "lf__player")
            ]
            lines.append(
                "-".join(rating.text for rating in ratings if rating)
                if any(ratings)
                else None
            )
        lineups.append(
            {
                "side": side,
                "formation": headings[2 * side - 2].text,
                "lines": (lines + [None] * 6)[:6],
            }
        )
    return lineups


def _title(row: Node) -> str | None:
    link = row.first("a", "prematchLink")
    return link and link.attributes.get("title")


def _has_untitled_row(page: Node) -> bool:
    return any(_title(row) is None for row in page.all("div", "ui-table__row"))


def _bookmaker_rows(page: Node) -> list[Node]:
    return [
        row
        for row in page.all("div", "ui-table__row")
        if BOOKMAKER in (_title(row) or "")
    ]


def _cells(row: Node, *tags: str) -> list[Node]:
    cell_classes = {"oddsCell__odd", "oddsCell__noOddsCell"}
    return [
        node
        for node in row.descendants()
        if node.tag in tags and node.classes & cell_classes
    ]


def parse_result_odds(result: Node, double_chance: Node) -> dict:
    prices = dict.fromkeys(SINGLE_PRICES + DOUBLE_CHANCE_PRICES)
    for row in () if _has_untitled_row(result) else _bookmaker_rows(result):
        if len(links := _cells(row, "a")) >= 3:
            prices.update(
                zip(SINGLE_PRICES, (parse_number(link.text) for link in links))
            )
    for row in (
        () if _has_untitled_row(double_chance) else _bookmaker_rows(double_chance)
    ):
        row_prices = [
            parse_number(cell.text) if cell.tag == "a" else 0.0
            for cell in _cells(row, "a", "span")
        ]
        prices.update(zip(DOUBLE_CHANCE_PRICES, row_prices + [0.0] * 3))
    return prices


def parse_line_odds(page: Node) -> dict[str, list[float]]:
    odds_by_line = {}
    for row in _bookmaker_rows(page):
        if line := row.first("span", "wcl-oddsValue_Fc9sZ"):
            prices = [
                parse_number(link.text) for link in row.all("a", "oddsCell__odd")
            ] + [None] * 2
            odds_by_line[line.text] = [
                -1.0 if price is None else price for price in prices[:2]
            ]
    return odds_by_line


class Match:
    """A match's parsed pages, using the latest fetch of each tab."""

    def __init__(self, fetches: list[dict]):
        self.fetches = sorted(fetches, key=lambda fetch: fetch["page_id"])
        self.latest = {fetch["tab"]: fetch for fetch in self.fetches}
        self.pages = {tab: parse(self.latest.get(tab, {}).get("html")) for tab in TABS}
        self.header = header(self.pages["stats"])

    def errors(self) -> list[dict]:
        parse_failed = {
            "stats": not self.header,
            "lineups": not parse_lineups(self.pages["lineups"]),
            "result": _has_untitled_row(self.pages["result"]),
            "double_chance": _has_untitled_row(self.pages["double_chance"]),
        }
        errors = []
        for stage, tab in enumerate(TABS):
            fetch = self.latest.get(tab, {})
            if not fetch.get("html") or parse_failed.get(tab):
                reason = "unreadable" if fetch.get("html") else "no_page"
                page = {name: fetch.get(name) for name in ("page_id", "url")}
                errors.append({"stage": stage, "tab": tab, "reason": reason, **page})
        return errors if self.header else errors[:1]


def build_matches(fetches: list[dict]) -> dict[str, Match]:
    fetches_by_match: dict[str, list[dict]] = {}
    for fetch in fetches:
        fetches_by_match.setdefault(fetch["match_id"], []).append(fetch)
    return {match_id: Match(pages) for match_id, pages in fetches_by_match.items()}
