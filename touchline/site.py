"""URLs, HTML selectors and statistic labels for the results site.

The site's markup changes occasionally. This is the only module to update when it does.
"""

from touchline.functions.markup import Selector

SEASONS = ("2020-2021", "2021-2022", "2022-2023", "2023-2024")
BOOKMAKER = "Zentobet"

# Match page URL template, formatted with the match id and the tab's path.
MATCH_URL = "https://scores.example/mecz/%s/#/%s"
TAB_PATHS = {
    "stats": "szczegoly-meczu/statystyki-meczu/0",
    "lineups": "szczegoly-meczu/sklady",
    "result": "zestawienie-kursow/kursy-1x2/koniec-meczu",
    "double_chance": "zestawienie-kursow/podwojna-szansa/koniec-meczu",
    "handicap": "zestawienie-kursow/handicap-azjat/koniec-meczu",
    "totals": "zestawienie-kursow/powyzej-ponizej/koniec-meczu",
}

# Regex that captures a match id from a league's results listing.
LISTED_MATCH_ID = r'<div id="g_1_([^"\n]*)"'

# Maps the site's ASCII-folded statistic labels to canonical statistic names.
STAT_LABELS = {
    "Oczekiwane_bramki_(xG)": "expected_goals",
    "Posiadanie_pilki": "possession",
    "Sytuacje_bramkowe": "goal_chances",
    "Strzaly_na_bramke": "shots_on_target",
    "Strzaly_niecelne": "shots_off_target",
    "Strzaly_zablokowane": "blocked_shots",
    "Rzuty_wolne": "free_kicks",
    "Rzuty_rozne": "corner_kicks",
    "Spalone": "offsides",
    "Wrzuty_z_autu": "throw_ins",
    "Interwencje_bramkarzy": "goalkeeper_saves",
    "Faule": "fouls",
    "Zolte_kartki": "yellow_cards",
    "Czerwone_kartki": "red_cards",
    "Ataki": "attacks",
    "Niebezpieczne_ataki": "dangerous_attacks",
}

# Selectors for match page elements, by tag and class or test id.
_DIV = ("div",)
_SPAN = ("span",)
_LINK = ("a",)
_STRONG = ("strong",)

COMPETITION = Selector(_SPAN, ("tournamentHeader__country",))
START_TIME = Selector(_DIV, ("duelParticipant__startTime",))
START_TIME_TEXT = Selector(_DIV)
HOME_TEAM = Selector(_DIV, ("duelParticipant__home",))
AWAY_TEAM = Selector(_DIV, ("duelParticipant__away",))
TEAM_NAME = Selector(_LINK, ("participant__participantName",))
SCORE = Selector(_DIV, ("detailScore__wrapper",))
SCORE_PART = Selector(_SPAN)

STAT_ROW = Selector(_DIV, ("wcl-row_OFViZ",))
STAT_LABEL = Selector(_DIV, one_of_test_ids=("wcl-statistics-category",))
STAT_VALUE = Selector(
    _STRONG, one_of_test_ids=("wcl-scores-simpleText1", "wcl-scores-simpleText-01")
)

FORMATION = Selector(
    _SPAN, ("wcl-overline_rOFfd", "wcl-scores-overline-02_n9EXm", "wcl-cell_LDXJM")
)
HOME_PITCH = Selector(_DIV, ("lf__formation",), none_of_classes=("lf__formationAway",))
AWAY_PITCH = Selector(_DIV, ("lf__formation", "lf__formationAway"))
PITCH_LINE = Selector(_DIV, ("lf__line",))
PLAYER = Selector(_DIV, ("lf__player",))
RATING = Selector(
    _SPAN, one_of_test_ids=("wcl-scores-caption-03", "wcl-scores-caption1")
)

OFFER_CLASS = "oddsCell__odd"
ODDS_ROW = Selector(_DIV, ("ui-table__row",))
ODDS_BOOKMAKER = Selector(_LINK, ("prematchLink",))
ODDS_LINE = Selector(_SPAN, ("wcl-oddsValue_Fc9sZ",))
ODDS_CELL = Selector(
    _LINK + _SPAN, one_of_classes=(OFFER_CLASS, "oddsCell__noOddsCell")
)
