"""Command-line entry point for running a job directly or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from touchline.jobs import JOBS
from touchline.operators.markets import Bins
from touchline.schema import RESULT_MARKETS
from touchline.session import build_session
from touchline.sources.store import Outputs
from touchline.streaming.runner import Pace


def _parse_price_bounds(text: str) -> tuple[float | None, ...]:
    low, high = (float(bound) if bound else None for bound in text.split(":"))
    return low, high


def _parse_market_prices(text: str) -> dict[str, tuple[float, ...]]:
    entries = (entry.split("=") for entry in text.split(","))
    return {market: tuple(map(float, prices.split(":"))) for market, prices in entries}


def _parse_bins(text: str) -> dict[str, Bins]:
    return {
        market: Bins(*(round(price * 100) for price in prices))
        for market, prices in _parse_market_prices(text).items()
    }


# Job-specific options, mapped to their argparse keyword arguments.
_SETTINGS = {
    "bookmaker": {"help": "whose prices the page jobs read"},
    "league": {"help": "the league that preview_league_lineups shows"},
    "run_share": {
        "type": Fraction,
        "help": "the share of bets in a searched band, e.g. 0.25",
    },
    "run_percents": {
        "type": int,
        "nargs": "+",
        "help": "the same for a backtest, in percent",
    },
    "market_names": {
        "nargs": "+",
        "choices": RESULT_MARKETS,
        "help": "the markets to study",
    },
    "price_bounds": {
        "type": _parse_price_bounds,
        "help": "the prices to study, e.g. 1.2:3 or :3",
    },
    "price_bands": {
        "type": _parse_market_prices,
        "help": "bands by market, e.g. 1=1.1:1.7,x=3:4",
    },
    "bins": {
        "type": _parse_bins,
        "help": "low, high and step by market, e.g. 1=1:3:0.25",
    },
    "excluded_leagues": {"nargs": "+", "help": "leagues to leave out"},
    "leagues_to_exclude": {
        "type": int,
        "help": "how many of the worst leagues to vote out",
    },
    "threshold": {
        "type": float,
        "help": "the forecast lead that a bet on a slip needs",
    },
    "slip_sizes": {"type": int, "nargs": "+", "help": "the numbers of bets on a slip"},
    "tax_rate": {"type": Fraction, "help": "the tax on a slip's stake, e.g. 0.12"},
    "max_fit_rows": {
        "type": int,
        "help": "the most matches that a tuning job fits a candidate on",
    },
    "season": {"help": "the season to refresh, e.g. 2021-2022"},
    "match_ids": {"nargs": "+", "help": "the ids to look up"},
    "rebuild": {
        "action": "store_const",
        "const": True,
        "help": "make a copy of the store anew",
    },
    "file_rows": {
        "type": int,
        "help": "export seasons in CSV files of about this many matches",
    },
    "csv_dir": {"help": "a folder of CSV files to load instead of season_files"},
    "as_text": {
        "action": "store_const",
        "const": True,
        "help": "load every CSV column as text",
    },
    "forecasts_dir": {"help": "the folder with the goal_forecasts to bet on"},
    "expected_matches": {
        "type": int,
        "help": "how many matches a new totals stream will see",
    },
    "until": {
        "type": date.fromisoformat,
        "help": "a day in the first month not to learn yet",
    },
}


def _format_job_list() -> str:
    summaries = (
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    return "\n".join(["jobs:", *summaries])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline",
        description="Run a football data job on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("input_dir", help="the folder with the input tables")
    parser.add_argument(
        "output_dir", nargs="?", help="where to write; without it the result is printed"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet", help="of the result"
    )
    for name, kwargs in _SETTINGS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    parser.add_argument(
        "--interval", help='keep a stream running, with a batch every e.g. "1 minute"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch of a stream"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters

    options = {
        name: value for name in _SETTINGS if (value := getattr(args, name)) is not None
    }
    if args.interval or args.files_per_batch:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    if unsupported := options.keys() - job_params.keys():
        parser.error(f"{args.job} has no setting for {', '.join(sorted(unsupported))}")
    if "output_dir" in job_params:
        options["output_dir"] = args.output_dir

    spark = build_session()
    result_df = job(spark, args.input_dir, **options)
    if args.output_dir:
        print(
            Outputs(spark, args.output_dir).export(
                f"results/{args.job}", result_df, args.format
            )
        )
    else:
        result_df.show(truncate=40)
