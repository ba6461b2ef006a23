"""Report metrics collected by Spark observations during a write, avoiding an extra scan.

Attach observations only after the last shuffle before the write. In that stage Spark counts each
partition once, even if it is recomputed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from touchline.operators.profiling import PRICE_TRIPLES
from touchline.schema import TABS
from touchline.sources.literals import create_literal_df

# Observations can't group, so each group has its own counters. Above this limit, use a separate scan.
MAX_OBSERVED_GROUPS = 24


def get_observed_array(observation: Observation, name: str) -> list:
    """Return an array metric, or ``[]`` if Spark pruned the observation of a known-empty input."""
    return observation.get[name] if observation._jo.getRow().length() else []


class ConditionCounter:
    """Count the rows in each group that satisfy each SQL condition.

    Write the ``rows`` attribute before calling ``counts``. ``groups`` must list every value of
    the ``by`` column.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: str,
        groups: Sequence[str],
        conditions: Mapping[str, str],
    ):
        self.rows = rows
        self._by = by
        self._groups = list(groups)
        self._conditions = {"rows": "true", **conditions}
        self._observation = None
        if 0 < len(groups) <= MAX_OBSERVED_GROUPS:
            self._observation = Observation()
            counters = ", ".join(
                self._counters(f"_group = {i + 1}") for i in range(len(groups))
            )
            indexed = rows.withColumn(
                "_group", array_position(lit(self._groups), col(by))
            )
            metric = F.expr(f"array({counters}) AS counts")
            self.rows = indexed.observe(self._observation, metric).drop("_group")

    def _counters(self, group_filter: str) -> str:
        counters = (
            f"count_if({group_filter} AND ({condition}))"
            for condition in self._conditions.values()
        )
        return f"array({', '.join(counters)})"

    def counts(self) -> DataFrame:
        """Return one row per non-empty group, with a count column for each condition."""
        if self._observation:
            observed_counts = zip(
                self._groups, get_observed_array(self._observation, "counts")
            )
            schema = f"{self._by} string, counts array<bigint>"
            group_counts = create_literal_df(
                self.rows.sparkSession, observed_counts, schema
            )
        else:
            group_counts = self.rows.groupBy(self._by).agg(
                F.expr(f"{self._counters('true')} AS counts")
            )
        count_exprs = (
            f"counts[{i}] AS {name}" for i, name in enumerate(self._conditions)
        )
        return group_counts.selectExpr(self._by, *count_exprs).filter("rows > 0")


class NullCounter(ConditionCounter):
    """Count nulls per season in the price columns and in the named SQL ``expressions``."""

    def __init__(
        self, matches: DataFrame, seasons: Sequence[str], expressions: Mapping[str, str]
    ):
        self._names = list(expressions)
        conditions = {name: f"{expr} IS NULL" for name, expr in expressions.items()}
        for triple, prices in PRICE_TRIPLES.items():
            conditions |= {name: f"{name} IS NULL" for name in prices}
            conditions[triple] = f"coalesce({', '.join(prices)}) IS NULL"
        super().__init__(matches, "season", seasons, conditions)

    def null_counts(self) -> DataFrame:
        """Return the same rows as ``profiling.null_counts`` for the named expressions."""
        counts = self.counts().withColumnRenamed("rows", "match_count")
        unpivoted = counts.unpivot(
            ["season", "match_count"], self._names, "column_name", "null_count"
        )
        return unpivoted.filter("null_count > 0")

    def price_profile(self, stage_name: str) -> DataFrame:
        """Return the same rows as ``profiling.market_null_profile`` for this stage."""
        triples = (
            f"'{name}', {name}, {', '.join(prices)}"
            for name, prices in PRICE_TRIPLES.items()
        )
        return self.counts().selectExpr(
            "season",
            f"'{stage_name}' AS stage_name",
            f"stack({len(PRICE_TRIPLES)}, {', '.join(triples)})"
            " AS (triple, all_null, first_null, second_null, third_null)",
        )


class ExtractionErrorCounts(ConditionCounter):
    """Count ``extraction_errors`` per tab and reason."""

    _REASONS = ("no_page", "unreadable")

    def __init__(self, errors: DataFrame):
        super().__init__(
            errors,
            "tab",
            TABS,
            {reason: f"reason = '{reason}'" for reason in self._REASONS},
        )

    def error_counts(self) -> DataFrame:
        counts = self.counts().unpivot(
            "tab", list(self._REASONS), "reason", "error_count"
        )
        return counts.filter("error_count > 0")
