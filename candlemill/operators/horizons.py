"""Short-, mid- and long-term reports for every symbol."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import NOT_AVAILABLE, fixed_text, fill_not_available
from candlemill.functions.text import (
    fill_template,
    concat_ordered,
    template_placeholders,
)
from candlemill.functions.timeframes import TIMEFRAMES
from candlemill.functions.times import format_to_minute
from candlemill.operators.columns import all_not_null
from candlemill.operators.indicators import SMA_PERIODS
from candlemill.operators.momentum import momentum_indicators
from candlemill.operators.ranking import get_latest_n_per_series
from candlemill.schemas import BAR_KEY, SERIES_KEY


class Horizon(NamedTuple):
    """The timeframes and moving averages included in a report."""

    timeframes: tuple[str, ...]
    averages: tuple[str, ...]


HORIZONS = {
    "short": Horizon(("hourly", "daily"), ("sma_20", "sma_50")),
    "mid": Horizon(("daily", "weekly"), ("sma_50", "sma_200")),
    "long": Horizon(("weekly", "monthly"), ()),
}

_REPORT_HEADER = (
    "{symbol}, {horizon} term, {timeframe} bars up to {as_of}\nLast close: {close}\n"
)
_REPORT_FOOTER = "Trend: {trend}\nKey levels: {key_levels}\nRisks: {risks}\nConclusion: {conclusion}\n"
REPORT_TEMPLATES = {
    "short": _REPORT_HEADER
    + "20-bar average: {sma_20}\n50-bar average: {sma_50}\n"
    + _REPORT_FOOTER,
    "mid": _REPORT_HEADER
    + "50-bar average: {sma_50}\n200-bar average: {sma_200}\nRSI: {rsi}\nMACD: {macd}\n"
    + _REPORT_FOOTER,
    "long": _REPORT_HEADER + _REPORT_FOOTER,
}

# Maps each LLM-filled placeholder to the section heading requested in the prompt.
COMMENTARY_SECTIONS = {
    "trend": "Trend",
    "key_levels": "Key levels",
    "risks": "Risks",
    "conclusion": "Conclusion",
}
COMMENTARY_PROMPT = (
    "Comment on {symbol} over the {horizon} term, using only these figures.\n{figures}\n"
    "Write four lines that start with 'Trend:', 'Key levels:', 'Risks:' and 'Conclusion:'."
)
_METRICS_LINE_TEMPLATE = (
    "- {timeframe} bars up to {as_of}: close {close}, mean {recent_mean}, low {recent_low}, "
    "high {recent_high} over the last 20; averages over 20, 50 and 200: {sma_20}, {sma_50}, {sma_200}"
)

_SMA_PERIOD_BY_COLUMN = {f"sma_{period}": period for period in SMA_PERIODS}
_METRIC_COLUMNS = (
    "close",
    *_SMA_PERIOD_BY_COLUMN,
    "recent_mean",
    "recent_low",
    "recent_high",
)


def compute_horizon_metrics(bars: DataFrame) -> DataFrame:
    """Compute the latest metrics for each symbol, horizon and timeframe in that horizon.

    Only the last 200 bars of a series are shuffled. Moving averages not included in a horizon are null.
    """
    valid_bars = bars.filter(
        all_not_null(BAR_KEY) & F.col("timeframe").isin(*TIMEFRAMES)
    )
    latest_bars = get_latest_n_per_series(
        valid_bars.select(*BAR_KEY, "high", "low", "close"),
        SERIES_KEY,
        max(SMA_PERIODS),
    )
    metrics = latest_bars.groupBy(*SERIES_KEY).agg(
        F.expr("max(ts) AS ts"),
        F.expr("max_by(close, ts) AS close"),
        *(
            F.expr(
                f"IF(count(close) FILTER (WHERE rank <= {period}) = {period}, "
                f"avg(close) FILTER (WHERE rank <= {period}), NULL) AS {name}"
            )
            for name, period in _SMA_PERIOD_BY_COLUMN.items()
        ),
        F.expr("avg(close) FILTER (WHERE rank <= 20) AS recent_mean"),
        F.expr("min(low) FILTER (WHERE rank <= 20) AS recent_low"),
        F.expr("max(high) FILTER (WHERE rank <= 20) AS recent_high"),
    )
    horizons = (
        F.when(F.col("timeframe").isin(*horizon.timeframes), name)
        for name, horizon in HORIZONS.items()
    )

    def mask_sma_by_horizon(sma_column: str) -> Column:
        horizon_names = [
            name for name, horizon in HORIZONS.items() if sma_column in horizon.averages
        ]
        return F.when(F.col("horizon").isin(horizon_names), F.col(sma_column))

    return metrics.withColumn(
        "horizon", F.explode(F.array_compact(F.array(*horizons)))
    ).withColumns(
        {
            sma_column: mask_sma_by_horizon(sma_column)
            for sma_column in _SMA_PERIOD_BY_COLUMN
        }
    )


def add_reports(
    metrics: DataFrame,
    templates: Mapping[str, str] = REPORT_TEMPLATES,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Add a ``report`` text column to the output of :func:`compute_horizon_metrics`.

    ``templates`` overrides the template for some or all horizons. ``slots`` provides extra placeholder values as
    columns, keyed by ``symbol`` and optionally ``horizon`` and ``timeframe``. Missing values render as ``n/a``.
    """
    values, report_inputs = _format_metrics(), metrics
    if slots is not None:
        join_key = [
            name for name in ("symbol", "horizon", "timeframe") if name in slots.columns
        ]
        value_columns = [name for name in slots.columns if name not in join_key]
        report_inputs = metrics.join(
            slots.select(*join_key, F.struct(*value_columns).alias("_given")),
            join_key,
            "left",
        )
        values |= {
            name: fill_not_available(F.col("_given")[name].cast("string"))
            for name in value_columns
        }

    def render_report(horizon: str, template: str) -> Column:
        defaults = dict.fromkeys(template_placeholders(template), F.lit(NOT_AVAILABLE))
        return F.when(
            F.col("horizon") == horizon, fill_template(template, defaults | values)
        )

    reports = (
        render_report(horizon, template)
        for horizon, template in {**REPORT_TEMPLATES, **templates}.items()
    )
    return report_inputs.select(*metrics.columns, F.coalesce(*reports).alias("report"))


def get_latest_momentum(bars: DataFrame) -> DataFrame:
    """Return the ``rsi`` and ``macd`` of each series' latest bar, for use as ``slots`` in mid-term reports."""
    mid_term_bars = bars.filter(
        all_not_null(BAR_KEY) & F.col("timeframe").isin(*HORIZONS["mid"].timeframes)
    )
    latest_bars = get_latest_n_per_series(
        momentum_indicators(mid_term_bars), SERIES_KEY, 1
    )
    return latest_bars.select(
        *SERIES_KEY,
        fixed_text(F.col("rsi_14")).alias("rsi"),
        fixed_text(F.col("macd")).alias("macd"),
    )


def build_commentary_prompts(
    metrics: DataFrame, template: str = COMMENTARY_PROMPT
) -> DataFrame:
    """Build one ``prompt`` per symbol and horizon, listing the metrics from shortest to longest timeframe."""
    timeframe_order = F.array_position(F.lit(list(TIMEFRAMES)), F.col("timeframe"))
    lines = concat_ordered(
        timeframe_order, fill_template(_METRICS_LINE_TEMPLATE, _format_metrics()), "\n"
    )
    prompt = fill_template(
        template,
        {"symbol": F.col("symbol"), "horizon": F.col("horizon"), "figures": lines},
    )
    return metrics.groupBy("symbol", "horizon").agg(prompt.alias("prompt"))


def parse_commentary_sections(response: Column) -> dict[str, Column]:
    """Extract the text under each heading of an LLM response. Missing sections are null."""
    headings = "|".join(COMMENTARY_SECTIONS.values())

    def extract_section(heading: str) -> Column:
        pattern = (
            rf"(?ims)^[ #*-]*{heading}:\**\s*(.*?)\s*(?=^[ #*-]*(?:{headings}):|\z)"
        )
        return F.nullif(F.regexp_extract(response, pattern, 1), F.lit(""))

    return {
        placeholder: extract_section(heading)
        for placeholder, heading in COMMENTARY_SECTIONS.items()
    }


def _format_metrics() -> dict[str, Column]:
    return {
        **{name: F.col(name) for name in ("symbol", "horizon", "timeframe")},
        "as_of": format_to_minute(F.col("ts")),
        **{
            name: fill_not_available(fixed_text(F.col(name)))
            for name in _METRIC_COLUMNS
        },
    }
