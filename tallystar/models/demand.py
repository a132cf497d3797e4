"""Monthly demand forecast: overall trend times subcategory share times seasonality.

Growth is estimated from all sales because per-subcategory growth is mostly noise. Seasonality is
estimated per subcategory and shrunk towards the overall seasonality when history is sparse.
"""

from collections import Counter
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default
from tallystar.functions.dates import month_index, truncate_to_month
from tallystar.models import DEFAULT_CUTOFF
from tallystar.operators import star
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import SALES_PRODUCT
from tallystar.sources.warehouse import Warehouse

FORECAST = "demand_forecast"
FORECAST_QUALITY = "demand_forecast_quality"

# Yearly exponential decay of history weights, and the age after which weights stop decaying.
_DECAY, _MAX_YEARS_BACK = 0.8, 50
# Weight of the overall seasonality prior, as an equivalent number of order lines per month.
_SEASON_PRIOR_LINES = 200 / 12
# Yearly growth factors outside this range are treated as outliers and clamped.
_GROWTH_LIMITS = (0.5, 2.0)


def forecast_subcategory_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return forecast and actual order lines per subcategory for the 12 months from `cutoff`.

    Also writes the total absolute error of the forecast and of a baseline that repeats the
    previous year's monthly mean.
    """
    database = Database(spark, source)
    first_month = truncate_to_month(F.lit(cutoff))
    month_offset = F.col("ahead")
    lines = F.col("lines")
    monthly_counts = materialize(
        star.sales(database)
        .join(
            database.read(SALES_PRODUCT).dropna(subset=["subcategory_id"]), "product_id"
        )
        .withColumn("ahead", month_index("order_date") - month_index(first_month))
        .groupBy("subcategory_id", "ahead")
        .agg(F.count("*").alias("lines"))
    )
    forecast = (
        _forecast(monthly_counts.filter(month_offset < 0))
        .join(monthly_counts, ["subcategory_id", "ahead"], "left")
        .select(
            "subcategory_id",
            F.add_months(first_month, month_offset).alias("forecast_month"),
            coalesce_default(lines).alias("actual_lines"),
            "forecast_lines",
            "baseline_lines",
        )
    )
    with Warehouse(spark, target).release() as release:
        release.replace(FORECAST, forecast)
        errors = [
            F.sum(F.abs(F.col(f"{name}_lines") - F.col("actual_lines"))).alias(
                f"{name}_error"
            )
            for name in ("forecast", "baseline")
        ]
        release.replace(FORECAST_QUALITY, release.read(FORECAST).agg(*errors))
    return release.read(FORECAST).drop("baseline_lines")


def _forecast(history: DataFrame) -> DataFrame:
    """Return 12 monthly forecast rows per subcategory.

    `ahead` is the month offset from the cutoff, so -1 is the last observed month.
    """
    month_offset = F.col("ahead")
    lines = F.col("lines")
    totals = dict(history.groupBy(month_offset).agg(F.sum(lines)).collect())
    years_back = F.least(F.floor((-month_offset - 1) / 12), F.lit(_MAX_YEARS_BACK))
    weighted_lines = F.sum(lines * F.pow(_DECAY, years_back))
    grand_total = sum(totals.values()) or 1
    shares = []
    for month, prior in enumerate(_compute_seasonality(totals)):
        observed = coalesce_default(
            F.sum(F.when(F.pmod(month_offset, 12) == month, lines))
        )
        expected = F.sum(lines) * (
            sum(n for m, n in totals.items() if m % 12 == month) / grand_total
        )
        shares.append(
            prior * (observed + _SEASON_PRIOR_LINES) / (expected + _SEASON_PRIOR_LINES)
        )
    annual_forecast = weighted_lines * _compute_annualization_factor(totals)
    fitted = history.groupBy("subcategory_id").agg(
        F.array(*[F.round(annual_forecast * share, 4) for share in shares]).alias(
            "months"
        ),
        (coalesce_default(F.sum(F.when(month_offset >= -12, lines))) / 12).alias(
            "baseline_lines"
        ),
    )
    return fitted.select(
        "subcategory_id",
        "baseline_lines",
        F.posexplode("months").alias("ahead", "forecast_lines"),
    )


def _compute_seasonality(totals: dict[int, int]) -> list[float]:
    """Return each month's share of annual demand, imputing the mean for unobserved months."""
    overall_mean = fmean(totals.values() or [1])
    monthly_means = [
        fmean(
            [lines for offset, lines in totals.items() if offset % 12 == month]
            or [overall_mean]
        )
        for month in range(12)
    ]
    return [mean / sum(monthly_means) for mean in monthly_means]


def _compute_annualization_factor(totals: dict[int, int]) -> float:
    """Return the factor that scales a decay-weighted sum of past lines to next year's total."""
    years_back = {
        offset: min((-offset - 1) // 12, _MAX_YEARS_BACK) for offset in sorted(totals)
    }
    yoy_offsets = [offset for offset in years_back if offset - 12 in totals]
    current = sum(
        _DECAY ** years_back[offset] * totals[offset] for offset in yoy_offsets
    )
    previous = sum(
        _DECAY ** years_back[offset] * totals[offset - 12] for offset in yoy_offsets
    )
    growth = min(
        max(current / previous if previous else 1.0, _GROWTH_LIMITS[0]),
        _GROWTH_LIMITS[1],
    )
    exposure = sum(
        months / 12 * (_DECAY / growth) ** years / growth
        for years, months in Counter(years_back.values()).items()
    )
    return 1 / exposure if exposure else 0.0
