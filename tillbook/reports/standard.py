"""The ten standard reports, each defined by its aggregation, post-processing and sort order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.reports import finishing, totals
from tillbook.schemas import MARKDOWNS

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report definition.

    A report has data only if at least one of its `measures` has a numeric value. If
    `covers_all_sales` is set, its sales total must reconcile with the current facts.
    """

    number: int
    compute: Step
    order: tuple[str, ...]
    finish: Step | None = None
    view: str = "store_week"
    measures: tuple[str, ...] = ("total_sales",)
    covers_all_sales: bool = True

    @property
    def name(self) -> str:
        return self.compute.__name__

    def build(self, view: DataFrame) -> DataFrame:
        """Compute and format the report from a reporting view."""
        return self.present(self.compute(view))

    def present(self, df: DataFrame) -> DataFrame:
        """Post-process and sort the aggregates. Measures become floats; sort keys stay exact."""
        processed_df = self.finish(df) if self.finish else df
        normalized_df = finishing.normalize_result(processed_df, keep_exact=self.order)
        return normalized_df.orderBy(*map(F.asc_nulls_last, self.order))


BY_STORE_HOLIDAY = Report(
    number=1,
    compute=totals.sales_by_store_holiday,
    finish=finishing.sales_by_week_type,
    order=("store_id", "isholiday"),
)
BY_TEMPERATURE_YEAR = Report(
    number=2,
    compute=totals.sales_by_temperature_year,
    order=("sales_year", "temp_band"),
    covers_all_sales=False,
)
BY_STORE_SIZE = Report(
    number=3,
    compute=totals.sales_by_store_size,
    order=("store_size", "store_id", "store_type"),
)
BY_TYPE_MONTH = Report(
    number=4,
    compute=totals.sales_by_type_month,
    finish=finishing.sales_by_type_month_named,
    order=("store_type", "sales_month"),
)
MARKDOWNS_BY_YEAR_STORE = Report(
    number=5,
    compute=totals.markdowns_by_year_store,
    order=("sales_year", "store_id"),
    measures=MARKDOWNS,
    covers_all_sales=False,
)
BY_STORE_TYPE = Report(
    number=6,
    compute=totals.sales_by_store_type,
    finish=finishing.stores_ranked_in_type,
    order=("store_type", "rank_in_type"),
)
FUEL_PRICE_BY_YEAR = Report(
    number=7,
    compute=totals.fuel_price_by_year,
    finish=finishing.fuel_price_labelled,
    order=("sales_year",),
    measures=("avg_fuel_price",),
    covers_all_sales=False,
)
BY_DATE = Report(number=8, compute=totals.sales_by_date, order=("store_date",))
BY_CPI = Report(
    number=9, compute=totals.sales_by_cpi, order=("cpi",), covers_all_sales=False
)
BY_DEPARTMENT = Report(
    number=10,
    compute=totals.sales_by_department,
    finish=finishing.top_departments,
    order=("dept_id",),
    view="fact_current",
)

REPORTS = (
    BY_STORE_HOLIDAY,
    BY_TEMPERATURE_YEAR,
    BY_STORE_SIZE,
    BY_TYPE_MONTH,
    MARKDOWNS_BY_YEAR_STORE,
    BY_STORE_TYPE,
    FUEL_PRICE_BY_YEAR,
    BY_DATE,
    BY_CPI,
    BY_DEPARTMENT,
)
