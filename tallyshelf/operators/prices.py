"""Simulated prices, discounts and costs. Sales data has only units, so all monetary values derive from these rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import sum_columns
from tallyshelf.functions.ratios import percent, ratio, round_rate
from tallyshelf.keys import SERIES_DAY_KEY
from tallyshelf.operators.frames import scalar_aggregate
from tallyshelf.operators.merge import join_store_attributes
from tallyshelf.operators.quantiles import histogram_quantile
from tallyshelf.sources.scratch import materialize

# Price book values are as of January of the base year. Prices and costs compound monthly at the annual rate.
BASE_YEAR = 2013
YEARLY_INFLATION = 0.02

# The discount scales with promotion breadth (number of promoted items), capped at the family's 95th percentile.
MINIMUM_DISCOUNT = 0.05
DISCOUNT_RANGE = 0.25
FULL_BREADTH_QUANTILE = 0.95

PRICE_COLUMNS = ["list_price_sim", "discount_pct_sim", "net_price_sim", "unit_cost_sim"]
MARGIN_EXTREME_COUNT = 3


def _inflation_factor(date_col: str) -> Column:
    months_elapsed = (F.year(date_col) - BASE_YEAR) * 12 + F.month(date_col) - 1
    return F.pow(F.lit(1 + YEARLY_INFLATION), months_elapsed / 12)


def unit_cost(date_col: str = "sale_date") -> Column:
    """Compute the inflation-adjusted unit cost from the price book columns. It does not vary by store."""
    return F.col("base_price") * F.col("cost_ratio") * _inflation_factor(date_col)


def _discount_rate() -> Column:
    exposure = F.least(ratio("onpromotion", "full_breadth"), F.lit(1.0))
    return F.when(
        F.col("onpromotion") > 0, MINIMUM_DISCOUNT + DISCOUNT_RANGE * exposure
    ).otherwise(0.0)


def build_promotion_breadth_histogram(sales: DataFrame) -> DataFrame:
    """Compute the `frequency` of each positive promoted item count per family."""
    promoted_sales = sales.filter(F.col("onpromotion") > 0)
    return promoted_sales.groupBy("family", "onpromotion").agg(
        F.count("*").alias("frequency")
    )


@dataclass(frozen=True)
class PriceRules:
    """Lookup tables for pricing sales rows: per-family pricing terms and a per-store price index."""

    family_terms: DataFrame
    store_index: DataFrame

    @classmethod
    def fit(
        cls, sales: DataFrame, families: DataFrame, store_index: DataFrame
    ) -> "PriceRules":
        """Build rules from the price book, estimating the breadth at which each family reaches its maximum discount."""
        return cls.from_breadths(
            build_promotion_breadth_histogram(sales), families, store_index
        )

    @classmethod
    def from_breadths(
        cls, histogram: DataFrame, families: DataFrame, store_index: DataFrame
    ) -> "PriceRules":
        """Build rules like `fit`, from the output of `build_promotion_breadth_histogram`."""
        breadth_quantiles = histogram_quantile(
            histogram, "family", "onpromotion", FULL_BREADTH_QUANTILE
        )
        terms = families.join(breadth_quantiles, "family", "left")
        terms = terms.select(
            "family",
            "base_price",
            "cost_ratio",
            F.col("quantile").alias("full_breadth"),
        )
        return cls(materialize(terms), store_index)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add list price, discount, net price and unit cost. Families missing from the price book are dropped."""
        return (
            self._with_terms(df, "sale_date")
            .withColumn("discount_pct_sim", _discount_rate())
            .withColumn(
                "net_price_sim",
                F.col("list_price_sim") * (1 - F.col("discount_pct_sim")),
            )
            .select(*df.columns, *PRICE_COLUMNS)
        )

    def with_discount(self, df: DataFrame) -> DataFrame:
        """Add only the discount, the one price component that varies daily. No store lookup is needed."""
        return df.join(self.family_terms, "family").select(
            *df.columns, _discount_rate().alias("discount_pct_sim")
        )

    def with_monthly_prices(self, monthly_df: DataFrame) -> DataFrame:
        """Add each series' list price and unit cost for the month beginning on month_start."""
        return self._with_terms(monthly_df, "month_start").select(
            *monthly_df.columns, "list_price_sim", "unit_cost_sim"
        )

    def _with_terms(self, df: DataFrame, date_col: str) -> DataFrame:
        list_price = (
            F.col("base_price")
            * _inflation_factor(date_col)
            * F.coalesce("price_index", F.lit(1.0))
        )
        joined = join_store_attributes(
            df.join(self.family_terms, "family"), self.store_index
        )
        return joined.withColumns(
            {"list_price_sim": list_price, "unit_cost_sim": unit_cost(date_col)}
        )


def filter_priced_families(df: DataFrame, families: DataFrame) -> DataFrame:
    """Keep rows whose family is in the price book, for callers that only need quantities."""
    return df.join(families, "family", "left_semi")


def price_sales(sales: DataFrame, rules: PriceRules) -> DataFrame:
    """Compute prices, revenue, COGS and gross margin for each sales row in a priced family."""
    revenue = F.col("units") * F.col("net_price_sim")
    cogs = F.col("units") * F.col("unit_cost_sim")
    priced_sales = rules.apply(sales.select(*SERIES_DAY_KEY, "units", "onpromotion"))
    return priced_sales.withColumns(
        {"revenue_sim": revenue, "cogs_sim": cogs, "gross_margin_sim": revenue - cogs}
    )


def build_product_cost_dimension(families: DataFrame) -> DataFrame:
    """Build a dimension table from the price book, with the target gross margin as a fraction."""
    return families.select(
        "family",
        F.col("base_price").alias("base_price_sim"),
        F.col("cost_ratio").alias("cost_ratio_sim"),
        (1 - F.col("cost_ratio")).alias("target_gross_margin_pct_sim"),
    )


def summarize_demand_margin(priced_sales: DataFrame) -> DataFrame:
    """Summarize promotion exposure, discount and margin per family, before supply constraints.

    The families with the lowest and highest margins are flagged.
    """
    is_promoted = F.col("onpromotion") > 0
    margin = F.col("gross_margin_pct_sim")
    summary = priced_sales.groupBy("family").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_promoted).alias("promo_rows"),
        (F.avg(F.when(is_promoted, F.col("discount_pct_sim"))) * 100).alias(
            "avg_discount_pct_sim"
        ),
        *sum_columns("units", "revenue_sim", "cogs_sim"),
        percent(F.sum("revenue_sim") - F.sum("cogs_sim"), F.sum("revenue_sim")).alias(
            "gross_margin_pct_sim"
        ),
    )
    summary = materialize(summary)

    def is_in_top_n(sort_key: Column) -> Column:
        top_n = (
            summary.filter(margin.isNotNull())
            .orderBy(round_rate(sort_key), "family")
            .limit(MARGIN_EXTREME_COUNT)
        )
        return F.array_contains(
            scalar_aggregate(top_n, F.collect_list("family")), F.col("family")
        )

    return summary.withColumns(
        {"is_lowest3": is_in_top_n(margin), "is_highest3": is_in_top_n(-margin)}
    )
