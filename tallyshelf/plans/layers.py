"""Data model layers, derived directly from the raw tables for queries that have no warehouse to read from."""

from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.quantities import (
    from_thousandths,
    sum_columns,
    to_thousandths,
)
from tallyshelf.keys import SERIES_DAY_KEY
from tallyshelf.operators import (
    features,
    kpis,
    ledger,
    marts,
    matching,
    merge,
    prices,
    profitability,
    purchasing,
)
from tallyshelf.operators.inventory import inventory_kpis
from tallyshelf.operators.ledger_totals import monthly_totals_at_rule_prices, totals_by
from tallyshelf.operators.promo_economics import promo_economics
from tallyshelf.operators.scenarios import scenario_baseline
from tallyshelf.operators.series import presort_by_series
from tallyshelf.operators.suppliers import assign_family_suppliers
from tallyshelf.operators.uplift import select_matched_promotions
from tallyshelf.session import run_concurrently
from tallyshelf.sources.inputs import Inputs
from tallyshelf.sources.parquet_files import DAILY_FACT_OPTIONS
from tallyshelf.sources.scratch import materialize


class Layers(Inputs):
    """Raw tables and their derived datasets. Row-level layers stay lazy; small results are materialized once."""

    @property
    def sales(self) -> DataFrame:
        """The raw daily sales table."""
        return self["daily_sales"]

    @cached_property
    def holiday_sales(self) -> DataFrame:
        """Sales enriched with national holidays."""
        return merge.with_holidays(self.sales, self["holiday_events"])

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Sales enriched with national holidays and oil prices."""
        return merge.with_oil_price(self.holiday_sales, self["oil_prices"])

    @cached_property
    def store_days(self) -> DataFrame:
        """Store-day totals with transaction counts. Aggregating first avoids a join on row-level sales."""
        totals = merge.with_transactions(
            kpis.store_day_totals(self.sales), self["store_transactions"]
        )
        return features.flag_missing_transactions(totals)

    @cached_property
    def store_profiles(self) -> DataFrame:
        """Each store's attributes and first active date."""
        return features.store_profiles(
            self["store_master"], features.store_openings(self.sales)
        )

    @cached_property
    def model_history(self) -> DataFrame:
        """Sales history with demand model features."""
        return features.with_features(
            merge.join_store_attributes(self.dated_sales, self.store_profiles)
        )

    @cached_property
    def priceable_sales(self) -> DataFrame:
        """Sales filtered to the families in the price book."""
        return prices.filter_priced_families(self.sales, self["product_families"])

    @cached_property
    def price_rules(self) -> prices.PriceRules:
        """Fitted rules for pricing sales rows."""
        return prices.PriceRules.fit(
            self.sales, self["product_families"], self["store_price_index"]
        )

    def _with_price_rules(
        self, build_layer: Callable[[], DataFrame]
    ) -> tuple[DataFrame, prices.PriceRules]:
        """Build a price-independent layer and fit the price rules concurrently, returning both."""
        df, rules = run_concurrently(self.spark, build_layer, lambda: self.price_rules)
        return df, rules

    @cached_property
    def priced_sales(self) -> DataFrame:
        """Sales with prices, revenue and margin."""
        return prices.price_sales(self.sales, self.price_rules)

    @cached_property
    def sourcing(self) -> DataFrame:
        """Each family's primary and secondary supplier."""
        return materialize(
            assign_family_suppliers(self["product_families"], self["supplier_master"])
        )

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned purchase order lines with values and flags."""
        return purchasing.clean_order_lines(self["purchase_lines"])

    @cached_property
    def family_spend(self) -> DataFrame:
        """Total purchase order value (`po_value`) per family."""
        return materialize(self.orders.groupBy("family").agg(*sum_columns("po_value")))

    @cached_property
    def receipts(self) -> DataFrame:
        """Goods received per series and day."""
        return ledger.daily_receipts(self.orders)

    @cached_property
    def ledger_quantities(self) -> DataFrame:
        """The stock ledger without monetary columns."""
        return ledger.carry_stock(
            self.priceable_sales.select(*SERIES_DAY_KEY, "units", "onpromotion"),
            self.receipts,
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The stock ledger with prices and monetary values, added after the shuffle to keep shuffled rows narrow."""
        quantities, rules = self._with_price_rules(lambda: self.ledger_quantities)
        return ledger.with_monetary_values(rules.apply(quantities))

    def keep_series(self) -> "Layers":
        """Shuffle by series once and materialize the result, for queries that write both the ledger and priced sales.

        Prices are constant within a series-month, so rows compress much better clustered by series than by date.
        """
        # The ledger stores integer thousandths, so only units with higher precision need a second copy in the shuffle.
        precise_units = F.nullif(
            "units", from_thousandths(to_thousandths("units"))
        ).alias("finer_units")
        sales = presort_by_series(
            self.priceable_sales.select(
                *SERIES_DAY_KEY, "units", "onpromotion", precise_units
            )
        )
        base_ledger = ledger.drop_derived_columns(
            ledger.carry_stock(sales, self.receipts)
        )
        materialized_ledger, rules = self._with_price_rules(
            lambda: materialize(base_ledger, **DAILY_FACT_OPTIONS)
        )
        restored_sales = materialized_ledger.withColumn(
            "units", F.coalesce("finer_units", "observed_units")
        )
        self.priced_sales = prices.price_sales(restored_sales, rules)
        self.ledger_quantities = ledger.with_derived_columns(
            materialized_ledger.drop("finer_units")
        )
        return self

    @cached_property
    def months(self) -> DataFrame:
        """Ledger totals per series and month."""
        return monthly_totals_at_rule_prices(
            *self._with_price_rules(lambda: self.ledger_quantities)
        )

    def keep_months(self) -> "Layers":
        """Materialize the monthly totals for queries that read them multiple times."""
        self.months = materialize(self.months)
        return self

    @cached_property
    def family_totals(self) -> DataFrame:
        """Ledger totals per family, materialized for reuse."""
        return materialize(totals_by(self.months, "family"))

    @cached_property
    def inventory_kpis(self) -> DataFrame:
        """Inventory KPIs per family."""
        return inventory_kpis(self.family_totals, "family")

    @cached_property
    def pricing_kpis(self) -> DataFrame:
        """Revenue and margin KPIs per family."""
        return profitability.pricing_kpis(self.family_totals)

    @cached_property
    def commercial_mart(self) -> DataFrame:
        """Sales, financial and inventory measures per month and series."""
        return marts.commercial_mart(self.months)

    @cached_property
    def procurement_mart(self) -> DataFrame:
        """Received order lines per month, series and supplier."""
        return marts.procurement_mart(self.orders)

    @cached_property
    def promo_panel(self) -> DataFrame:
        """The matched panel of normal trading days with their promotion baselines."""
        return matching.build_matched_panel(
            self.sales, matching.excluded_store_days(self.holiday_sales)
        )

    @cached_property
    def promo_economics(self) -> DataFrame:
        """Promotion economics per family."""
        panel, rules = self._with_price_rules(lambda: self.promo_panel)
        return materialize(
            promo_economics(rules.apply(select_matched_promotions(panel)))
        )

    def beside_promotions(self, stock_task: Callable[[], Any]) -> tuple[Any, DataFrame]:
        """Run `stock_task` and compute promotion economics concurrently. They share only the price rules."""
        self._with_price_rules(lambda: self.ledger_quantities)
        result, economics = run_concurrently(
            self.spark, stock_task, lambda: self.promo_economics
        )
        return result, economics

    def stock_and_promotions(self) -> tuple[DataFrame, DataFrame]:
        """Compute the pricing KPIs and promotion economics concurrently."""
        return self.beside_promotions(lambda: self.pricing_kpis)

    @cached_property
    def scenario_baseline(self) -> DataFrame:
        """Baseline metrics per family for the policy scenarios."""
        (pricing, economics), spend, sourcing = run_concurrently(
            self.spark,
            self.stock_and_promotions,
            lambda: self.family_spend,
            lambda: self.sourcing,
        )
        baseline = scenario_baseline(
            pricing=pricing,
            inventory=self.inventory_kpis,
            orders=spend,
            economics=economics,
            sourcing=sourcing,
            suppliers=self["supplier_master"],
        )
        return materialize(baseline)
