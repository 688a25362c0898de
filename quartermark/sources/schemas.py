"""Schema definitions for the input feeds and the two core output tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns with their SQL types, and primary key columns.

    ``partition`` is a low-cardinality SQL expression, such as a date or a bucket number. Rows with
    the same value form a partition that can be read or overwritten independently.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Create an empty DataFrame with this schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs)

    def bind(self, df: DataFrame) -> DataFrame:
        """Validate and select the declared columns by name, raising SchemaError on a mismatch."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(*self.columns)


@dataclass(frozen=True)
class Feed(TableSpec):
    """A raw input table with string dates. ``clock`` names its availability date column."""

    clock: str | None = None

    @property
    def date_columns(self) -> list[str]:
        """The names of the date columns."""
        return [name for name in self.columns if name.endswith("_date")]

    @property
    def typed(self) -> TableSpec:
        """The same table spec with its date columns typed as ``date``."""
        return TableSpec(
            self.name, {**self.columns, **dict.fromkeys(self.date_columns, "date")}
        )


def columns(ddl: str) -> dict[str, str]:
    """Parse a comma-separated list of ``name type`` pairs."""
    return dict(column.split() for column in ddl.split(","))


def _make_feed(name: str, ddl: str, clock: str | None = None) -> Feed:
    return Feed(name, columns(ddl), clock=clock)


# Feed schemas by table name. Column order is the tie-breaker for rows with the same dates.
FEEDS = {
    feed.name: feed
    for feed in (
        _make_feed("basic", "ts_code string, name string, area string"),
        _make_feed(
            "market_segment",
            """ts_code string, market_segments_wind string, market_segments_cust1 string,
            market_segments_cust2 string, market string""",
        ),
        _make_feed("trade_cal", "cal_date string, is_open int"),
        _make_feed(
            "daily",
            "ts_code string, trade_date string, close double",
            clock="trade_date",
        ),
        _make_feed(
            "dailybasic",
            "ts_code string, trade_date string, total_share double, float_share double",
            clock="trade_date",
        ),
        _make_feed(
            "income",
            """ts_code string, ann_date string, end_date string, report_type int,
            n_income_attr_p double""",
            clock="ann_date",
        ),
        _make_feed(
            "forecast",
            """ts_code string, ann_date string, end_date string, net_profit_min double,
            net_profit_max double""",
            clock="ann_date",
        ),
        _make_feed(
            "express",
            "ts_code string, ann_date string, end_date string, n_income double",
            clock="ann_date",
        ),
        _make_feed(
            "finaindicator",
            """ts_code string, ann_date string, grossprofit_margin double, capital_rese_ps double,
            bps double, undist_profit_ps double, ocfps double, goodwill double""",
            clock="ann_date",
        ),
        _make_feed(
            "pledge_stat",
            "ts_code string, end_date string, pledge_ratio double",
            clock="end_date",
        ),
        _make_feed(
            "stk_holdernumber",
            "ts_code string, ann_date string, holder_num bigint",
            clock="ann_date",
        ),
        _make_feed(
            "stk_holdertrade",
            "ts_code string, ann_date string, in_de string, change_vol double",
            clock="ann_date",
        ),
    )
}

PERIOD_INCOME = TableSpec(
    "period_income",
    columns(
        "ts_code string, period date, income double, income_l double, income_u double"
    ),
    keys=("ts_code", "period"),
    partition="trunc(period, 'year')",
)

# The report's 46 columns, in the order that downstream consumers expect.
REPORT_STAT = TableSpec(
    "report_stat",
    columns("""
        report_date date, ts_code string, name string,
        sum_pre_quarter double, eps_l double, eps_u double,
        curr_pe double, curr_pe_l double, curr_pe_u double, price double,
        val_m double, val_l double, val_u double, pd double, pd_l double, pd_u double,
        ci_market_value double, pe_fix double, co_pe double, total_share double, float_share double,
        grossprofit_margin double, cust_parm_1 double, co double,
        capital_rese_ps double, dps double, undist_profit_ps double, ocfps double,
        pledge_ratio double, goodwill double,
        market_segments_wind string, market_segments_cust1 string, market_segments_cust2 string,
        market string, area string,
        pd_10 double, pd_20 double, pd_30 double, pd_40 double,
        pd_50 double, pd_60 double, pd_70 double, pd_80 double,
        holder_number bigint, trade_ann_date date, trade_num double
        """),
    keys=("report_date", "ts_code"),
    partition="report_date",
)
