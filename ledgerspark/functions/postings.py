"""Column expressions for revenue, expenses and cash flow in ledger postings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.schemas import MONEY_TYPE


@dataclass(frozen=True)
class AccountCodes:
    """Account codes classified as revenue or expenses. A code may appear in both.

    Only positive revenue credits and expense debits count; refunds and reversals are not netted.
    """

    revenue: Sequence[str] = ()
    expense: Sequence[str] = ()

    def on_revenue_account(self) -> Column:
        """Return whether the posting is on a revenue account."""
        return col("account_code").isin(*self.revenue)

    def on_expense_account(self) -> Column:
        """Return whether the posting is on an expense account."""
        return col("account_code").isin(*self.expense)

    def is_revenue(self) -> Column:
        """Return whether the posting is a positive credit on a revenue account."""
        return self.on_revenue_account() & (col("credit") > 0)

    def is_expense(self) -> Column:
        """Return whether the posting is a positive debit on an expense account."""
        return self.on_expense_account() & (col("debit") > 0)


# Revenue and expense accounts of the standard chart of accounts.
STANDARD_ACCOUNTS = AccountCodes(
    revenue=("4000", "4100"),
    expense=("5000", "5100", "5200", "5300", "5400"),
)


def net_flow() -> Column:
    """Return credit minus debit; positive values are inflows."""
    return col("credit") - col("debit")


def net_amount() -> Column:
    """Cast :func:`net_flow` to ``MONEY_TYPE``; overflow yields null instead of failing the job."""
    return net_flow().try_cast(MONEY_TYPE)


def posting_size() -> Column:
    """Return the posting's absolute net amount."""
    return F.abs(net_amount())
