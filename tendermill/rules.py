"""Business rules that control which tenders are loaded and how their documents are built."""

from dataclasses import dataclass
from datetime import date
from typing import Self


@dataclass(frozen=True)
class TenderRules:
    """A bid team's settings for filtering exported tenders and building their documents.

    Attributes:
        categories: Tender type codes to include. A tender is eligible if its id contains one of them.
        product_limit: A tender with more distinct products than this is flagged as oversize.
        link_prefix: URL prefix of the portal's detail page, to which the tender id is appended.
    """

    categories: tuple[str, ...] = ("L1", "LE", "LP", "LQ", "LR", "CO", "B2", "H2", "I2")
    product_limit: int = 30
    link_prefix: str = "http://portal.example/tender?id="


@dataclass(frozen=True)
class DateWindow:
    """A publication time range from ``from_date`` 00:00 to ``to_date`` 00:00, both inclusive."""

    from_date: date
    to_date: date

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a window from two ISO dates separated by a slash."""
        from_date, to_date = map(date.fromisoformat, text.split("/"))
        return cls(from_date, to_date)

    def __str__(self) -> str:
        return f"{self.from_date}/{self.to_date}"


DEFAULT_RULES = TenderRules()

# Amounts in different currencies are never added or compared; single-currency reports use this one.
HOME_CURRENCY = "CLP"
