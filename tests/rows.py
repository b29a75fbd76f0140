"""Builders for feed and inventory test rows. Dates are day numbers, with 2020-10-01 as day 1.

Day 1 is a Thursday, so weeks start on days -2, 5, 12 and so on.
"""

from screenledger.vocabulary import INSTALLED, SCREEN_PRODUCT
from tests.support import at, october


def day(day_number):
    return None if day_number is None else october(day_number)


def down(tag, *days, ams=1, site=10, kind="LMP", loaded=None):
    """Build feed rows for one device. The load date defaults to each row's event date."""
    return [(day(n), tag, ams, site, kind, at(day(loaded or n or 0))) for n in days]


def listed(
    ams, *days, site=10, tag="T", status=INSTALLED, product=SCREEN_PRODUCT, hour=2
):
    """Build inventory rows for one device on the given days, each exported the next day."""
    return [(at(day(n + 1), hour), ams, site, tag, status, product) for n in days]
