"""Date expressions. They avoid timestamp conversions, so results are time zone independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese day and month names, starting with Monday and January.
DAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Exclude year 0000, which Spark accepts but is not a valid calendar year.
YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_day_first(text: Column) -> Column:
    """Parse a day/month/year date with optional zero padding. Invalid input returns null."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    is_well_formed = text.rlike(rf"\A\d\d?/\d\d?/{YEAR_PATTERN}\z")
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    date = F.col(date) if isinstance(date, str) else date
    return F.substring_index(date.cast("string"), "-", 2)


def month_index(date: Column | str) -> Column:
    """Return an absolute month index, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries from ``start`` to ``end``."""
    return month_index(end) - month_index(start)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), months_apart(end, start))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))
