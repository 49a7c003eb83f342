"""Calendar arithmetic that does not depend on the session's time zone."""


def month_of(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def hours_between(start: str, end: str) -> str:
    """Compute the fractional hours between two timestamps with microsecond precision."""
    return f"((({end} - {start}) DIV INTERVAL 1 MICROSECOND) / 3600000000D)"


def calendar_age(start: str, end: str) -> tuple[str, str, str]:
    """Compute the years, months and days between two dates; negative if ``start`` is later.

    Missing days are borrowed from the earlier date's month, like the SQL function ``age``.
    """
    earlier = f"if({start} > {end}, {end}, {start})"
    later = f"if({start} > {end}, {start}, {end})"
    sign = f"if({start} > {end}, -1, 1)"
    borrow = f"if(day({later}) < day({earlier}), 1, 0)"
    months = f"(12 * (year({later}) - year({earlier})) + month({later}) - month({earlier}) - {borrow})"
    days = f"(day({later}) - day({earlier}) + {borrow} * day(last_day({earlier})))"
    return (
        f"{sign} * int({months} DIV 12)",
        f"{sign} * ({months} % 12)",
        f"{sign} * {days}",
    )
