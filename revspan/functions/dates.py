"""Month arithmetic.

Inside the model a month is a *month id*: the number of calendar months since January
1970. Lags, gaps and spines are then integer arithmetic, and dates appear only in
published tables.
"""

# The two supported billing date formats: dd-MM-yyyy and yyyy-MM-dd.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"
YEAR_FIRST_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_month(text: str) -> str:
    """Parse a date string and truncate it to the month; null for an invalid date or unsupported format."""
    iso_date = f"""CASE
        WHEN {text} RLIKE r'{DAY_FIRST_PATTERN}' THEN concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2))
        WHEN {text} RLIKE r'{YEAR_FIRST_PATTERN}' THEN {text} END"""
    return f"trunc(try_cast({iso_date} AS DATE), 'MM')"


def billed_month(column: str, data_type: str) -> str:
    """Truncate a date, timestamp or string column of the given Spark type to the first day of the month."""
    if data_type in ("date", "timestamp_ntz"):
        return f"trunc(CAST({column} AS DATE), 'MM')"
    if data_type == "timestamp":
        return f"trunc({utc_date(column)}, 'MM')"
    return parse_month(f"CAST({column} AS STRING)")


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def month_id(date: str) -> str:
    """Convert a date to its month id."""
    return f"((year({date}) - 1970) * 12 + month({date}) - 1)"


def month_start(month: str) -> str:
    """Convert a month id to the first day of that month."""
    return f"add_months(DATE '1970-01-01', {month})"


def month_diff(start: str, end: str) -> str:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return f"({month_id(end)} - {month_id(start)})"


def month_range(first: str, last: str) -> str:
    """Build an array of month ids from ``first`` to ``last`` inclusive; null if the range is empty."""
    return f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END"


def fiscal_position(month: str, fiscal_start_month: int) -> str:
    """Convert a month id to its fiscal month number, from 1 to 12."""
    return f"(pmod({month} + 1 - {fiscal_start_month}, 12) + 1)"


def month_name(date: str) -> str:
    """Format a date as a three-letter English month name, such as 'Apr'."""
    return f"monthname({date})"


def quarter_label(date: str) -> str:
    """Format a date as its calendar quarter, 'Q1' to 'Q4'."""
    return f"concat('Q', quarter({date}))"


def month_label(date: str) -> str:
    """Format a date as a chart label, such as 'APR-24'."""
    return f"concat(upper({month_name(date)}), '-', lpad(CAST(year({date}) % 100 AS STRING), 2, '0'))"
