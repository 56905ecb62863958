"""SQL expressions for parsing and converting the feeds' dates and timestamps."""

# Epoch seconds of the first and last second of the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_utc(epoch: str) -> str:
    """Convert epoch seconds to a UTC `TIMESTAMP_NTZ`; null outside the years 1 to 9999."""
    return (
        f"CASE WHEN {epoch} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}"
        f" THEN timestampadd(SECOND, {epoch}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"
    )


def utc_day(epoch: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date({epoch_to_utc(epoch)})"


def iso_day(text: str) -> str:
    """Parse `text` as a strict `yyyy-MM-dd` date; null if invalid."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS date) END"


def to_year_month(date: str) -> str:
    """Convert a date to a sortable `yyyyMM` integer, such as 202603."""
    return f"(year({date}) * 100 + month({date}))"
