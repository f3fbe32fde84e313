"""Column name normalization and quoting."""

import re

_ALPHANUMERIC_RUN = re.compile(r"[0-9A-Za-z]+")
_WORD_START = re.compile(r"(?<=[0-9a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """Convert a name to snake_case, treating anything but ASCII letters and digits as a separator.

    An uppercase letter starts a new word after a lowercase letter, a digit or an acronym:
    ``PULocationID`` becomes ``pu_location_id``.
    """
    words = (
        word
        for segment in _ALPHANUMERIC_RUN.findall(name)
        for word in _WORD_START.split(segment)
    )
    return "_".join(words).lower()


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
