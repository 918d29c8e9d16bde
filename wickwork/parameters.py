"""Parameters for a candle run: candle width, date range and daily trading hours."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, time
from typing import Self
from xml.etree import ElementTree


class InvalidParameters(ValueError):
    """Raised when a parameter or parameter file is invalid. The message gives the reason."""


@dataclass(frozen=True)
class CandleParameters:
    """The candle width, date range and daily trading hours of a run.

    Both ranges are half-open; equal or reversed bounds are valid and select nothing.

    The hours apply to each day separately, in whole minutes. ``time_to=None`` means midnight at the
    end of the day, which a parameter file cannot express.
    """

    width_ms: int = 300_000
    date_from: date = date(1900, 1, 1)
    date_to: date = date(2020, 1, 1)
    time_from: time = time(10, 0)
    time_to: time | None = time(18, 0)

    def __post_init__(self) -> None:
        if not 0 < self.width_ms < 2**63:
            raise InvalidParameters(
                f"width {self.width_ms} is not a 64-bit integer above 0"
            )

    @classmethod
    def from_xml(cls, document: str | bytes | None) -> Self:
        """Parse an XML parameter document, or return the defaults if it is ``None``.

        Every child of the root, regardless of tag, must contain ``name`` and ``value`` elements.
        For duplicate names, only the last value is parsed.
        """
        if document is None:
            return cls()
        try:
            root = ElementTree.fromstring(document)
        except (ElementTree.ParseError, LookupError, ValueError) as error:
            raise InvalidParameters(f"malformed XML: {error}") from error
        entries = [(child.findtext("name"), child.findtext("value")) for child in root]
        for number, entry in enumerate(entries, start=1):
            if None in entry:
                raise InvalidParameters(
                    f"entry {number} lacks its name or value element"
                )
        return cls().with_properties(dict(entries))

    def with_properties(self, properties: Mapping[str, str]) -> Self:
        """Return a copy with ``candle.*`` property overrides applied; unknown names are ignored."""
        overrides = {}
        for name, (field, parse) in _PROPERTIES.items():
            if name in properties:
                try:
                    overrides[field] = parse(str(properties[name]))
                except ValueError as error:
                    raise InvalidParameters(
                        f"{name} is {properties[name]!r}: {error}"
                    ) from error
        return replace(self, **overrides)


def _parse_int_groups(text: str, pattern: str, expected: str) -> list[int]:
    match = re.fullmatch(pattern, text)
    if match is None:
        raise ValueError(f"expected {expected}")
    return [int(group) for group in match.groups()]


def _parse_width(text: str) -> int:
    return _parse_int_groups(
        text, r"\s*([+-]?[0-9]+)\s*", "a whole number of milliseconds"
    )[0]


def _parse_date(text: str) -> date:
    return date(*_parse_int_groups(text, "([0-9]{4})([0-9]{2})([0-9]{2})", "yyyyMMdd"))


def _parse_time(text: str) -> time:
    return time(*_parse_int_groups(text, "([0-9]{2})([0-9]{2})", "HHmm"))


# Maps each property name in a parameter file to its target field and parser.
_PROPERTIES = {
    "candle.width": ("width_ms", _parse_width),
    "candle.date.from": ("date_from", _parse_date),
    "candle.date.to": ("date_to", _parse_date),
    "candle.time.from": ("time_from", _parse_time),
    "candle.time.to": ("time_to", _parse_time),
}

DEFAULT_PARAMETERS = CandleParameters()
