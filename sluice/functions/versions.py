"""Parsing of record versions (``shipment_last_modified_datetime``) to UTC instants.

The landing format is ``yyyy-MM-dd'T'HH:mm:ssZ`` where ``Z`` is a numeric
``+HHMM``/``-HHMM`` offset, e.g. ``2024-03-02T21:16:47+0000``. A text is valid
only when its whole shape matches and it names a real instant; then the
version is that local time minus the offset. Everything else is null: a
literal ``Z``, ``+00:00``, fractional seconds, a missing offset, impossible
dates such as ``2024-02-30``, epoch digits, empty text and null.

Spark's own parser is lenient about some shapes, so every format pairs a
Spark datetime pattern with a regular expression that the whole text must
match first. ``try_to_timestamp`` then rejects impossible dates (Spark
resolves fields strictly) without failing the query under ANSI mode. The
result is an absolute instant, so it does not depend on the session time
zone: every pattern carries an explicit offset.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing version format, as a Spark datetime pattern.
VERSION_PATTERN = "yyyy-MM-dd'T'HH:mm:ssZ"


@dataclass(frozen=True)
class VersionFormat:
    """One accepted text format: the whole text must match ``shape``, then
    ``pattern`` (a Spark datetime pattern) converts it to an instant, in UTC
    unless the pattern has an offset."""

    shape: str
    pattern: str
    has_offset: bool = True


#: What each field of a datetime pattern may look like in a text; digits otherwise.
_OFFSETS = {"Z": "[+-][0-9]{4}", "XX": "(Z|[+-][0-9]{4})", "XXX": "(Z|[+-][0-9]{2}:[0-9]{2})"}
_MONTH_NAMES = {"MMM": "[A-Z][a-z]{2}", "MMMM": "[A-Z][a-z]+"}
_FIELDS = re.compile(r"'(?P<literal>[^']*)'|(?P<field>(?P<letter>[A-Za-z])(?P=letter)*)|(?P<other>[^A-Za-z'])")


def format_of(pattern: str) -> VersionFormat:
    """The format of a Spark datetime pattern made of numeric fields
    (``yyyy MM dd HH mm ss S``; single letters take one or two digits), English
    month names (``MMM``, ``MMMM``), an offset (``Z``, ``XX`` or ``XXX``) and
    literals. Its offset is UTC when the pattern has none."""
    shape, has_offset = "", False
    for part in _FIELDS.finditer(pattern):
        field = part["field"]
        if field in _OFFSETS:
            shape, has_offset = shape + _OFFSETS[field], True
        elif field in _MONTH_NAMES:
            shape += _MONTH_NAMES[field]
        elif field and part["letter"] in "MdHms" and len(field) == 1:
            shape += "[0-9]{1,2}"
        elif field and part["letter"] in "yMdHmsS":
            shape += f"[0-9]{{{len(field)}}}"
        elif field:
            raise ValueError(f"unsupported field {field} in version pattern {pattern}")
        else:
            shape += re.escape(part["literal"] or part["other"] or "'")
    return VersionFormat(shape=f"^{shape}$", pattern=pattern, has_offset=has_offset)


_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# The strict landing format: seconds precision and a +HHMM/-HHMM offset.
STRICT_FORMAT = VersionFormat(shape=f"^{_DATE_TIME}[+-][0-9]{{4}}$", pattern=VERSION_PATTERN)

# Default formats tried in order by parse_version_multi: (1) +HHMM offset,
# (2) a literal 'Z' meaning UTC, (3) a +HH:MM offset, (4) milliseconds then +HHMM.
DEFAULT_FORMATS: tuple[VersionFormat, ...] = (
    STRICT_FORMAT,
    VersionFormat(shape=f"^{_DATE_TIME}Z$", pattern="yyyy-MM-dd'T'HH:mm:ssX"),
    VersionFormat(shape=f"^{_DATE_TIME}[+-][0-9]{{2}}:[0-9]{{2}}$", pattern="yyyy-MM-dd'T'HH:mm:ssXXX"),
    VersionFormat(shape=f"^{_DATE_TIME}\\.[0-9]{{3}}[+-][0-9]{{4}}$", pattern="yyyy-MM-dd'T'HH:mm:ss.SSSZ"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with(text: Column | str, fmt: VersionFormat) -> Column:
    """Instant for ``text`` under one format, null when it does not fit."""
    t = _col(text)
    if fmt.has_offset:
        instant = F.try_to_timestamp(t, F.lit(fmt.pattern))
    else:
        instant = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(fmt.pattern + "Z"))
    return F.when(t.rlike(fmt.shape), instant)


def parse_version(text: Column | str) -> Column:
    """UTC instant of a landing version text, null when it is not valid."""
    return parse_with(text, STRICT_FORMAT)


def parse_version_multi(text: Column | str, formats: Sequence[VersionFormat | str] = DEFAULT_FORMATS) -> Column:
    """``struct(matched int, version timestamp)``: the 1-based index of the first
    format that fits the whole text, and the instant under it; both null when
    none fits. Formats may be given as patterns (see :func:`format_of`)."""
    if not formats:
        raise ValueError("at least one version format is required")
    parsed = [parse_with(text, format_of(f) if isinstance(f, str) else f) for f in formats]
    matched = F.lit(None).cast("int")
    for i in range(len(formats), 0, -1):
        matched = F.when(parsed[i - 1].isNotNull(), F.lit(i)).otherwise(matched)
    return F.struct(matched.alias("matched"), F.coalesce(*parsed).alias("version"))
