"""Strict ISO-8601 parsing of the event time text producers send.

Spark's own string-to-timestamp cast is lenient (it accepts a bare year, or a time
of day alone as today), so the text is first matched against a full pattern (one
regular expression per row) and only then cast. Text without a zone is pinned to
UTC before the cast, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"

# Date 'T' time with seconds, optional fraction, and a required zone.
STRICT_ISO = rf"^{_DATE}T{_TIME}{_ZONE}$"
# The same with the zone written only as a literal 'Z'.
Z_ONLY_ISO = rf"^{_DATE}T{_TIME}Z$"
# Date, 'T' or one space, time with seconds, optional fraction, optional zone (UTC).
LENIENT_ISO = rf"^{_DATE}[T ]{_TIME}{_ZONE}?$"


def parse_event_time(text: Column | str, lenient: bool = False, strict_z: bool = False) -> Column:
    """Timestamp of an ISO-8601 event time, NULL when the text does not qualify.

    ``lenient=False`` is the staging rule (``T`` separator and zone required);
    ``lenient=True`` is the decoder's rule (space allowed, no zone meaning UTC);
    ``strict_z=True`` accepts only a literal ``Z`` zone, so ``+00:00`` texts give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    if strict_z or not lenient:
        pattern = Z_ONLY_ISO if strict_z else STRICT_ISO
        return F.when(t.rlike(pattern), F.try_to_timestamp(t))
    # The pattern has matched, so a zone shows as a final 'Z' or a sign six from the end.
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(LENIENT_ISO), F.try_to_timestamp(with_zone))
