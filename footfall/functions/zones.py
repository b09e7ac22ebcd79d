"""Zone classification and zone codes as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schemas import DEFAULT_SETTING, ZONE_CODES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(rssi, in_edge, limit_edge, out_edge) -> Column:
    """Zone of a signal strength: edges are inclusive and the first match wins.

    IN if ``rssi >= in_edge``, else LIMIT if ``rssi >= limit_edge``, else OUT
    if ``rssi >= out_edge``, else NO_POSITION.  The edges need not be ordered;
    a null edge takes its default.
    """
    r = _col(rssi)
    ie = F.coalesce(_col(in_edge), F.lit(DEFAULT_SETTING["inEdge"]))
    le = F.coalesce(_col(limit_edge), F.lit(DEFAULT_SETTING["limitEdge"]))
    oe = F.coalesce(_col(out_edge), F.lit(DEFAULT_SETTING["outEdge"]))
    return (F.when(r >= ie, F.lit("IN"))
            .when(r >= le, F.lit("LIMIT"))
            .when(r >= oe, F.lit("OUT"))
            .otherwise(F.lit("NO_POSITION")))


def zone_code(position) -> Column:
    """Numeric code of a zone name (exact case); null for an unknown name."""
    p = _col(position)
    expr = None
    for name, code in ZONE_CODES.items():
        expr = (F.when(p == name, F.lit(code)) if expr is None
                else expr.when(p == name, F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int"))


def zone_name(code) -> Column:
    """Zone name of a numeric code; the inverse of :func:`zone_code`."""
    c = _col(code)
    expr = None
    for name, value in ZONE_CODES.items():
        expr = (F.when(c == value, F.lit(name)) if expr is None
                else expr.when(c == value, F.lit(name)))
    return expr.otherwise(F.lit(None).cast("string"))


def in_range(position) -> Column:
    """True for IN, LIMIT and OUT; only NO_POSITION is out of range."""
    return _col(position) != F.lit("NO_POSITION")
