"""Deciding from ``.prj`` text whether a layer is geographic WGS 84 (EPSG 4326).

The test reads the well-known-text structure with regular expressions, inside
the JVM: the outermost element must be ``GEOGCS`` with the WGS 84 datum, the
Greenwich prime meridian and degree units, or the outermost element must end
with ``AUTHORITY["EPSG","4326"]``.  A ``PROJCS`` (such as Web Mercator) embeds a
WGS 84 ``GEOGCS`` but is not geographic, so it does not match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Datum names accepted as WGS 84, compared without regard to case.
WGS84_DATUM_NAMES = ["D_WGS_1984", "WGS_1984", "WGS 84"]

_GEOGCS_TOP = r"(?is)^\s*GEOGCS\s*\["
_DATUM = r'(?is)DATUM\s*\[\s*"(' + "|".join(WGS84_DATUM_NAMES) + r')"'
_PRIMEM = r'(?is)PRIMEM\s*\[\s*"Greenwich"'
_DEGREE = r'(?is)UNIT\s*\[\s*"(degree|degrees)"'
_TOP_AUTHORITY = r'(?is)AUTHORITY\s*\[\s*"EPSG"\s*,\s*"?4326"?\s*\]\s*\]\s*$'


def is_wgs84(prj: Column) -> Column:
    """Null without projection text, else whether it declares geographic WGS 84."""
    geographic = prj.rlike(_GEOGCS_TOP) & prj.rlike(_DATUM) & prj.rlike(_PRIMEM) & prj.rlike(_DEGREE)
    return F.when(prj.isNotNull(), geographic | prj.rlike(_TOP_AUTHORITY))
