"""Parameters of the case workflow: shift, boxes, anchors, map grids and labels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Shift:
    """Daily working window in seconds since midnight; no lunch break."""

    start_seconds: int = 7 * 3600 + 30 * 60
    end_seconds: int = 17 * 3600 + 30 * 60

    @property
    def length(self) -> int:
        return self.end_seconds - self.start_seconds


@dataclass(frozen=True)
class Box:
    """Closed longitude/latitude rectangle in degrees."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator grid on an ellipsoid (semi-major axis a, inverse flattening)."""

    lat0: float
    lon0: float
    scale: float
    false_easting: float
    false_northing: float
    a: float = 6378137.0
    inv_f: float = 298.257222101


DEFAULT_SHIFT = Shift()

# Case points must fall inside this box to be usable on the map.
POINT_BOX = Box(lon_min=-75.7, lon_max=-75.3, lat_min=5.9, lat_max=6.6)

# Map layers keep features whose envelope touches this box.
LAYER_BOX = Box(lon_min=-75.70, lon_max=-75.28, lat_min=6.04, lat_max=6.52)

# National grid (municipality and urban perimeter layers) and the Bogota-origin
# grid (river network), both on GRS80 with no datum shift.
NATIONAL_GRID = TransverseMercator(lat0=4.0, lon0=-73.0, scale=0.9992,
                                   false_easting=5000000.0, false_northing=2000000.0)
BOGOTA_GRID = TransverseMercator(lat0=4.596200416666666, lon0=-74.07750791666666, scale=1.0,
                                 false_easting=1000000.0, false_northing=1000000.0)

WEB_MERCATOR_RADIUS = 6378137.0

# Anchor task names (after anchor_key folding) that start a case's time count,
# primary first, then the fallback.
PRIMARY_ANCHOR = "AUTO DE INICIO"
FALLBACK_ANCHOR = "ACTUACION JURIDICA"

# Fixed as-of instant used for repeatable results in tests and examples.
DEFAULT_AS_OF = datetime(2025, 12, 1, 0, 0, 0)

# Labels used when a value is missing.
NO_GROUP = "Sin grupo"
NO_UNIT = "Sin unidad SGC"
NO_GROUPING = "Sin agrupación"
NO_MUNICIPALITY = "Sin municipio"
OUT_OF_AREA = "Fuera del Área Metropolitana"
NO_SIGNER = "Sin firmante"

# Spanish words kept lower-case by title_case unless they come first.
SMALL_WORDS = ("a", "al", "de", "del", "el", "en", "la", "las", "los", "o", "para", "por", "u", "y")
