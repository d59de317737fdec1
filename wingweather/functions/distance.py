"""Distance metrics, with lower bounds for pruning spatial searches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Constants used by `LinkDistance`: miles per degree of latitude, and degrees per radian.
MILES_PER_DEGREE = 69.1
DEGREES_PER_RADIAN = 57.3

# Exceeds the floating-point error in a unit-sphere chord, but is far below a millimetre on Earth.
CHORD_TOLERANCE = 1e-12


class Position(NamedTuple):
    """Names of the latitude and longitude columns, both in degrees."""

    lat: str
    lon: str


class Metric(ABC):
    """A distance metric. Calling it returns a Column; its methods return SQL expressions."""

    def __call__(self, origin: Position, target: Position) -> Column:
        return F.expr(self.between(origin, target))

    @abstractmethod
    def between(self, origin: Position, target: Position) -> str:
        """Return SQL for the distance from `origin` to `target`."""

    @abstractmethod
    def axes(self, position: Position) -> Sequence[str]:
        """Return SQL for the position's coordinates in the space used for bounding boxes."""

    @abstractmethod
    def to_box(
        self, origin: Position, box_min: Sequence[str], box_max: Sequence[str]
    ) -> str:
        """Return SQL for a lower bound on the distance to any position in the bounding box."""

    def _closest_point(
        self, origin: Position, box_min: Sequence[str], box_max: Sequence[str]
    ) -> list[str]:
        axis_bounds = zip(self.axes(origin), box_min, box_max)
        return [
            f"greatest({low}, least({axis}, {high}))" for axis, low, high in axis_bounds
        ]


class LinkDistance(Metric):
    """The planar distance approximation that defines the stored links.

    Its constants are meant for degrees but applied to radians. As a result it is not in miles,
    barely scales longitude toward the poles, and does not wrap at the antimeridian. Use
    `GREAT_CIRCLE_KM` for true surface distance.
    """

    def between(self, origin: Position, target: Position) -> str:
        lat_delta = (
            f"{MILES_PER_DEGREE}D * (radians({origin.lat}) - radians({target.lat}))"
        )
        lon_delta = (
            f"{MILES_PER_DEGREE}D * (radians({target.lon}) - radians({origin.lon}))"
        )
        lon_scale = f"cos(radians({origin.lat}) / {DEGREES_PER_RADIAN}D)"
        return euclidean_norm_sql([lat_delta, f"{lon_delta} * {lon_scale}"])

    def axes(self, position: Position) -> Sequence[str]:
        return position

    def to_box(
        self, origin: Position, box_min: Sequence[str], box_max: Sequence[str]
    ) -> str:
        return self.between(
            origin, Position(*self._closest_point(origin, box_min, box_max))
        )


class GreatCircle(Metric):
    """Haversine distance in kilometres.

    Bounding boxes use 3D Cartesian coordinates, so the poles and the antimeridian need no special
    handling.
    """

    def between(self, origin: Position, target: Position) -> str:
        lat_term = f"sin((radians({target.lat}) - radians({origin.lat})) / 2)"
        lon_term = f"sin((radians({target.lon}) - radians({origin.lon})) / 2)"
        lon_scale = f"cos(radians({origin.lat})) * cos(radians({target.lat}))"
        chord = f"2 * sqrt(greatest(0D, pow({lat_term}, 2) + {lon_scale} * pow({lon_term}, 2)))"
        return f"if({' + '.join([*origin, *target])} IS NULL, NULL, {self._arc(chord)})"

    def axes(self, position: Position) -> Sequence[str]:
        lat, lon = (f"radians({degrees})" for degrees in position)
        return f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"

    def to_box(
        self, origin: Position, box_min: Sequence[str], box_max: Sequence[str]
    ) -> str:
        coord_pairs = zip(
            self.axes(origin), self._closest_point(origin, box_min, box_max)
        )
        chord = euclidean_norm_sql([f"{start} - {end}" for start, end in coord_pairs])
        return self._arc(f"{chord} - {CHORD_TOLERANCE}D")

    @staticmethod
    def _arc(chord: str) -> str:
        return f"{2 * EARTH_RADIUS_KM}D * asin(least(1D, ({chord}) / 2))"


def euclidean_norm_sql(components: Sequence[str]) -> str:
    """Return SQL for the Euclidean norm of a vector."""
    return "sqrt({})".format(
        " + ".join(f"pow({component}, 2)" for component in components)
    )


LINK_DISTANCE = LinkDistance()
GREAT_CIRCLE_KM = GreatCircle()
