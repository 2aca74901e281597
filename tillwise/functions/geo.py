"""Great-circle distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_MILE = 1609.34
EQUATORIAL_RADIUS_METRES = 6378137.0


@dataclass(frozen=True)
class Area:
    """A circular area defined by a centre point in degrees and a radius in metres."""

    longitude: float
    latitude: float
    radius_metres: float
    earth_radius_metres: float = EQUATORIAL_RADIUS_METRES

    def metres_from_centre(self, longitude: Column, latitude: Column) -> Column:
        """Return the haversine distance from the centre, or null if either coordinate is null."""
        sin_half_dlat = F.sin(F.radians(latitude - self.latitude) / 2)
        sin_half_dlon = F.sin(F.radians(longitude - self.longitude) / 2)
        haversine = (
            sin_half_dlat**2
            + math.cos(math.radians(self.latitude))
            * F.cos(F.radians(latitude))
            * sin_half_dlon**2
        )
        return (
            2
            * self.earth_radius_metres
            * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
        )


# Five-mile radius around the centre of the chain's home market.
HOME_MARKET = Area(longitude=-96.6698, latitude=33.1032, radius_metres=8046.72)
