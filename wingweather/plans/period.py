"""The period for which weather data is collected."""

from datetime import datetime

# Incidents must be dated strictly after this; stations must still have been active on this date.
PERIOD_START = datetime(2018, 1, 1)
