"""gridpanel: spatio-temporal feature engineering on Spark DataFrames.

Geolocated event tables are cleaned, binned onto an equal-angle grid, aggregated
into month x cell panels, enriched with spatial and temporal joins and turned into
model-ready tables.  Every step is a DataFrame transformation that Spark plans and
runs; only small fitted statistics (a quantile, a mean, a 15 x 15 covariance)
ever reach the driver.
"""

from gridpanel.grid import GridSpec

__all__ = ["GridSpec"]
