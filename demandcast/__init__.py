"""demandcast: weekly demand forecasting per plant and item on Apache Spark.

Order lines are cleaned and de-duplicated, items ordered recently and regularly are
kept, their demand is rolled up into gap-free weekly series with lag, rolling and
seasonal features, one gradient-boosted model per plant is trained with Spark MLlib,
and multi-week forecasts are produced recursively and published as CSV or SQL tables.
Every step is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

from demandcast.config import DEFAULT, HISTORICAL, ForecastConfig

__all__ = ["DEFAULT", "HISTORICAL", "ForecastConfig"]
__version__ = "0.1.0"
