"""Road crash impact analytics on Spark.

Matches crash reports to upstream traffic sensors, cuts the sensors' 5-minute
series around each crash and measures how traffic changes: before/after
deltas, event profiles, recovery times, correlations, event studies,
difference-in-differences cells, risk clusters and a linear model.
"""

__version__ = "0.1.0"
