"""tenurelens: attrition analytics for issue-tracker data on Spark.

Issues, work logs and priorities become one feature row per person
(effort against estimates, long days, weekend work, days off and the mix of
priorities and issue types) with an inactivity label; a logistic-regression
classifier is trained and evaluated with Spark ML, and its scores are
published to a versioned wide-column cell table.

Every step is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per job.
"""

from tenurelens.config import FeatureConfig

__all__ = ["FeatureConfig"]
