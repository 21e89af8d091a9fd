"""Spark-native analytics for categorised, time-stamped, geo-tagged incident records.

The library loads and cleans incident exports, groups incident locations into
areas with k-means, ranks the areas and hours where a category is most likely,
and trains and evaluates Naive Bayes classifiers that predict a category from
time and place. Every job is a DataFrame plan: work runs on the executors and
only model-sized results (centroids, class lists) ever reach the driver.
"""

import sys

from pyspark import cloudpickle

from precinct.session import build_session, checkpoint_root, scratch_path

# The few Python functions that run inside tasks (the nearest-centroid kernel
# and a streaming state function) are shipped with the task by value, so
# executors need only PySpark, NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "checkpoint_root", "scratch_path"]
