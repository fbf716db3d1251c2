"""pinpulse: Spark jobs that clean daily registry feeds and flag unusual activity.

The package turns chunked, dirty daily-count feeds (new registrations,
demographic corrections and biometric updates, one count row per postal
code, place and day) into clean daily tables, then runs the detectors on
them: an isolation forest over per-postal-code baselines, burst and
low-activity rules over districts, and the reports and audits built on
their results.  Every job is a Spark DataFrame plan; Python runs only inside
tasks for the isolation forest.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Python workers may not have this package on their path, so functions that
# run inside tasks (the forest's tree growth and scoring) are shipped by value.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["config"]
