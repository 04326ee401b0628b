"""Analytics for road checkpoint cameras, built on PySpark.

A *monitor* is a checkpoint with several cameras, a *passage* is one sighting of one *car* (a license plate),
and a *track* is the time-ordered sequence of monitors that a car passed.
"""

__version__ = "0.1.0"
