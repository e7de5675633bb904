"""Batch and streaming analytics for event and sensor data, built on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` building blocks for restartable jobs, and ``plans`` end-to-end
reports and jobs.
"""

__version__ = "0.1.0"
