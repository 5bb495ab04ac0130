"""Spark jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``newsvane.schemas``. Jobs that write tables take
an ``out_dir`` and return the rows read back from it. It defaults to a scratch directory that lasts
for the lifetime of the Spark application. Settings are passed as keyword arguments.
"""
