"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Plans never modify their input directory. Plans for write jobs run against copies in shared scratch space, so they
also serve as dry runs; to modify real tables, use :mod:`gaugespark.jobs` or :mod:`gaugespark.streaming`.
The ``.sql`` files next to the plans are independent reference implementations that the tests compare against.
"""
