"""Whole jobs over stored tables.

Each public function takes ``(spark, data_dir)``: it reads the tables it needs
from ``data_dir`` under their declared schemas and returns the job's result as
a DataFrame. Jobs that store results write them under
``adplan.settings.output_dir``. Constants ending in ``_SQL`` state the same
result in plain SQL over the input tables and serve as independent checks.
"""
