"""Ready-made jobs.

Each takes a session and a folder of input tables (``<name>.parquet``) and returns a DataFrame.
A job that writes also takes the place to write to. Without one it makes a trial run in the shared
scratch folder. The input folder is never changed.

Beside each module, ``*_sql.py`` states the same results in plain DuckDB SQL for the tests.
"""
