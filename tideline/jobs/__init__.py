"""Built-in jobs over a directory of order, ledger and CRM tables; see :mod:`tideline.jobs.dataset`.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Run timestamps and thresholds are keyword
arguments. Jobs that write use an isolated warehouse and never modify ``data_dir``.
"""
