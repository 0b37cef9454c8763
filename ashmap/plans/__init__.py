"""Runnable jobs: each function takes (spark, data_folder) and returns the job's DataFrame.

They read the stored tables of ``data_folder`` and compose the operators of
``ashmap.operators``, ``ashmap.sources``, ``ashmap.model`` and ``ashmap.streaming`` with the
default parameters of the application.
"""
