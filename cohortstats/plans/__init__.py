"""Predefined jobs for the heart study, grouped by topic.

Each job is a function in its topic's ``jobs`` module that takes ``(spark, data_dir)`` and returns a DataFrame.
Jobs that write data also take an ``output`` path, which defaults to a new directory in the shared workspace.
Jobs with a SQL equivalent have a ``.sql`` file of the same name in their package.
"""
