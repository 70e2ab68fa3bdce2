"""Jobs: each reads the input tables from a folder and returns the DataFrame it computes.

``jobs`` has one function per report or check, taking ``(spark, base)`` where ``base`` is
the folder holding the input tables; the pipelines in ``weekly_report``, ``menu_analysis``,
``social`` and ``full_suite`` also write their documents and chart tables.
"""
