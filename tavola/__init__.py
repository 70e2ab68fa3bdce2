"""tavola: sales and menu analytics for a restaurant chain, built on Spark DataFrames.

Raw till deliveries, CSV exports and spreadsheet workbooks are cleaned into one sales-line
table; weekly reports, menu analyses, promotional posts and operational reports are lazy
DataFrame transformations over it. Every aggregating operator takes ``by`` grouping keys
(``("store_id",)`` by default), so the same code serves one store or the whole chain.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
