"""erario: a Spark-native public-budget data lake and analytics library.

Raw budget inputs (credit-line files in three layouts, records extracted from
budget PDFs, catalog responses, portal pages and a lake listing) are turned
into a star schema of credit and execution by year, agency and category, with
quality checks, reports, forecasts and agency clustering on top. Every job is
a DataFrame-in, DataFrame-out function that Spark plans and distributes.
"""

__version__ = "0.1.0"
