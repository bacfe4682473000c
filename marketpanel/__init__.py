"""marketpanel: a Spark-native daily equity panel and next-day direction study.

Build a long ``(ticker, date)`` panel from vendor bars, company profiles, an
index, macro regimes and news sentiment; derive technical indicators, labels
and sequences; profile and cluster tickers and days; and score naive rules
and MLlib classifiers by sector.  ``marketpanel.plans`` holds the runnable
jobs, ``marketpanel.operators`` the DataFrame-to-DataFrame building blocks.
"""
