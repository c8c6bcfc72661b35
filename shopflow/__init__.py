"""shopflow: clickstream analytics for online stores, built on Spark DataFrames.

Events (view, add-to-cart, purchase) arrive as JSON messages on three topics,
are archived, and feed funnel, conversion, product, revenue, session and
retention reports.  Every report is a function from DataFrame to DataFrame, so
the same code runs in batch, in Structured Streaming and on any cluster size.
"""

__version__ = "0.1.0"
