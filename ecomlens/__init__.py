"""Customer analytics for e-commerce clickstreams on Spark.

The package turns view, cart and purchase events into a star schema,
segments shoppers by recency, frequency and spend, estimates lifetime value,
predicts churn and produces personalised and similar-item recommendations.
Every operator is a function from DataFrames to a DataFrame, so plans stay
lazy and Catalyst decides how to run them.
"""

__version__ = "0.1.0"
