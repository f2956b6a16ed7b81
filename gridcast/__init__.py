"""gridcast: race-result forecasting jobs on Spark.

The package turns landed race history, result-service payloads, entry lists
and scoring runs into season form features, standings, entry lists with
standings, trained models, ranked predictions and reports. Every job is a
function from DataFrames (or a data folder) to a DataFrame, so that many
series, seasons and races are handled in one Spark plan.
"""

__all__ = ["session"]
