"""Fraud-risk profiles, features, backtests and scores for payment transactions, on Apache Spark."""

from txrisk.settings import Boosting, Settings

__all__ = ["Boosting", "Settings"]
