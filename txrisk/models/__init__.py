"""MLlib gradient-boosted tree learners, backtesting and the final ensemble."""
