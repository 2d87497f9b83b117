"""Daily market data engine for exchange-traded funds on Spark."""
