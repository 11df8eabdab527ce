"""A history-aware warehouse for a register of small businesses, built on Spark."""
