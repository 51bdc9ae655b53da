"""Link household-survey files into one row per birth and score the risk of low birth weight."""

__version__ = "0.1.0"
