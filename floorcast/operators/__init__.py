"""Generic DataFrame operators that Spark does not provide. Contains no auction-specific logic."""
