"""Column expressions shared by the operators: arithmetic, clock, tickers."""
