"""The hourly production job for all three checks, and a backtest of their rules."""
