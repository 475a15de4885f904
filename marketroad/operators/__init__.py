"""DataFrame-in, DataFrame-out operators. None of them collects data to the driver."""
