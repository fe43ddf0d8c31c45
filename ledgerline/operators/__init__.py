"""DataFrame -> DataFrame steps of the price and news jobs."""
