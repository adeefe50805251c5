"""Case forecasts for the next two weeks."""
