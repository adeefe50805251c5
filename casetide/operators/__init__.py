"""DataFrame operators that transform raw case data into panels, trends, risk scores and alerts."""
