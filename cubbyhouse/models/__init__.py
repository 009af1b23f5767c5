"""Predictive models built on the register. Each is trained on historical data and evaluated on a later period."""
