"""Forecasting models. A fitted model is stored as a row of coefficients, never as a pickled object."""
